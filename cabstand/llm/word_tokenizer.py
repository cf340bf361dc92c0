"""Speed up encoding with a ``tokenizers`` vocabulary by encoding each distinct word only once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cabstand.llm.batches import concat_texts
from cabstand.llm.vocabulary import TOKEN_ID_DTYPE, WordEncodingCache

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PROBE_TEXT = " One, two.\n\t3 it's.. "
_WORDS_PER_CALL = 200


class WordTokenizer:
    """Wraps a tokenizer that drops whitespace and splits punctuation from words; other tokenizers are rejected.

    With such a tokenizer, a text's IDs are the concatenated IDs of its words and their trailing periods and commas.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._memory = WordEncodingCache()
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT])) != [
            np.array(expected_ids, TOKEN_ID_DTYPE).tobytes()
        ]:
            raise ValueError(
                f"the ids of {path} depend on white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs of each text, without adding special tokens."""
        data, offsets = concat_texts(texts)
        data = data.translate(_WHITESPACE_TO_SPACE)
        byte_values = np.frombuffer(data, np.uint8)
        punctuation_offsets = (
            np.flatnonzero(
                (byte_values[1:] == ord(".")) | (byte_values[1:] == ord(","))
            )
            + 1
        )
        follows_letter = byte_values[punctuation_offsets - 1] - np.uint8(ord("a")) < 26
        split_points = np.concatenate(
            [
                np.flatnonzero(byte_values == ord(" ")),
                punctuation_offsets[follows_letter],
            ]
        )
        return self._memory.encode(data, offsets, split_points, self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        return [ids for batch in batches for ids in self._encode_together(batch)]

    def _encode_together(self, words: list[str]) -> Iterator[bytes]:
        """Encode the words as one string to amortize per-call overhead, then split the tokens by offset."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        byte_offsets = (
            np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            * TOKEN_ID_DTYPE.itemsize
        )
        packed_ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        return (packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist()))
