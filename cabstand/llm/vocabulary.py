"""Shared tokenizer utilities: vocabulary file paths, token ID packing and a word encoding cache."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cabstand.llm.batches import concat_texts, array_from_buffer

# Token IDs are packed as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 160 << 20
_BYTES_PER_ENTRY = 150


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> list[bytes]:
    """Concatenate the binary ``parts`` between each pair of consecutive ``offsets``."""
    data, byte_offsets = concat_texts(parts)
    return [data[start:end] for start, end in pairwise(byte_offsets[offsets].tolist())]


class WordEncodingCache:
    """Caches the encoding of each distinct word, up to a fixed memory budget.

    Frequent words tend to appear early, so a full cache evicts nothing and encodes new words without caching them.
    """

    def __init__(self):
        self._known: dict[str, bytes] = {}
        self._room = _MAX_CACHE_BYTES

    def encode(
        self,
        data: bytes,
        offsets: np.ndarray,
        split_points: np.ndarray,
        encode_words: Callable[[list[str]], Sequence[bytes]],
    ) -> list[bytes]:
        """Return the packed token IDs of the texts delimited by ``offsets``, split into words at ``split_points``."""
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[offsets] = is_word_start[split_points] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = array_from_buffer(
            data, word_offsets, pa.large_string()
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, distinct_words))
        miss_indices = [i for i, ids in enumerate(encodings) if ids is None]
        new_words = [distinct_words[i] for i in miss_indices]
        new_ids = encode_words(new_words)
        for i, ids in zip(miss_indices, new_ids):
            encodings[i] = ids
        if self._room > 0:
            self._known.update(zip(new_words, new_ids))
            self._room -= (
                sum(map(len, new_words))
                + sum(map(len, new_ids))
                + _BYTES_PER_ENTRY * len(miss_indices)
            )
        return concat_by_offsets(
            pa.array(encodings, pa.large_binary()).take(words.indices),
            np.searchsorted(word_offsets, offsets),
        )
