"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from cabstand.llm.batches import concat_texts

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LONG_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end of ``data``."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


class WordBatch:
    """The words in a batch of texts, split on ASCII whitespace and with ASCII letters lowercased.

    ``offsets`` holds the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        data, byte_offsets = concat_texts(texts)
        byte_values = np.frombuffer(data, np.uint8)
        is_word_byte = (byte_values != 32) & (byte_values - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[byte_offsets] = False
        self._data = data.lower()
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._lengths = (
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - self._starts
        )
        self.offsets = np.searchsorted(self._starts, byte_offsets)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return the hash of each word, truncated to its first ``stem_bytes`` bytes if given."""
        starts = self._starts
        uint64_view = sliding_uint64_view(self._data)
        lengths = np.minimum(self._lengths, stem_bytes) if stem_bytes else self._lengths
        hashes = lengths.astype(np.uint64) * ODD_MULTIPLIER
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = np.flatnonzero(lengths > offset) if offset else slice(None)
            chunk = (
                uint64_view[starts[remaining] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            )
            hashes[remaining] = splitmix64_mix(hashes[remaining] ^ chunk)
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._data[starts[i] : starts[i] + lengths[i]]
            )
        return hashes


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each n-gram of ``width`` consecutive words."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, width):
        hashes *= ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + num_ngrams]
    return splitmix64_mix(hashes)
