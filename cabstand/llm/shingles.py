"""Build sets of hashed word shingles and order shingles by frequency, with the most common last."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from cabstand.llm.batches import find_run_starts
from cabstand.llm.words import WordBatch, hash_ngrams

NUM_COUNTERS = 1 << 21

_LEVEL_BITS = np.uint64(8)
_HASH_BITS = np.uint64(56)
_BASELINE_LEVEL = 64


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes. Shorter texts yield one shingle, or none if wordless."""
    words = WordBatch(texts)
    word_hashes = words.hashes()
    shingles = hash_ngrams(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
        else:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint of a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def tag_of(set_fingerprint: bytes) -> int:
    """Return the 64-bit tag that identifies a set in index entries. Collisions only add candidate pairs."""
    return int.from_bytes(set_fingerprint[:8], "little", signed=True)


def get_counter_indices(shingles: np.ndarray) -> np.ndarray:
    """Map each shingle to one of the ``NUM_COUNTERS`` counters in the frequency sketch."""
    return (shingles & np.uint64(NUM_COUNTERS - 1)).view(np.int64)


def compress_sketch(counts: np.ndarray) -> bytes:
    """Compress the counters by byte plane, since all but the least significant plane are nearly constant."""
    return zstandard.compress(
        counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpacked_sketch(data: bytes) -> np.ndarray:
    """Decompress a sketch produced by ``compress_sketch``."""
    return (
        np.frombuffer(zstandard.decompress(data), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )


class ShingleOrder:
    """Ranks shingles by how far their count in a corpus-wide frequency sketch deviates from the median.

    Any fixed order gives the same join result. This one keeps boilerplate out of the prefixes using a fixed 2 MB.
    """

    def __init__(self, counts: np.ndarray, hot_count: int):
        median_count = np.median(counts)
        noise = np.sqrt(median_count + 1)

        def quantize(excess: np.ndarray) -> np.ndarray:
            return np.clip(
                _BASELINE_LEVEL + 8 * np.arcsinh(excess / noise), 0, 255
            ).astype(np.uint8)

        self._levels = quantize(counts - median_count)
        self._hot_level = quantize(np.float64(max(hot_count, 8 * noise)))
        self.has_hot_tokens = bool(self._levels.max() >= self._hot_level)

    def tokens(self, shingles: np.ndarray) -> np.ndarray:
        """Convert shingles to sorted tokens, each a frequency level followed by the high bits of the hash."""
        return np.sort(
            (
                self._levels[get_counter_indices(shingles)].astype(np.uint64)
                << _HASH_BITS
            )
            | (shingles >> _LEVEL_BITS)
        )

    def is_hot(self, tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that may occur in more than roughly ``hot_count`` texts."""
        return (tokens >> _HASH_BITS) >= self._hot_level
