"""A log-frequency Bloom filter that stores approximate counts in a few bits per key, without storing the keys.

Each count is quantised to a level, ``1 + floor(log2(count))``, and the key is inserted once for every level up
to that one. A lookup probes successive levels until the first miss. A count is therefore never underestimated
by more than the quantisation error, and each level of overestimation requires another false positive.
"""

from __future__ import annotations

import numpy as np

from cabstand.llm.words import ODD_MULTIPLIER, splitmix64_mix

# Together, these give a false positive rate of about 1 in 60 probes.
BITS_PER_EVENT = 10
_BITS_SET_PER_EVENT = 5

_MAX_LEVEL = 63
_LEVEL_SEEDS = np.arange(_MAX_LEVEL + 1, dtype=np.uint64) * ODD_MULTIPLIER
# Midpoint of each level's count range.
_COUNT_BY_LEVEL = np.array(
    [0.0, *((3 * 2 ** (level - 1) - 1) / 2 for level in range(1, _MAX_LEVEL + 1))]
)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter, as an array of 64-bit blocks, from distinct ``keys`` and their positive ``counts``."""
    levels = np.frexp(counts)[1]
    blocks = np.zeros(int(levels.sum()) * BITS_PER_EVENT // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(blocks, *_hash_events(keys, level, np.uint64(len(blocks))))
    return blocks


def probe_levels(
    blocks: np.ndarray, keys: np.ndarray, offsets: np.ndarray, num_blocks: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if the key is absent.

    ``blocks`` holds concatenated filters. ``offsets`` and ``num_blocks`` give the start and size of each key's filter.
    """
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        block_indices, masks = _hash_events(keys, level, num_blocks)
        hits = np.flatnonzero(blocks[offsets + block_indices] & masks == masks)
        if not len(hits):
            break
        active_indices = active_indices[hits]
        keys = keys[hits]
        offsets = offsets[hits]
        num_blocks = num_blocks[hits]
        levels[active_indices] = level
    return levels


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Return the estimated count for each level."""
    return _COUNT_BY_LEVEL[levels]


def _hash_events(
    keys: np.ndarray, level: int, num_blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's block index and bitmask at ``level``. Using one block makes a probe one memory access."""
    hashes = splitmix64_mix(keys.astype(np.uint64) + _LEVEL_SEEDS[level])
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_SET_PER_EVENT):
        masks |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return (((hashes >> np.uint64(32)) * num_blocks) >> np.uint64(32)).astype(
        np.int64
    ), masks
