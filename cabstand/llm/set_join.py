"""Exact Jaccard similarity self-join over a bounded number of sets, with index-level and answer-level skipping.

Each set is an array of tokens sorted in one global order. Two sets with similarity ``t`` overlap in at least
``t / (1 + t)`` of their summed sizes, so they must share a token in their prefixes (prefix filtering).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np

from cabstand.llm.batches import concat_ranges, find_run_starts


def find_similar_sets(
    sets: Sequence[np.ndarray],
    threshold: Fraction,
    filter_candidates: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with the indices of earlier sets whose similarity is at least ``threshold``.

    ``sets`` must be sorted by ascending size. ``filter_candidates`` takes a set's index and its candidates, and
    returns those that still need to be verified.
    """
    index = _InvertedIndex(sets, threshold)
    overlaps = _OverlapCache(index)
    for set_id in range(1, len(sets)):
        if len(filter_candidates(set_id, np.arange(set_id))) and len(
            candidates := filter_candidates(set_id, index.candidates(set_id))
        ):
            min_overlap = index.needed_overlap(
                index.sizes[set_id], index.sizes[candidates]
            )
            yield set_id, candidates[overlaps.of(set_id)[candidates] >= min_overlap]


class _InvertedIndex:
    """Inverted index with posting lists split into blocks by set size, each sorted by token position in the set."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self.threshold = threshold
        self.sizes = np.array(list(map(len, sets)))
        _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.tokens_of = np.split(tokens, np.cumsum(self.sizes)[:-1])
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        positions = concat_ranges(np.zeros_like(self.sizes), self.sizes)
        order = np.lexsort([(self.sizes[set_ids] << 32) | positions, tokens])
        tokens = tokens[order]
        positions = positions[order]
        self.owners = set_ids[order]
        self.list_starts = np.append(find_run_starts(tokens), len(tokens))
        self.block_starts = find_run_starts((tokens << 32) | self.sizes[self.owners])
        self.block_sizes = self.sizes[self.owners[self.block_starts]]
        self.first_blocks = np.searchsorted(self.block_starts, self.list_starts)
        blocks = np.repeat(
            np.arange(len(self.block_starts)),
            np.diff(self.block_starts, append=len(tokens)),
        )
        self.entries = (blocks << 32) | positions

    def needed_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * (size + other_sizes) // (numerator + denominator))

    def candidates(self, set_id: int) -> np.ndarray:
        """Find candidates with index-level skipping: scan each block only while the required overlap is reachable."""
        size = self.sizes[set_id]
        prefix = self.tokens_of[set_id][: int(size * (1 - self.threshold)) + 1]
        counts = self.first_blocks[prefix + 1] - self.first_blocks[prefix]
        blocks = concat_ranges(self.first_blocks[prefix], counts)
        probe_positions = np.repeat(np.arange(len(prefix)), counts)
        sizes = self.block_sizes[blocks]
        min_overlap = self.needed_overlap(size, sizes)
        eligible = (sizes <= size) & (
            min_overlap <= np.minimum(sizes, size - probe_positions)
        )
        starts = self.block_starts[blocks[eligible]]
        ends = np.searchsorted(
            self.entries,
            (blocks[eligible] << 32) | (sizes - min_overlap)[eligible],
            "right",
        )
        return np.flatnonzero(
            np.bincount(self.owners[concat_ranges(starts, ends - starts)])[:set_id]
        )

    def occurrences(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        starts = self.list_starts[tokens]
        entries = concat_ranges(starts, self.list_starts[tokens + 1] - starts)
        return np.bincount(self.owners[entries], minlength=len(self.sizes))


class _OverlapCache:
    """Answer-level skipping: compute a set's overlaps incrementally from the cached overlaps of a similar set."""

    def __init__(self, index: _InvertedIndex):
        self._index, self._done = index, []
        self._answers = np.empty((len(index.sizes), len(index.sizes)), np.int32)

    def of(self, set_id: int) -> np.ndarray:
        """Return the exact overlap of the given set with every set."""
        index = self._index
        tokens = self._index.tokens_of[set_id]
        distances = (
            len(tokens)
            + index.sizes[self._done]
            - 2 * self._answers[: len(self._done), set_id]
        )
        if distances.min(initial=len(tokens)) < len(tokens):
            nearest = distances.argmin()
            nearest_tokens = index.tokens_of[self._done[nearest]]
            added, removed = (
                np.setdiff1d(*pair, assume_unique=True)
                for pair in ((tokens, nearest_tokens), (nearest_tokens, tokens))
            )
            overlaps = (
                self._answers[nearest]
                + index.occurrences(added)
                - index.occurrences(removed)
            )
        else:
            overlaps = index.occurrences(tokens)
        self._answers[len(self._done)] = overlaps
        self._done.append(set_id)
        return overlaps
