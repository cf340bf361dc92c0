"""String algorithms for ``repeated_passages``: minimizer anchors, sparse suffix arrays and longest previous factors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from cabstand.llm.words import ODD_MULTIPLIER, sliding_uint64_view

_WINDOWS_PER_PASS = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)


def find_anchored_contexts(
    data: bytes, offsets: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Group the sliding windows of concatenated texts by their anchor (minimizer).

    The anchor of a ``window``-byte window is the position, among its first ``choices``, whose following bytes have
    the lowest hash. It depends only on the window's content, so identical windows select the same anchor. Adjacent
    windows usually share an anchor, and the span they cover together is that anchor's *context*.

    Returns each context's text index, start offset in ``data``, length, and ``lead`` (bytes before the anchor).
    """
    uint64_view = sliding_uint64_view(data)
    # The hashed bytes must stay inside the window for every candidate anchor position.
    byte_mask = np.uint64((1 << 8 * min(window - choices + 1, 8)) - 1)
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    previous_anchor = -1
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_PASS):
        keys = (
            uint64_view[start : start + _WINDOWS_PER_PASS + choices - 1] & byte_mask
        ) * ODD_MULTIPLIER
        keys &= ~_POSITION_MASK
        keys |= np.arange(start, start + len(keys), dtype=np.uint64)
        window_anchors = (
            _sliding_minimum(keys.view(np.int64), choices).view(np.uint64)
            & _POSITION_MASK
        ).view(np.int64)
        change_indices = np.flatnonzero(
            np.diff(window_anchors, prepend=previous_anchor) != 0
        )
        run_starts.append(start + change_indices)
        anchors.append(window_anchors[change_indices])
        previous_anchor = window_anchors[-1]
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    # Split runs at each text's start and after its last full window; drop windows that cross a text boundary.
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.union1d(run_starts, np.concatenate([offsets, start_limits]))
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < start_limits[text_indices]
    starts = boundaries[:-1][is_valid]
    window_counts = np.diff(boundaries)[is_valid]
    return (
        text_indices[is_valid],
        starts,
        window_counts + window - 1,
        anchors[np.searchsorted(run_starts, starts, "right") - 1] - starts,
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, gap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans that overlap or are at most ``gap`` apart, and return the merged starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = starts[1:] > max_ends[:-1] + gap
    return np.concatenate([starts[:1], starts[1:][is_new_span]]), np.concatenate(
        [max_ends[:-1][is_new_span], max_ends[-1:]]
    )


def find_repeats_around_anchor(
    contexts: Sequence[bytes], leads: Sequence[int], window: int, keep_first: bool
) -> Iterator[tuple[int, int, int]]:
    """Find spans of at least ``window`` bytes shared between one anchor's contexts, given in corpus order.

    Yields ``(context_index, start, end)`` for each span. With ``keep_first``, only matches against an earlier
    context count.
    """
    # A shared window extends left until the two contexts differ, so only suffixes starting there are needed.
    suffixes = [
        (context_index, lead - depth)
        for context_index, (context, lead, depths) in enumerate(
            zip(contexts, leads, _branching_depths(contexts, leads))
        )
        for depth in sorted(depths, reverse=True)
        if len(context) - lead + depth >= window
    ]
    suffix_array, lcp_array = _sort_with_lcp(
        [contexts[context_index][start:] for context_index, start in suffixes]
    )
    match_lengths = longest_previous_factors(suffix_array, lcp_array)
    if not keep_first:
        match_lengths = map(
            max,
            match_lengths,
            longest_previous_factors(
                [-position for position in suffix_array], lcp_array
            ),
        )
    for position, length in zip(suffix_array, match_lengths):
        if length >= window:
            context_index, start = suffixes[position]
            yield context_index, start, start + length


def longest_previous_factors(
    suffix_array: Sequence[int], lcp_array: Sequence[int]
) -> list[int]:
    """Return, in suffix order, each suffix's longest common prefix (LCP) length with any suffix at a smaller position.

    ``lcp_array`` holds the LCP lengths of adjacent suffixes. The best match is the previous or next smaller
    position in suffix order, and a single pass with a monotonic stack finds both.
    """
    factors, stack = [0] * len(suffix_array), []
    for rank, (position, lcp) in enumerate(zip(suffix_array, [0, *lcp_array])):
        while stack and suffix_array[stack[-1]] > position:
            popped_rank = stack.pop()
            factors[popped_rank], lcp = max(factors[popped_rank], lcp), min(
                factors[popped_rank], lcp
            )
        factors[rank] = lcp if stack else 0
        stack.append(rank)
    return factors


def _branching_depths(
    contexts: Sequence[bytes], leads: Sequence[int]
) -> list[set[int]]:
    """Return each context's distinct match lengths against the other contexts, going backwards from the anchor."""
    order, lcp_array = _sort_with_lcp(
        [context[:lead][::-1] for context, lead in zip(contexts, leads)]
    )
    depths = [set() for _ in contexts]
    for context_indices, lcp_lengths in (order, lcp_array), (
        order[::-1],
        lcp_array[::-1],
    ):
        minima = []
        for context_index, lcp in zip(context_indices[1:], lcp_lengths):
            while minima and minima[-1] >= lcp:
                minima.pop()
            minima.append(lcp)
            depths[context_index].update(minima)
    return depths


def _sort_with_lcp(strings: list[bytes]) -> tuple[list[int], list[int]]:
    order = sorted(range(len(strings)), key=strings.__getitem__)
    return order, [
        _common_prefix_length(strings[i], strings[j]) for i, j in pairwise(order)
    ]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length], "big") ^ int.from_bytes(
        right[:min_length], "big"
    )
    return min_length - (diff_bits.bit_length() + 7) // 8


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
