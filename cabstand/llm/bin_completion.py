"""Bin packing by bin completion: a branch-and-bound search that fills one whole bin at a time."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that can hold it."""
    bins: list[list[int]] = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return list(map(tuple, bins))


def complete_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within a search budget of about ``steps``.

    Best-fit decreasing provides the initial incumbent. Each search level takes the largest remaining item and
    tries the undominated completions of its bin in order of increasing waste. A branch is pruned once its waste
    exceeds that of a packing with one bin fewer than the incumbent. If the search finishes within budget, the
    result is optimal. Otherwise, best-fit decreasing packs the remaining items to produce one more candidate.
    """
    best = best_fit_decreasing(sizes, capacity)
    total_size = sum(sizes)
    unpacked = _UnpackedItems(sizes, capacity, steps)
    path: list[Bin] = []
    stack: list[Iterator[Bin]] = []
    waste, descend = 0, True
    while (
        unpacked.steps > 0
        and (max_waste := (len(best) - 1) * capacity - total_size) >= 0
    ):
        if descend:
            stack.append(unpacked.fillings(max_waste - waste))
        elif path:
            waste -= capacity - sum(path.pop())
        else:
            break
        # The incumbent may have improved since this level was entered, so recheck the waste bound.
        completion = next(
            (
                items
                for items in stack[-1]
                if waste + capacity - sum(items) <= max_waste
            ),
            None,
        )
        if completion is None:
            stack.pop()
        else:
            path.append(completion)
            waste += capacity - sum(completion)
            if not unpacked.present:
                best = path.copy()
        descend = completion is not None and bool(unpacked.present)
    if unpacked.steps > 0:
        return best
    remaining = Counter(sizes) - Counter(chain.from_iterable(path))
    return min(
        best, path + best_fit_decreasing(list(remaining.elements()), capacity), key=len
    )


class _UnpackedItems:
    """Multiset of items not yet in a bin. Bit ``s`` of ``present`` is set while an item of size ``s`` remains.

    The generators remove items before yielding and restore them when resumed.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.total = 0
        for size in sizes:
            self._add(size, 1)

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, in ascending order of waste, then item count."""
        largest = self.present.bit_length() - 1
        self._add(largest, -1)
        residual = self.capacity - largest
        for waste in range(max(residual - self.total, 0), min(residual, max_waste) + 1):
            for subset in self._subsets(residual - waste):
                if not self._is_dominated(subset, waste):
                    yield largest, *subset
        self._add(largest, 1)

    def _subsets(self, target: int) -> Iterator[Bin]:
        self.steps -= 1
        if not target:
            yield ()
        elif feasible_mask := self.present & ((2 << target) - 1):
            smallest = (feasible_mask & -feasible_mask).bit_length() - 1
            largest = feasible_mask.bit_length() - 1
            for count in range(-(-target // largest), target // smallest + 1):
                yield from self._subsets_of(count, target, largest)

    def _subsets_of(self, count: int, target: int, largest: int) -> Iterator[Bin]:
        """Yield subsets of ``count`` items that sum to ``target``, each sorted in ascending order.

        The most evenly sized subsets come first, which preserves small items for the bins that will need them.
        """
        subset: list[int] = []
        upper_bound = target + 1
        while self.steps > 0:
            self.steps -= 1
            num_needed = count - len(subset)
            if num_needed:
                size = (
                    self.present
                    & ((1 << min(upper_bound, target // num_needed + 1)) - 1)
                ).bit_length() - 1
                if size >= max(
                    subset[-1] if subset else 1, target - (num_needed - 1) * largest
                ):
                    self._add(size, -1)
                    subset.append(size)
                    target -= size
                    upper_bound = target + 1
                    continue
            else:
                yield tuple(subset)
            if not subset:
                return
            upper_bound = subset.pop()
            self._add(upper_bound, 1)
            target += upper_bound

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Return whether an unpacked item could replace zero or more items of ``subset`` without adding waste."""
        subset_sums, replaceable_sums = 0, 1
        for size in subset:
            replaceable_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
            if (self.present >> (size + 1)) & ((1 << waste) - 1):
                return True
        return any(
            (replaceable_sums << slack) & self.present for slack in range(waste + 1)
        )

    def _add(self, size: int, delta: int) -> None:
        old_count = self.counts[size]
        self.counts[size] = old_count + delta
        self.total += size * delta
        if not (old_count and old_count + delta):
            self.present ^= 1 << size
