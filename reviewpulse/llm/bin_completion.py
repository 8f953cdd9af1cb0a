"""Bin packing by bin completion (Korf, *A New Algorithm for Optimal Bin Packing*, AAAI 2002).

The search fills one bin at a time: it takes the largest remaining item and branches on the
undominated completions of its bin, fullest first. Best fit decreasing gives the first
incumbent, and a branch is pruned once it wastes too much capacity to improve on the incumbent.
Items of equal size are interchangeable, so each bin is represented as a tuple of sizes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import nlargest
from itertools import chain

import numpy as np

STEPS_PER_ITEM = 100
# Backtracking depth limit: only this many recent bins keep their untried completions in memory.
_MAX_OPEN_LEVELS = 256
# Best fit completes the partial packing at every dead end, and this many times per descent.
_COMPLETIONS_PER_DESCENT = 8

Bin = tuple[int, ...]


def pack_bins(
    sizes: Sequence[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> list[Bin]:
    """Pack items of size 1 to ``capacity``, using no more bins than best fit decreasing.

    The search stops at a provable optimum or after a step budget proportional to the item count,
    whichever comes first, so its result is deterministic. A large problem never backtracks as
    far as its first bins, so a second search starts from best fit's fullest bins instead.
    """
    best = best_fit_decreasing(sizes, capacity)
    fullest_first = sorted(best, key=sum, reverse=True)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    for n_fixed in (0, len(best) // 8):
        if len(best) > lower_bound:
            remaining = list(chain.from_iterable(fullest_first[n_fixed:]))
            search = _BinCompletionSearch(
                remaining,
                capacity,
                steps_per_item * (len(remaining) + _MAX_OPEN_LEVELS),
            )
            tail_bins = search.improve(
                fullest_first[n_fixed:], bin_count_lower_bound(remaining, capacity)
            )
            best = min(best, fullest_first[:n_fixed] + tail_bins, key=len)
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that still has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residuals = []
    for size in sorted(sizes, reverse=True):
        fit_index = bisect_left(residuals, size)
        if fit_index == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[fit_index]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[fit_index]
        target_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(target_bin)
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Bound the bin count from below by total size plus unavoidable waste beside large items."""
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    residuals = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        residuals * (counts[capacity - residuals] - counts[residuals])
    ).max()
    return -(-(sum(sizes) + int(waste)) // capacity)


class _BinCompletionSearch:
    """Depth-first branch-and-bound search over the unpacked items."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int) -> None:
        self.capacity = capacity
        self.total = sum(sizes)
        self.steps = steps
        self.left = [0] * (capacity + 1)
        self.sizes_left: list[int] = []
        self._give_back(sizes)

    def improve(self, best: list[Bin], lower_bound: int) -> list[Bin]:
        bins = []
        waste = 0
        levels = [self._completions(self._spare(best))]
        best_fit_interval = max(
            lower_bound // _COMPLETIONS_PER_DESCENT, _MAX_OPEN_LEVELS
        )
        while levels and len(best) > lower_bound and self.steps > 0:
            completion = next(levels[-1], None)
            if completion and waste + self.capacity - sum(completion) <= self._spare(
                best
            ):
                self._take(completion)
                bins.append(completion)
                waste += self.capacity - sum(completion)
                levels.append(self._completions(self._spare(best) - waste))
                del levels[:-_MAX_OPEN_LEVELS]
                if len(bins) % best_fit_interval == 0:
                    best = self._finish_by_best_fit(bins, best)
                continue
            best = self._finish_by_best_fit(bins, best)
            levels.pop()
            if bins:
                waste -= self.capacity - sum(bins[-1])
                self._give_back(bins.pop())
        return self._finish_by_best_fit(bins, best)

    def _spare(self, best: list[Bin]) -> int:
        """Return the maximum capacity that a packing better than ``best`` can waste."""
        return (len(best) - 1) * self.capacity - self.total

    def _finish_by_best_fit(self, bins: list[Bin], best: list[Bin]) -> list[Bin]:
        remaining = list(
            chain.from_iterable([size] * self.left[size] for size in self.sizes_left)
        )
        self.steps -= len(remaining) + 1
        tail_bins = best_fit_decreasing(remaining, self.capacity)
        return bins + tail_bins if len(bins) + len(tail_bins) < len(best) else best

    def _take(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self.left[size] -= 1
            if not self.left[size]:
                del self.sizes_left[bisect_left(self.sizes_left, size)]

    def _give_back(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            if not self.left[size]:
                insort(self.sizes_left, size)
            self.left[size] += 1

    def _completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest remaining item, by increasing waste."""
        if not self.sizes_left:
            return
        largest = self.sizes_left[-1]
        residual = self.capacity - largest
        if not residual or self.left[residual] > (residual == largest):
            yield (largest, residual) if residual else (largest,)
            return
        sizes = self.sizes_left[: bisect_right(self.sizes_left, residual)]
        counts = [
            min(self.left[size] - (size == largest), residual // size) for size in sizes
        ]
        sums = _subset_sums(sizes, counts, residual)
        self.steps -= len(sizes)
        for waste in range(min(residual, max_waste) + 1):
            for subset in self._subsets(
                sizes, counts, sums, residual - waste, len(sizes)
            ):
                if not self._is_dominated(largest, subset, waste):
                    yield (largest, *subset)

    def _subsets(
        self,
        sizes: list[int],
        counts: list[int],
        sums: list[int],
        target: int,
        n_sizes: int,
    ) -> Iterator[Bin]:
        """Yield the multisets of the ``n_sizes`` smallest sizes that sum to ``target``.

        A single item comes first, then the pair of the most frequent sizes, so that small items
        and rare sizes are left for the bins that need them.
        """
        if not target:
            yield ()
        if not target or not sums[n_sizes] >> target & 1:
            return
        stop = bisect_right(sizes, target, hi=n_sizes)
        large_indices = range(bisect_left(sizes, target / 2, hi=stop), stop)
        pair_counts = {
            n: self.left[sizes[n]] * self.left[target - sizes[n]] for n in large_indices
        }
        preferred = (
            []
            if sizes[stop - 1] == target
            else nlargest(1, pair_counts, key=pair_counts.get)
        )
        for index in chain(
            preferred, (n for n in reversed(range(stop)) if n not in preferred)
        ):
            if (
                self.steps <= 0
                or index not in preferred
                and not sums[index + 1] >> target & 1
            ):
                return
            self.steps -= 1
            size = sizes[index]
            for count in range(min(counts[index], target // size), 0, -1):
                if sums[index] >> (target - count * size) & 1:
                    for rest in self._subsets(
                        sizes, counts, sums, target - count * size, index
                    ):
                        yield (size,) * count + rest

    def _is_dominated(self, largest: int, subset: Bin, waste: int) -> bool:
        """Check if an unused item could be added, or replace items totalling at most its size."""
        single_sizes, multi_sums = set(), set()
        for size in subset:
            multi_sums |= {size + total for total in single_sizes | multi_sums}
            single_sizes.add(size)
        self.steps -= len(multi_sums) + 1
        ranges = [(total + 1, total + waste) for total in single_sizes | {0}]
        ranges += [(total, total + waste) for total in multi_sums]
        sizes = self.sizes_left
        return any(
            self.left[size] > subset.count(size) + (size == largest)
            for low, high in ranges
            for size in sizes[bisect_left(sizes, low) : bisect_right(sizes, high)]
        )


def _subset_sums(sizes: list[int], counts: list[int], limit: int) -> list[int]:
    """Return bitsets: entry ``n`` has bit ``s`` set if the first ``n`` sizes can sum to ``s``."""
    sums, limit_mask = [1], (2 << limit) - 1
    for size, count in zip(sizes, counts, strict=True):
        reachable = sums[-1]
        for _ in range(count):
            reachable |= reachable << size
        sums.append(reachable & limit_mask)
    return sums
