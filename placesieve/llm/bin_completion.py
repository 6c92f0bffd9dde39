"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002) over a length histogram.

``counts[n]`` is the number of items of length ``n``, and the bin capacity is ``len(counts) - 1``. A plan lists how
many bins use each pattern, so neither the plan size nor the search cost depends on the number of items.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np

# The contents of one bin as (length, item count) pairs, in descending order of length.
BinPattern = tuple[tuple[int, int], ...]
PackingPlan = list[tuple[BinPattern, int]]

# Every this many search levels, complete the partial plan with best fit to try to improve the incumbent.
_INCUMBENT_INTERVAL = 64


def count_bins(plan: PackingPlan) -> int:
    """Return the number of bins a plan uses."""
    return sum(num_bins for _, num_bins in plan)


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count: items over half capacity need a bin each; unfillable space is wasted."""
    capacity = len(counts) - 1
    short_lengths = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        short_lengths * (counts[capacity - short_lengths] - counts[short_lengths])
    ).max()
    return -(-int(np.arange(capacity + 1) @ counts + waste) // capacity)


def best_fit_decreasing(counts: np.ndarray) -> PackingPlan:
    """Pack items in descending order of length, placing each in the fullest bin that has enough space."""
    capacity = len(counts) - 1
    bins_by_residual: list[PackingPlan] = [[] for _ in range(capacity)] + [
        [((), int(counts.sum()))]
    ]
    residual_mask = 1 << capacity
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = counts.item(length)
        while remaining:
            feasible_mask = residual_mask >> length
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            pattern, num_bins = bins_by_residual[residual].pop()
            items_per_bin = min(residual // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            if bins_used < num_bins:
                bins_by_residual[residual].append((pattern, num_bins - bins_used))
            elif not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
            bins_by_residual[residual - items_per_bin * length].append(
                ((*pattern, (length, items_per_bin)), bins_used)
            )
            residual_mask |= 1 << residual - items_per_bin * length
            remaining -= bins_used * items_per_bin
    return [group for groups in bins_by_residual[:capacity] for group in groups]


def _smear_bits(bits: int, width: int) -> int:
    """Extend each set bit to the ``width - 1`` bits above it. Return 0 if ``width`` is 0."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        bits = bits | bits << step
        covered = covered + step
    return bits if width else 0


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Sets of lengths and subset sums are stored as integer bitsets."""

    def __init__(self, counts: np.ndarray, effort: int):
        self._counts, self._effort = counts.copy(), effort
        self._path: PackingPlan = []
        self._used = 0
        self._best = best_fit_decreasing(counts)
        self._best_bins = count_bins(self._best)

    def run(self) -> PackingPlan:
        min_bins = lower_bound(self._counts)
        stack = [self._branches()]
        while stack and self._best_bins > min_bins and self._effort > 0:
            if not next(stack[-1], False):
                stack.pop()
                continue
            if len(stack) % _INCUMBENT_INTERVAL == 0 or not self._counts.any():
                self._finish_by_best_fit()
            if self._counts.any():
                stack.append(self._branches())
        self._finish_by_best_fit()
        return self._best

    def _finish_by_best_fit(self) -> None:
        remaining_plan = best_fit_decreasing(self._counts)
        self._effort -= len(remaining_plan)
        if self._used + count_bins(remaining_plan) < self._best_bins:
            self._best, self._best_bins = (
                self._path + remaining_plan,
                self._used + count_bins(remaining_plan),
            )

    def _branches(self) -> Iterator[bool]:
        """Branch on each pattern for the longest item's bin that could beat the incumbent; backtrack when resumed.

        Each pattern is first applied to as many bins as the remaining items allow, and then to a single bin.
        """
        num_tried = 0
        # Re-enumerate patterns after backtracking so that suspended branches don't keep subset-sum tables in memory.
        while patterns := list(
            islice(self._completions(), num_tried, 4 * num_tried + 1)
        ):
            num_tried += len(patterns)
            for pattern in patterns:
                lengths, item_counts = np.array(pattern).T
                for num_bins in dict.fromkeys(
                    [(self._counts[lengths] // item_counts).min().item(), 1]
                ):
                    self._counts[lengths] -= num_bins * item_counts
                    self._used += num_bins
                    self._path.append((pattern, num_bins))
                    self._effort -= 50
                    if self._used + lower_bound(self._counts) < self._best_bins:
                        yield True
                    self._path.pop()
                    self._used -= num_bins
                    self._counts[lengths] += num_bins * item_counts

    def _completions(self) -> Iterator[BinPattern]:
        """Yield undominated patterns containing the longest item, by increasing waste, up to the waste budget."""
        counts = self._counts.copy()
        capacity = len(self._counts) - 1
        max_waste = (self._best_bins - 1 - self._used) * capacity - int(
            np.arange(capacity + 1) @ counts
        )
        longest = np.flatnonzero(counts)[-1].item()
        counts[longest] -= 1
        residual = capacity - longest
        for completion in (
            [((residual, 1),)]
            if counts[residual]
            else self._undominated(counts, residual, max_waste)
        ):
            yield tuple((Counter({longest: 1}) + Counter(dict(completion))).items())

    def _undominated(
        self, counts: np.ndarray, residual: int, max_waste: int
    ) -> Iterator[BinPattern]:
        """Yield undominated patterns: those where no excluded item can replace a subset without adding waste."""
        lengths = np.flatnonzero(counts[: residual + 1]).tolist()
        available = counts[lengths].tolist()
        capacity_mask = (2 << residual) - 1
        subset_sums = [1]
        for length, count in zip(lengths, available, strict=True):
            sums = subset_sums[-1]
            for _ in range(min(count, residual // length)):
                if not (new_sums := sums << length & capacity_mask & ~sums):
                    break
                sums |= new_sums
            subset_sums.append(sums)
        self._effort -= len(lengths)

        def extend(
            end: int,
            target: int,
            waste: int,
            single_sums: int,
            multi_sums: int,
            excluded: int,
        ) -> Iterator[BinPattern]:
            """Extend a partial pattern. ``single_sums`` and ``multi_sums`` are its one- and multi-item subset sums."""
            dominating = _smear_bits(multi_sums, waste + 1) | _smear_bits(
                (single_sums | 1) << 1, waste
            )
            if not target:
                yield from [] if dominating & excluded else [()]
            elif end == len(lengths) or not (dominating & excluded) >> lengths[end]:
                for index in reversed(range(bisect_right(lengths, target, hi=end))):
                    self._effort -= 1
                    if self._effort <= 0 or not subset_sums[index + 1] >> target & 1:
                        return
                    length = lengths[index]
                    for num_items in range(
                        min(available[index], target // length), 0, -1
                    ):
                        if subset_sums[index] >> target - num_items * length & 1:
                            next_single, next_multi = single_sums, multi_sums
                            for _ in range(num_items):
                                next_single, next_multi = (
                                    next_single | 1 << length,
                                    next_multi | (next_single | next_multi) << length,
                                )
                            next_excluded = (
                                excluded ^ (num_items == available[index]) << length
                            )
                            for suffix in extend(
                                index,
                                target - num_items * length,
                                waste,
                                next_single,
                                next_multi,
                                next_excluded,
                            ):
                                yield (length, num_items), *suffix

        available_mask = int.from_bytes(
            np.packbits(counts[: residual + 1] > 0, bitorder="little"), "little"
        )
        for waste in range(min(max_waste, residual) + 1):
            if subset_sums[-1] >> residual - waste & 1:
                yield from extend(
                    len(lengths), residual - waste, waste, 0, 0, available_mask
                )


def solve_bin_packing(counts: np.ndarray, effort: int = 2_000_000) -> PackingPlan:
    """Return the best packing plan found, which never uses more bins than best fit decreasing.

    The search stops when the plan is proven optimal or after ``effort`` steps, which bounds the runtime.
    """
    return _BranchAndBoundSearch(counts, effort).run()
