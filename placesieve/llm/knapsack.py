"""Select whole documents to meet a length budget exactly, given only a histogram of document lengths."""

from collections.abc import Iterator

import numpy as np


def _bundles(
    lengths: np.ndarray, counts: np.ndarray, max_total: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(length index, count)`` bundles by binary splitting each count into 1, 2, 4, ... and a remainder.

    Any number of documents of one length that fits in ``max_total`` can be formed from these bundles.
    """
    remaining = np.minimum(counts, max_total // lengths)
    bundle_size = 1
    while len(indices := np.flatnonzero(remaining)):
        bundle_counts = np.minimum(remaining[indices], bundle_size)
        yield from zip(indices.tolist(), bundle_counts.tolist(), strict=True)
        remaining[indices] -= bundle_counts
        bundle_size *= 2


def solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many documents of each positive length give the total closest to ``budget``, the lower on a tie.

    Solves the bounded knapsack problem by dynamic programming over all sums up to twice the budget. Each sum keeps a
    backpointer to the first bundle that reached it, so earlier lengths are preferred.
    """
    reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros((len(reachable), 2), np.int64)
    for index, count in _bundles(lengths, counts, 2 * budget):
        if reachable[budget]:
            break
        weight = lengths[index] * count
        new_sums = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_sums], backpointers[new_sums] = True, (index, count)
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, count = backpointers[total]
        selected[index] += count
        total -= lengths[index] * count
    return selected


def sample_to_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    rng: np.random.Generator,
    reserve: int = 1 << 16,
) -> np.ndarray:
    """Return how many documents of each positive length to sample for ``budget``, which must not exceed their total.

    All but ``reserve`` of the budget is allocated proportionally, which preserves the length distribution. The
    knapsack solver only fills the remainder, so the size of its table does not grow with the corpus.
    """
    proportional_budget = max(budget - reserve, 0)
    fractional_parts, integer_parts = np.modf(
        counts * (proportional_budget / (lengths @ counts))
    )
    selected = integer_parts.astype(np.int64)
    round_up_idx = np.flatnonzero(fractional_parts)
    round_up_idx = round_up_idx[
        np.argsort(rng.random(len(round_up_idx)) / fractional_parts[round_up_idx])
    ]
    selected[
        round_up_idx[
            np.cumsum(lengths[round_up_idx]) <= proportional_budget - lengths @ selected
        ]
    ] += 1
    order = rng.permutation(len(lengths))
    selected[order] += solve_subset_sum(
        lengths[order], (counts - selected)[order], int(budget - lengths @ selected)
    )
    return selected
