"""Plan a bin packing from a histogram of lengths, using linear grouping.

Based on Fernandez de la Vega and Lueker (1981): large items are rounded up within groups of equal
cardinality, a linear programme (LP) chooses configurations of the few remaining sizes, actual
lengths replace the rounded ones, and best fit adds the small items. Identical bins are run-length
encoded, so the running time depends on the capacity and not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_PIVOTS_PER_SIZE = 20
_TOLERANCE = 1e-7


class Bins(NamedTuple):
    """A run of `count` identical bins, each with `free` space and (length, copies) `contents`."""

    count: int
    free: int
    contents: tuple[tuple[int, int], ...] = ()

    def filled(self, count: int, length: int, copies: int) -> "Bins":
        return Bins(
            count, self.free - length * copies, (*self.contents, (length, copies))
        )


def plan_bins(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Bins]:
    """Plan the bins for `histogram[length]` items of each length from 1 to `capacity`.

    Items of up to `small_share * capacity` count as small. The rest are split into `groups` groups.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    large = {
        size: n
        for size, n in histogram.items()
        if small_share * capacity < size < capacity
    }
    groups_by_size = linear_groups(large, groups)
    sizes = np.array(list(groups_by_size), np.int64)
    demands = np.array(
        [sum(n for _, n in queue) for queue in groups_by_size.values()], float
    )
    bins = [
        run
        for configuration, count in solve_configuration_lp(sizes, demands, capacity)
        for run in _assign_items_to_slots(
            Bins(count, capacity), configuration, groups_by_size
        )
    ]
    remaining = Counter(histogram)
    for run in bins:
        for length, copies in run.contents:
            remaining[length] -= run.count * copies
    return best_fit_decreasing(bins, +remaining, capacity)


def linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each group's rounded-up size to its (length, count) pairs, longest first."""
    cardinality = -(-sum(histogram.values()) // groups)
    groups_by_size, free_slots = {}, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                members = groups_by_size.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(count, free_slots)
            members.append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups_by_size


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP and return (item sizes, bin count) pairs, rounding counts down.

    Uses the revised simplex method with the column generation of Gilmore and Gomory (1961).
    Every basis is a feasible packing, so the pivot limit may waste space but never drops an item.
    """
    basis = np.eye(len(sizes), dtype=np.int64)
    inverse = np.eye(len(sizes))
    # Groups have equal cardinality, so perturb the demands to prevent cycling.
    bin_counts = demands + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        column = _solve_pricing_knapsack(sizes, prices, capacity)
        if prices @ column <= 1 + _TOLERANCE:
            break
        direction = inverse @ column
        rows = np.flatnonzero(direction > _TOLERANCE)
        pivot_row = rows[np.argmin(bin_counts[rows] / direction[rows])]
        multipliers = direction / direction[pivot_row]
        multipliers[pivot_row] -= 1 / direction[pivot_row]
        inverse -= np.outer(multipliers, inverse[pivot_row])
        bin_counts -= multipliers * bin_counts[pivot_row]
        basis[pivot_row] = column
    solution = zip(basis, bin_counts.astype(np.int64).tolist(), strict=True)
    return [
        (np.repeat(sizes, column).tolist(), count)
        for column, count in solution
        if count > 0
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item count per size that maximises a bin's total price (unbounded knapsack)."""
    # Prune dominated sizes: a candidate must have a higher price than every smaller size.
    order = np.argsort(sizes)
    max_smaller_price = np.maximum.accumulate(np.insert(prices[order][:-1], 0, 0))
    candidates = order[prices[order] > max_smaller_price + _TOLERANCE]
    # `dp[capacity + free]` is the best price for `free` space; negative `free` is infeasible.
    dp = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    step = sizes[candidates[0]]
    for start in range(capacity + step, len(dp), step):
        windows = np.lib.stride_tricks.sliding_window_view(
            dp, min(step, len(dp) - start)
        )
        dp[start : start + step] = (
            windows[start - sizes[candidates]] + prices[candidates, None]
        ).max(0)
    column = np.zeros(len(sizes), np.int64)
    free = capacity
    while free >= step:
        best = candidates[
            np.argmax(dp[capacity + free - sizes[candidates]] + prices[candidates])
        ]
        column[best] += 1
        free -= sizes[best]
    return column


def _assign_items_to_slots(
    empty_bins: Bins,
    configuration: list[int],
    groups_by_size: dict[int, deque[tuple[int, int]]],
) -> list[Bins]:
    """Fill the slots in a run of identical bins with actual items from the matching groups.

    If there are several slots, the smallest is left to best fit, which assigns the longest item
    that fits the bin's actual free space. This reclaims the slack from rounding, which is usually
    too little for any small item.
    """

    def fill_slot(run: Bins, members: deque[tuple[int, int]]) -> Iterator[Bins]:
        n_unfilled = run.count
        while n_unfilled and members:
            length, count = members.popleft()
            if count > n_unfilled:
                members.appendleft((length, count - n_unfilled))
            yield run.filled(min(count, n_unfilled), length, 1)
            n_unfilled -= min(count, n_unfilled)
        if n_unfilled:
            yield run._replace(count=n_unfilled)

    runs = [empty_bins]
    for size in configuration[:-1] or configuration:
        runs = [
            subrun for run in runs for subrun in fill_slot(run, groups_by_size[size])
        ]
    return [run for run in runs if run.contents]


def best_fit_decreasing(
    bins: list[Bins], histogram: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Pack each item, longest first, into the fullest bin it fits, or a new bin if none fits."""
    get_free = attrgetter("free")
    bins = sorted(bins, key=get_free)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(bins, length, key=get_free)
            run = bins.pop(index) if index < len(bins) else Bins(count, capacity)
            # The chosen bin remains the best fit for items of this length until no more fit.
            copies = min(run.free // length, count)
            bins_used = min(run.count, count // copies)
            insort(bins, run.filled(bins_used, length, copies), key=get_free)
            if run.contents and bins_used < run.count:
                insort(bins, run._replace(count=run.count - bins_used), key=get_free)
            count -= bins_used * copies
    return bins
