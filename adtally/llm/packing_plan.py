"""Bin packing over a length histogram, using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits into one sequence. The LP minimises the
fractional number of sequences needed to cover the chunks of every length (Gilmore and Gomory,
1961). It is solved with multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each length has
a price, a knapsack solver finds the highest-value configuration, some amount of it is added to the
solution, and the prices of the covered lengths decay. Runtime depends on the capacity, not on the
number of chunks.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]

# Maximum fraction of a length's chunks covered in one step.
_STEP = 0.25
# Covering all chunks of a length decays its price by a factor of exp(-_RATE).
_RATE = 0.02
# The initial per-token price of the longest chunk is exp(_LEAD) times that of the shortest.
_LEAD = 0.02


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return sequence counts per configuration that hold exactly the histogram's chunks."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan, remaining = round_solution(solve_program(histogram, capacity), histogram)
    return pack_best_fit_decreasing(plan, remaining, capacity)


def solve_program(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return near-optimal fractional sequence counts that cover the histogram."""
    uncovered = {length: float(count) for length, count in histogram.items() if count}
    # Start long chunks at a higher per-token price so short ones remain to fill the last gaps.
    prices = {
        length: length * math.exp(_LEAD * length / capacity) for length in uncovered
    }
    solution = Counter()
    while uncovered:
        limits = {length: math.ceil(count) for length, count in uncovered.items()}
        knapsack = KnapsackSolver(prices, limits, capacity)
        # Reuse the DP table while it has configurations within one step's decay of the best value.
        value_threshold = knapsack.offers[0].value * math.exp(-_RATE * _STEP)
        for candidate in knapsack.offers:
            if candidate.value <= value_threshold:
                break
            length_counts = knapsack.pieces(candidate).items()
            if (
                sum(prices[length] * n for length, n in length_counts)
                <= value_threshold
            ):
                continue
            if any(
                n > math.ceil(uncovered.get(length, 0)) for length, n in length_counts
            ):
                continue
            step = max(
                1.0, _STEP * min(histogram[length] / n for length, n in length_counts)
            )
            amount = min(step, *(uncovered[length] / n for length, n in length_counts))
            solution[
                tuple(length for length, n in length_counts for _ in range(n))
            ] += amount
            for length, n in length_counts:
                prices[length] *= math.exp(-_RATE * amount * n / histogram[length])
                uncovered[length] -= amount * n
                if uncovered[length] < 1e-9 * histogram[length]:
                    del uncovered[length]
    return solution


class Offer(NamedTuple):
    value: float
    bundle: int


class KnapsackSolver:
    """Bounded knapsack solver using dynamic programming, with up to ``limits`` chunks per length.

    Lengths are added in ascending order, in bundles of 1, 2, 4, ... chunks. ``offers`` lists the
    best sequence ending with each bundle by descending value, so its first entry is the optimum.
    """

    def __init__(
        self, prices: Mapping[int, float], limits: Mapping[int, int], capacity: int
    ) -> None:
        self._capacity = capacity
        self._bundles = [
            (length, copies)
            for length, limit in sorted(limits.items())
            for copies in _binary_split(min(limit, capacity // length))
        ]
        # Row k stores, per capacity, the last bundle in the best packing of the first k bundles.
        self._last = np.full((len(self._bundles) + 1, capacity + 1), -1, np.int32)
        best_values = np.zeros(capacity + 1)
        candidates = []
        for k, (length, copies) in enumerate(self._bundles):
            size = copies * length
            value = copies * prices[length]
            candidates.append(Offer(value + best_values.item(capacity - size), k))
            # Later bundles are at least this length, so they never read beyond this bound.
            end = capacity - length + 1
            self._last[k + 1, :end] = self._last[k, :end]
            if size < end:
                with_bundle = best_values[: end - size] + value
                self._last[k + 1, size:end][with_bundle > best_values[size:end]] = k
                np.maximum(
                    best_values[size:end], with_bundle, out=best_values[size:end]
                )
        self.offers = sorted(candidates, reverse=True)

    def pieces(self, candidate: Offer) -> dict[int, int]:
        """Return the number of chunks of each length in a candidate, longest first."""
        length_counts = {}
        free_space = self._capacity
        k = candidate.bundle
        while k >= 0:
            length, copies = self._bundles[k]
            length_counts[length] = length_counts.get(length, 0) + copies
            free_space -= copies * length
            k = self._last.item(k, free_space)
        return length_counts


def round_solution(
    solution: Mapping[Configuration, float], histogram: Mapping[int, int]
) -> tuple[Counter[Configuration], Counter[int]]:
    """Round all counts down, then round up by largest remainder while enough chunks remain.

    Returns the integer sequence counts and the unassigned chunks.
    """
    plan, remaining = Counter(), Counter(histogram)
    floors = [
        (configuration, int(amount)) for configuration, amount in solution.items()
    ]
    fractional = [
        configuration for configuration, amount in solution.items() if amount % 1
    ]
    fractional.sort(key=lambda configuration: -(solution[configuration] % 1))
    for configuration, n_requested in [
        *floors,
        *((configuration, 1) for configuration in fractional),
    ]:
        length_counts = Counter(configuration)
        n_allocated = min(
            n_requested,
            *(remaining[length] // copies for length, copies in length_counts.items()),
        )
        plan[configuration] += n_allocated
        remaining.subtract(
            {length: n_allocated * copies for length, copies in length_counts.items()}
        )
    return +plan, +remaining


def pack_best_fit_decreasing(
    plan: Mapping[Configuration, int], length_counts: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Add each chunk, longest first, to the fullest sequence it fits in, or to a new sequence."""
    groups = sorted(
        (capacity - sum(configuration), configuration, count)
        for configuration, count in plan.items()
    )
    for length, n_remaining in sorted(length_counts.items(), reverse=True):
        while n_remaining:
            index = bisect_left(groups, (length,))
            free_space, configuration, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), 1)
            )
            n_assigned = min(count, n_remaining)
            insort(groups, (free_space - length, (*configuration, length), n_assigned))
            if n_assigned < count:
                insort(groups, (free_space, configuration, count - n_assigned))
            n_remaining -= n_assigned
    result = Counter()
    for _, configuration, count in groups:
        result[tuple(sorted(configuration, reverse=True))] += count
    return result


def _binary_split(total: int) -> list[int]:
    """Split ``total`` into 1, 2, 4, ... and a remainder, whose subset sums cover 0 to ``total``."""
    powers = [1 << bit for bit in range(total.bit_length() - 1)]
    return [*powers, total - sum(powers)]
