"""Optimise the waterfall order and floors for one market. This module runs inside Spark tasks.

An offer should be accepted exactly when it exceeds the expected value of the remaining waterfall.
An instance placed above a waterfall with expected value ``v`` therefore gets the floor ``v`` and
raises the expected value to ``v + fill_rate * E[max(offer - v, 0)]``. This is monotonic in ``v``,
so an optimal order is a first instance followed by the optimal order of the rest, which can be
found by dynamic programming over subsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

_WINDOW_SIZE = 7


class Offer(NamedTuple):
    """An instance that fills requests with probability ``fill_rate``, at a log-normal price."""

    fill_rate: float
    location: float
    spread: float

    @property
    def mean(self) -> float:
        return math.exp(self.location + self.spread**2 / 2)

    def on_top_of(self, fallback_value: float) -> float:
        """Return the expected value with this instance above a waterfall worth ``fallback_value``."""
        if not self.spread or not fallback_value:
            return fallback_value + self.fill_rate * max(self.mean - fallback_value, 0)
        z = (self.location - math.log(fallback_value)) / self.spread
        expected_excess = self.mean * _normal_cdf(
            z + self.spread
        ) - fallback_value * _normal_cdf(z)
        return fallback_value + self.fill_rate * expected_excess


def compute_expected_values(
    offers_bottom_up: Sequence[Offer], fallback_value: float = 0.0
) -> list[float]:
    """Return the waterfall's expected value initially and after adding each offer on top."""
    return list(
        accumulate(
            offers_bottom_up,
            lambda acc, offer: offer.on_top_of(acc),
            initial=fallback_value,
        )
    )


def optimize_order(offers: Sequence[Offer]) -> list[int]:
    """Return the offer indices in optimised waterfall order, from bottom to top.

    Reorders each sliding window of seven instances optimally until no window improves. The result
    is a global optimum for up to seven instances, and a local optimum for more.
    """
    order = sorted(range(len(offers)), key=lambda index: offers[index].mean)
    improved = True
    while improved:
        improved = False
        for start in range(max(len(order) - _WINDOW_SIZE, 0) + 1):
            window = order[start : start + _WINDOW_SIZE]
            current_values = compute_expected_values(
                [offers[index] for index in order[: start + _WINDOW_SIZE]]
            )
            best_value, best_order = _optimize_window(
                offers, window, current_values[start]
            )
            if best_value > current_values[-1] * (1 + 1e-10):
                order[start : start + _WINDOW_SIZE], improved = best_order, True
    return order


def _optimize_window(
    offers: Sequence[Offer], indices: list[int], fallback_value: float
) -> tuple[float, list[int]]:
    best_by_subset = [(fallback_value, [])]
    for subset in range(1, 1 << len(indices)):
        bits = (bit for bit in range(len(indices)) if subset >> bit & 1)
        candidates = [
            (indices[bit], *best_by_subset[subset ^ 1 << bit]) for bit in bits
        ]
        best_by_subset.append(
            max(
                (offers[top].on_top_of(value), [*rest, top])
                for top, value, rest in candidates
            )
        )
    return best_by_subset[-1]


def _normal_cdf(z: float) -> float:
    return math.erfc(-z / math.sqrt(2)) / 2
