"""Proportional allocation of a total by weight, using exact arithmetic."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap among the remaining shares."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[i] = min(total * weights[i] / remaining_weight, Fraction(caps[i]))
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def apportion_sainte_lague(votes: Sequence[Fraction | int], seats: int) -> list[int]:
    """Assign each seat to the highest quotient ``votes / (2 * allocated + 1)``, breaking ties by lowest index.

    Increasing ``seats`` never reduces an allocation. All quotients above a safe bound are allocated up front, so the
    running time is independent of the number of seats. If there are no votes, no seats are allocated.
    """
    if not (total := sum(votes)):
        return [0] * len(votes)
    initial_scale = Fraction(max(2 * seats - len(votes), 0)) / total
    allocated = [math.floor((vote * initial_scale + 1) / 2) for vote in votes]
    heap = [
        (-Fraction(vote) / (2 * allocated[i] + 1), i)
        for i, vote in enumerate(votes)
        if vote
    ]
    heapq.heapify(heap)
    for _ in range(seats - sum(allocated)):
        i = heap[0][1]
        allocated[i] += 1
        heapq.heapreplace(heap, (-Fraction(votes[i]) / (2 * allocated[i] + 1), i))
    return allocated
