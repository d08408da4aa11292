"""Compute a bin-packing plan from a histogram of piece lengths. The cost depends on the capacity, not the corpus size.

A *configuration* is a list of lengths that fit in one sequence. The configuration linear program (LP) chooses how often
to use each one, minimizing the number of sequences while using every length as often as it occurs.

The LP is solved with multiplicative weights. Each length has a weight, the exponential of its dual price, and a
configuration is used in proportion to the product of its lengths' weights, with a steep discount for unused capacity.
There are far too many configurations to enumerate, so a knapsack dynamic program over the capacity prices them all at
once, summing where the standard algorithm takes the maximum. Weights are then scaled up for underused lengths and down
for overused ones, until usage matches the histogram.

The fractional solution is rounded by sampling configurations from the same table and assigning each an integer number
of sequences. As pieces are consumed, the LP is re-solved for the remaining ones.

The discount alone barely distinguishes a full sequence from one with a gap of a token or two, and such gaps add up. The
first attempt therefore applies an extra penalty to any gap. This suits corpora with enough short pieces to fill every
sequence, and the search stops if it reaches the lower bound. Otherwise the LP is also solved without the penalty, and
the plan with fewer sequences is used.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# A completely empty sequence would be discounted by exp(-SHARPNESS); float64 limits this to about 700.
SHARPNESS = 600.0
# One penalty per attempt: a configuration with any unused capacity is further discounted by exp(-penalty).
GAP_PENALTIES = (8.0, 0.0)
FIRST_UPDATES, LATER_UPDATES = 60, 4
# Rounding assigns a configuration this fraction of its maximum sequence count, leaving pieces for other configurations.
ROUNDING_SHARE = 0.4
# Re-solve the LP whenever the remaining piece count drops to this fraction of the count at the last solve.
REOPTIMIZE_THRESHOLD = 0.8

_UNDERFLOW_THRESHOLD = 1e-290

Configuration = tuple[int, ...]


class ConfigurationProgram:
    """Configuration LP solver. Holds per-length ``weights`` and ``ways[n]``, the total weight of ways to fill ``n`` tokens."""

    def __init__(self, demand: np.ndarray, gap_penalty: float = 0.0):
        self.capacity = len(demand) - 1
        self.weights = demand / demand.sum()
        self._fullness = np.arange(len(demand)) / self.capacity
        self._discounts = self.ways = np.exp(
            -SHARPNESS * self._fullness - gap_penalty * (self._fullness > 0)
        )

    def price(self) -> np.ndarray:
        """Fill the knapsack table and return how often the fractional solution uses each length."""
        exact_ways = np.zeros(self.capacity + 1)
        reversed_weights = self.weights[::-1].copy()
        exact_ways[0] = 1
        for size in range(1, self.capacity + 1):
            exact_ways[size] = (
                exact_ways[:size]
                @ reversed_weights[self.capacity - size : self.capacity]
            )
        self.ways = np.convolve(exact_ways, self._discounts)[: self.capacity + 1]
        return self.weights * np.convolve(exact_ways, self.ways)[self.capacity :: -1]

    def solve(self, demand: np.ndarray, n_updates: int) -> None:
        """Update the weights. Step sizes are proportional to length and sum to one per sequence, so they never overshoot."""
        has_demand = demand > 0
        self.weights = self.weights * has_demand
        for _ in range(n_updates):
            demand_ratio = demand / np.maximum(self.price(), _UNDERFLOW_THRESHOLD)
            self.weights = (
                np.maximum(
                    self.weights * demand_ratio**self._fullness, _UNDERFLOW_THRESHOLD
                )
                * has_demand
            )
        self.price()

    def draw(
        self, remaining: np.ndarray, solved_demand: np.ndarray, rng: np.random.Generator
    ) -> Counter[int]:
        """Sample a configuration containing the longest remaining piece, weighted by the fractional solution."""
        available = remaining.copy()
        piece_weights = self.weights / np.maximum(solved_demand, 1)
        length_counts = Counter()
        free_space = self.capacity
        length = int(np.flatnonzero(remaining)[-1])
        while True:
            length_counts[length] += 1
            available[length] -= 1
            free_space -= length
            cum_weights = (
                available[: free_space + 1]
                * np.maximum(
                    piece_weights[: free_space + 1] * self.ways[free_space::-1],
                    _UNDERFLOW_THRESHOLD,
                )
            ).cumsum()
            if not cum_weights[-1]:
                return length_counts
            length = int(
                cum_weights.searchsorted(cum_weights[-1] * rng.random(), "right")
            )


def plan_sequences(histogram: np.ndarray, seed: int = 0) -> Counter[Configuration]:
    """Return the number of sequences per configuration, using exactly ``histogram[length]`` pieces of each length.

    The histogram is indexed from 0 to the capacity, and ``histogram[0]`` must be zero. Each configuration lists its
    longest piece first.
    """
    lower_bound = -(-int(histogram @ np.arange(len(histogram))) // (len(histogram) - 1))
    plans = []
    for gap_penalty in GAP_PENALTIES:
        plans.append(_solve_and_round(histogram, gap_penalty, seed))
        if plans[-1].total() == lower_bound:
            break
    return min(plans, key=Counter.total)


def _solve_and_round(
    histogram: np.ndarray, gap_penalty: float, seed: int
) -> Counter[Configuration]:
    remaining = histogram.astype(np.int64)
    rng = np.random.default_rng(seed)
    plan = +Counter({(len(histogram) - 1,): int(histogram[-1])})
    remaining[-1] = 0
    if not remaining.any():
        return plan
    program = ConfigurationProgram(remaining, gap_penalty)
    program.solve(remaining, FIRST_UPDATES)
    while remaining.any():
        solved_demand = remaining.copy()
        reoptimize_at = REOPTIMIZE_THRESHOLD * remaining.sum()
        program.solve(solved_demand, LATER_UPDATES)
        while remaining.sum() > reoptimize_at:
            length_counts = program.draw(remaining, solved_demand, rng)
            max_sequences = min(
                int(remaining[length]) // count
                for length, count in length_counts.items()
            )
            n_sequences = max(1, int(max_sequences * ROUNDING_SHARE))
            plan[tuple(sorted(length_counts.elements(), reverse=True))] += n_sequences
            for length, count in length_counts.items():
                remaining[length] -= count * n_sequences
    return plan
