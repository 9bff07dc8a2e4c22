"""Bin packing on a length histogram, using the Gilmore-Gomory configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimizes the fractional
number of bins whose configurations cover the histogram. It is solved by multiplicative weights
and then rounded. Time and memory depend on the capacity, not on the number of items.
"""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np


class SolverSchedule(NamedTuple):
    """Solver settings: cover demand ``coverings`` times, scaling weights by ``e**-rate`` each time.

    A knapsack DP table is reused while its solutions are within ``tolerance`` of the best value.
    """

    coverings: int
    rate: float
    tolerance: float


# Low decay rates find the fullest bins. High rates are needed when some lengths are hard to place.
SCHEDULES = (
    SolverSchedule(4, 0.001, 0.001),
    SolverSchedule(8, 0.03, 0.01),
    SolverSchedule(24, 0.5, 0.05),
)
# Stop trying schedules once a solution is within this relative gap of the total item volume.
OPTIMALITY_TOLERANCE = 0.002
# The LP is solved once per entry, and that fraction of its solution is rounded to whole bins.
ROUNDING_FRACTIONS = (0.8, 0.8, 0.8)
# A configuration that leaves at most this fraction of a bin empty is rounded to a full bin.
SMALL_GAP = 1 / 64

PackingPlan = Counter[tuple[int, ...]]


def plan_bins(histogram: np.ndarray) -> PackingPlan:
    """Return the number of bins per configuration, so that every item is placed exactly once.

    ``histogram[n]`` is the number of items of length ``n``, for ``n`` from 0 to the bin capacity.
    ``histogram[0]`` must be zero.
    """
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    plan = Counter()
    # These exact-fit bins are part of some optimal packing, so they can be left out of the LP.
    _open_bins(plan, remaining, (capacity,))
    for length in np.flatnonzero(remaining[: capacity // 2 + 1]).tolist():
        _open_bins(plan, remaining, (capacity - length, length))
    for fraction in ROUNDING_FRACTIONS:
        solution = sorted(solve_configuration_lp(remaining).items(), reverse=True)
        _round_solution(
            plan, remaining, [(slots, fraction * amount) for slots, amount in solution]
        )
    while remaining.any():
        _open_bins(plan, remaining, _fill_bin((capacity,), remaining))
    return plan


def solve_configuration_lp(demand: np.ndarray) -> PackingPlan:
    """Return fractional bin counts per configuration (longest item first) that cover ``demand``.

    Each length has its own constraint. Of the schedules tried, the one with the fewest bins is used.
    """
    lower_bound = demand @ np.arange(len(demand)) / (len(demand) - 1)
    solutions = []
    for schedule in SCHEDULES:
        solutions.append(run_multiplicative_weights(demand, schedule))
        if solutions[-1].total() <= (1 + OPTIMALITY_TOLERANCE) * lower_bound + 1:
            break
    return min(solutions, key=Counter.total)


def run_multiplicative_weights(
    demand: np.ndarray, schedule: SolverSchedule
) -> PackingPlan:
    """Run the multiplicative weights solver with a single schedule.

    Each step picks the highest-value configuration at the current weights, adds as much of it as
    possible without covering any active length more than once, and decays the covered weights.
    """
    coverings, rate, tolerance = schedule
    prices = np.where(demand > 0, np.arange(len(demand), dtype=float), 0)
    required = demand.tolist()
    coverage = Counter()
    solution = Counter()
    while prices.any():
        dp_table, best_value = solve_knapsack(prices), 0
        # Prices only decrease, so a DP table's first solution is an upper bound on later ones.
        while counts := find_best_configuration(prices, dp_table, required):
            value = sum(prices[length] * n for length, n in counts.items())
            if value < (1 - tolerance) * (best_value := max(best_value, value)):
                break
            step_limits = {
                length: min(1, coverings - coverage[length]) for length in counts
            }
            amount = min(
                step_limits[length] * required[length] / n
                for length, n in counts.items()
            )
            solution[tuple(sorted(counts.elements(), reverse=True))] += (
                amount / coverings
            )
            for length, n in counts.items():
                coverage[length] += amount * n / required[length]
                is_active = coverage[length] < coverings - 1e-9
                prices[length] = is_active * length * math.exp(-rate * coverage[length])
    return solution


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack for each capacity, where length ``n`` is worth ``prices[n]``."""
    dp_table = np.zeros(len(prices))
    length = 0
    # Skip lengths dominated by combinations of shorter ones, which is most of them.
    while len(
        undominated := np.flatnonzero(prices[length:] > dp_table[length:] + 1e-9)
    ):
        length += int(undominated[0])
        size, price = length, prices[length]
        # Binary decomposition: groups of 1, 2, 4, ... items can form any item count.
        while size < len(dp_table):
            np.maximum(dp_table[size:], dp_table[:-size] + price, out=dp_table[size:])
            size, price = 2 * size, 2 * price
    return dp_table


def find_best_configuration(
    prices: np.ndarray, dp_table: np.ndarray, limits: list[int]
) -> Counter[int]:
    """Reconstruct one configuration from the knapsack DP table, respecting per-length limits."""
    # Break ties in favor of the longest length.
    gains = np.where(prices > 0, prices * (1 + 1e-9), -np.inf)
    counts, free_space = Counter(), len(prices) - 1
    while (
        gains[
            length := int((gains[: free_space + 1] + dp_table[free_space::-1]).argmax())
        ]
        > 0
    ):
        counts[length] += 1
        free_space -= length
        if counts[length] == limits[length]:
            gains[length] = -np.inf
    return counts


def _round_solution(
    plan: PackingPlan, remaining: np.ndarray, solution: list[tuple[tuple, float]]
) -> None:
    """Open whole bins for each configuration, carrying the fractional remainder to the next."""
    carry = 0.0
    for slots, amount in solution:
        carry += amount
        while carry >= 1 and (contents := _fill_bin(slots, remaining)):
            carry -= _open_bins(plan, remaining, contents, most=int(carry))


def _fill_bin(slots: tuple[int, ...], remaining: np.ndarray) -> tuple[int, ...]:
    """Select available items for one bin: the longest that fits each slot, then best fit.

    Rounding can exhaust a length before all its slots are filled. To compensate, if the slots
    nearly fill the bin, the last two items are chosen to fill it exactly.
    """
    remaining, contents, free_space = remaining.copy(), [], len(remaining) - 1
    fill_exactly = sum(slots) >= free_space * (1 - SMALL_GAP)
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        slot = slots[len(contents)] if len(contents) < len(slots) else free_space
        pair_candidates = candidates[
            remaining[free_space - candidates] > (2 * candidates == free_space)
        ]
        if remaining[free_space]:
            length = free_space
        elif (
            fill_exactly
            and len(pair_candidates)
            and len(contents) >= max(1, len(slots) - 2)
        ):
            target_length = slot if len(contents) == len(slots) - 2 else free_space / 2
            length = pair_candidates[np.abs(pair_candidates - target_length).argmin()]
        else:
            length = candidates[
                max(0, np.searchsorted(candidates, slot, side="right") - 1)
            ]
        contents.append(int(length))
        remaining[length] -= 1
        free_space -= length
    return tuple(sorted(contents, reverse=True))


def _open_bins(
    plan: PackingPlan, remaining: np.ndarray, contents: tuple, most: float = np.inf
) -> int:
    """Add as many bins with these ``contents`` as the remaining items allow, up to ``most``."""
    counts = Counter(contents)
    if n_bins := min(
        most, *(int(remaining[length]) // per_bin for length, per_bin in counts.items())
    ):
        plan[contents] += n_bins
        for length, per_bin in counts.items():
            remaining[length] -= n_bins * per_bin
    return n_bins
