"""Plan sequence packing from a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The Gilmore-Gomory LP covers the
histogram with the minimum fractional number of configurations. It is solved approximately with
multiplicative weights: each length has a price, and a knapsack solver finds the highest-value
configuration. Prices decay multiplicatively as their lengths are covered, and are scaled up between
passes for lengths that ended up in low-value configurations. Runtime depends on the sequence
capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]
Plan = Counter[Configuration]

# Maximum fraction of any length's pieces covered in one step.
STEP_FRACTION = 0.5
# A length's price decays by a total factor of exp(-LEARNING_RATE) as it becomes fully covered.
LEARNING_RATE = 0.002
# Reuse a knapsack table while its configurations are within this fraction of its optimum.
SLACK = 0.002
# Relative price bonus that breaks near ties in favor of long pieces, which are harder to place.
INITIAL_PRICE_OFFSET = 0.05
# Between passes, each price is multiplied by its length's shortfall raised to this power.
PRICE_CORRECTION_RATE = 0.15
# Stop within TOLERANCE (relative) of the lower bound, or after PATIENCE passes improve by less.
TOLERANCE = 1e-3
PATIENCE = 2


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Return the number of sequences per configuration, placing every piece exactly once.

    `histogram[length]` is the piece count, and the last index is the capacity. Rounding is tried on
    all configurations and on only the full ones, since the rest may pack better when split up.
    """
    solution = solve_fractional(histogram)
    full_configs = {
        config: solution[config]
        for config in solution
        if sum(config) == len(histogram) - 1
    }
    return min(
        (
            _best_fit_decreasing(*_round_solution(candidate, histogram))
            for candidate in (solution, full_configs)
        ),
        key=Counter.total,
    )


def solve_fractional(histogram: np.ndarray) -> Counter[Configuration]:
    """Return fractional configuration counts that cover the histogram exactly."""
    lengths = np.arange(len(histogram), dtype=np.float64)
    lower_bound = histogram @ lengths / lengths[-1]
    prices = np.where(histogram > 0, lengths, 0)
    best = latest = _greedy_cover(histogram, prices)
    stalled_passes = 0
    while (
        best.total() > (1 + TOLERANCE) * lower_bound + 1 and stalled_passes < PATIENCE
    ):
        prices = (
            prices
            * _compute_shortfalls(latest, prices, histogram) ** PRICE_CORRECTION_RATE
        )
        latest = _greedy_cover(histogram, prices)
        stalled_passes += latest.total() > (1 - TOLERANCE) * best.total()
        best = min(best, latest, key=Counter.total)
    return best


def _greedy_cover(
    histogram: np.ndarray, initial_prices: np.ndarray
) -> Counter[Configuration]:
    """Run one pass, adding the highest-value configuration until the histogram is covered."""
    uncovered = histogram.astype(np.float64)
    prices = initial_prices.copy()
    solution = Counter()
    while prices.any():
        dp_table = solve_knapsack(prices)
        config = _backtrack_best_configuration(prices, dp_table, histogram)
        min_value = (1 - SLACK) * prices[list(config)].sum()
        while config and prices[list(config)].sum() >= min_value:
            length_counts = Counter(config)
            amount = min(
                min(STEP_FRACTION * histogram[n], uncovered[n]) / length_counts[n]
                for n in length_counts
            )
            solution[config] += amount
            for length, count in length_counts.items():
                uncovered[length] -= amount * count
                prices[length] *= np.exp(
                    -LEARNING_RATE * amount * count / histogram[length]
                )
                prices[length] *= uncovered[length] > 1e-9 * histogram[length]
            config = _backtrack_best_configuration(prices, dp_table, histogram)
    return solution


def _compute_shortfalls(
    solution: Counter, prices: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the geometric mean ratio of capacity to configuration value for each length."""
    log_sums = np.zeros(len(prices))
    for config, amount in solution.items():
        ratio = (len(prices) - 1) / prices[list(config)].sum()
        np.add.at(log_sums, list(config), amount * np.log(ratio))
    return np.exp(log_sums / np.maximum(histogram, 1))


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price for each capacity."""
    dp_table = np.zeros(len(prices))
    for length in np.flatnonzero(prices).tolist():
        price = prices[length]
        while length < len(dp_table) and price > dp_table[length]:
            np.maximum(
                dp_table[length:], dp_table[:-length] + price, out=dp_table[length:]
            )
            length, price = 2 * length, 2 * price
    return dp_table


def _backtrack_best_configuration(
    prices: np.ndarray, dp_table: np.ndarray, histogram: np.ndarray
) -> Configuration:
    """Reconstruct a configuration from a knapsack table without exceeding the histogram counts."""
    adjusted_prices = np.where(prices > 0, prices * (1 + INITIAL_PRICE_OFFSET), -np.inf)
    free_space, selected = len(prices) - 1, Counter()
    while length := int(
        np.argmax(adjusted_prices[: free_space + 1] + dp_table[free_space::-1])
    ):
        selected[length] += 1
        free_space -= length
        if selected[length] == histogram[length]:
            adjusted_prices[length] = -np.inf
    return tuple(sorted(selected.elements(), reverse=True))


def _round_solution(
    solution: dict[Configuration, float], histogram: np.ndarray
) -> tuple[Plan, np.ndarray]:
    """Round by largest remainder while pieces are available. Return the plan and unplaced counts."""
    plan, remaining = Counter(), histogram.copy()
    floored = [(config, int(amount)) for config, amount in solution.items()]
    by_remainder = sorted(solution, key=lambda config: -(solution[config] % 1))
    for config, requested in floored + [(candidate, 1) for candidate in by_remainder]:
        length_counts = Counter(config)
        if allocated := int(
            min(
                requested,
                *(remaining[length] // n for length, n in length_counts.items()),
            )
        ):
            plan[config] += allocated
            for length, count in length_counts.items():
                remaining[length] -= allocated * count
    return plan, remaining


def _best_fit_decreasing(plan: Plan, remaining: np.ndarray) -> Plan:
    """Place the pieces left after rounding, longest first, where they leave the least free space."""
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, n) for lengths, n in plan.items()
    )
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_pieces = int(remaining[length])
        while num_pieces:
            index = bisect_left(groups, (length,))
            empty_group = capacity, (), num_pieces
            free_space, lengths, num_sequences = (
                groups.pop(index) if index < len(groups) else empty_group
            )
            per_sequence = min(free_space // length, num_pieces)
            num_filled = min(num_sequences, num_pieces // per_sequence)
            num_pieces -= num_filled * per_sequence
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < num_sequences:
                insort(groups, (free_space, lengths, num_sequences - num_filled))
    final_plan = Counter()
    for _, lengths, num_sequences in groups:
        final_plan[lengths] += num_sequences
    return final_plan
