"""Bin packing for a histogram of item lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP chooses how many bins use each
configuration, minimizing the total while covering the demand for every length. Its size depends
only on the bin capacity, not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# (length, count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Maximum fraction of a length's demand covered in one step.
_STEP_SIZE = 1 / 2
# Exponential decay rate: a price falls by a factor of exp(_PRICE_DECAY) over its full demand.
_PRICE_DECAY = 0.1
# Long items start at a slightly higher price per token because they are harder to pack.
_PRICE_EXPONENT = 1.1
# Configurations within this fraction of the highest total price can be used without repricing.
_TOLERANCE = 0.025


def plan_bins(demand: np.ndarray) -> dict[Configuration, int]:
    """Return the bin count per configuration, packing exactly `demand[length]` items per length.

    The bin capacity is the last index of `demand`. The fractional solution is rounded down, and
    the remaining items are packed with best-fit decreasing.
    """
    bins = Counter()
    remaining = demand.astype(np.int64)
    for configuration, amount in solve_lp_relaxation(demand).items():
        num_bins = min(
            math.floor(amount + 1e-9),
            *(remaining[size] // n for size, n in configuration)
        )
        if num_bins:
            bins[configuration] = int(num_bins)
            for size, count in configuration:
                remaining[size] -= num_bins * count
    return _pack_best_fit(bins, remaining)


def solve_lp_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Approximate the LP with multiplicative weights (Garg and Koenemann, 1998; Fleischer, 2000).

    Every length has a price. Each iteration solves a knapsack problem to find the highest-priced
    configurations and increases their amounts. The prices of the lengths they cover decay
    exponentially, and drop to zero once demand is met.
    """
    capacity = len(demand) - 1
    prices = np.where(
        demand > 0, (np.arange(capacity + 1) / capacity) ** _PRICE_EXPONENT, 0
    )
    required = demand.tolist()
    remaining = demand.astype(float).tolist()
    amounts = Counter()
    while prices.any():
        best_values, last_items = _solve_knapsack(prices)
        values = prices + best_values[::-1]
        active_mask = prices > 0
        threshold = (1 - _TOLERANCE) * best_values[-1]
        candidates = np.flatnonzero(active_mask & (values >= threshold))
        current_prices, is_active = prices.tolist(), active_mask.tolist()
        for first_item in candidates[
            np.argsort(-values[candidates], kind="stable")
        ].tolist():
            items = Counter([first_item])
            space = capacity - first_item
            while space:
                items[last_items[space]] += is_active[last_items[space]]
                space -= last_items[space]
            configuration = _to_configuration(items)
            while all(current_prices[size] for size, _ in configuration) and (
                sum(current_prices[size] * count for size, count in configuration)
                >= threshold
            ):
                amount = min(
                    min(remaining[size], _STEP_SIZE * required[size]) / n
                    for size, n in configuration
                )
                amounts[configuration] += amount
                for size, count in configuration:
                    remaining[size] -= amount * count
                    decay = math.exp(-_PRICE_DECAY * amount * count / required[size])
                    current_prices[size] *= (
                        decay if remaining[size] > 1e-9 * required[size] else 0
                    )
        prices = np.array(current_prices)
    return amounts


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack, returning the best total price and last item per capacity."""
    best_values = np.zeros(len(prices))
    last_items = [0]
    reversed_prices = prices[:0:-1].copy()
    for capacity in range(1, len(prices)):
        values = reversed_prices[-capacity:] + best_values[:capacity]
        prev_capacity = int(values.argmax())
        best_values[capacity] = values[prev_capacity]
        last_items.append(capacity - prev_capacity)
    return best_values, last_items


def _to_configuration(items: Counter) -> Configuration:
    return tuple(sorted((+items).items(), reverse=True))


def _pack_best_fit(
    bins: dict[Configuration, int], remaining: np.ndarray
) -> dict[Configuration, int]:
    """Pack the remaining items with best-fit decreasing, batching identical bins and items."""
    capacity = len(remaining) - 1
    bin_groups = sorted(
        (capacity - sum(s * n for s, n in config), config, bins[config])
        for config in bins
    )
    for size in np.flatnonzero(remaining)[::-1].tolist():
        num_items = int(remaining[size])
        while num_items:
            idx = bisect_left(bin_groups, (size,))
            space, config, num_bins = (
                bin_groups.pop(idx)
                if idx < len(bin_groups)
                else (capacity, (), math.inf)
            )
            items_per_bin = min(space // size, num_items)
            num_filled = min(num_bins, num_items // items_per_bin)
            new_config = _to_configuration(
                Counter(dict(config)) + Counter({size: items_per_bin})
            )
            insort(bin_groups, (space - items_per_bin * size, new_config, num_filled))
            if config and num_filled < num_bins:
                insort(bin_groups, (space, config, num_bins - num_filled))
            num_items -= items_per_bin * num_filled
    plan = Counter()
    for _, config, num_bins in bin_groups:
        plan[config] += num_bins
    return dict(plan)
