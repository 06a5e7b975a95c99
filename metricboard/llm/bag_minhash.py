"""BagMinHash (Ertl, 2018): signatures whose per-slot collision probability equals the weighted Jaccard similarity."""

from __future__ import annotations

import numpy as np

from metricboard.llm.ragged import Ragged
from metricboard.llm.words import GOLDEN_GAMMA, hash_pair, mix

# When few Poisson processes remain active, each samples several points per pass, up to this total.
_POINTS_PER_PASS = 1 << 14


def compute_bag_signatures(
    bags: Ragged, weights: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature of ``num_slots`` values per bag of distinct element hashes. ``weights`` are integers >= 1.

    An element of weight w covers levels 1 to w. Each level is a Poisson process of rate 1 whose points are assigned
    to random slots, and each slot keeps its earliest point. Two bags match in a slot if and only if the earliest
    point of their union belongs to a level that both cover, which makes the estimate unbiased.

    Levels are not simulated individually. They are grouped into binary trees over 1, 2, 3-4, 5-8 and so on, and each
    tree is one process whose rate is the sum of its levels' rates. A point's level is chosen with one random bit per
    split, and the point is rejected if that level exceeds the weight, so the cost is logarithmic in the weight. A
    process stops once its time passes every slot minimum of its bag. All randomness is seeded by the element's hash.
    """
    trees = Ragged.ranges(
        np.zeros(len(weights), np.int64), np.frexp(weights - 1)[1] + 1
    )
    element_idx = trees.owners()
    levels_below = (1 << trees.values) >> 1
    bag_idx, rate, level_limit = (
        bags.owners()[element_idx],
        np.maximum(levels_below, 1),
        weights[element_idx] - levels_below,
    )
    state = hash_pair(bags.values[element_idx], trees.values.view(np.uint64))
    last_time = np.zeros(len(element_idx))

    min_times = np.full(len(bags) * num_slots, np.inf)
    signatures = np.zeros(len(bags) * num_slots, np.uint64)
    while len(state):
        steps = min(max(_POINTS_PER_PASS // len(state), 1), num_slots)
        states = (
            state + GOLDEN_GAMMA * np.arange(1, steps + 1, dtype=np.uint64)[:, None]
        )
        random_bits = mix(states)
        times = np.log(((random_bits >> 11).view(np.int64) + 1) * 2.0**-53) / -rate
        times[0] += last_time
        if steps > 1:
            np.cumsum(times, axis=0, out=times)

        points = mix(random_bits)
        slot_idx = bag_idx * num_slots + (
            (points >> 32).view(np.int64) * num_slots >> 32
        )
        accepted_times = np.where(
            points.view(np.int64) & (rate - 1) < level_limit, times, np.inf
        )
        np.minimum.at(min_times, slot_idx.ravel(), accepted_times.ravel())
        min_idx = np.flatnonzero(min_times[slot_idx] == times)
        signatures[slot_idx.ravel()[min_idx]] = points.ravel()[min_idx]

        active_idx = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[bag_idx]
        )
        bag_idx, rate, level_limit, state, last_time = (
            values[active_idx]
            for values in (bag_idx, rate, level_limit, states[-1], times[-1])
        )
    return signatures.reshape(-1, num_slots)
