"""BagMinHash: signatures whose collision probability equals the bags' weighted Jaccard similarity.

See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018. An element of weight w
covers the levels 1 to w. Each level is a Poisson process seeded by the element and the level. Each
point is assigned to a random signature component, and a component keeps its earliest point. Levels
are never enumerated: a range of levels is treated as one process with their combined rate, and is
bisected only while its first point is early enough to affect the signature. The cost per element is
therefore roughly logarithmic in its weight.
"""

from collections.abc import Iterator

import numpy as np

from rotunda.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    parent_row_indices,
    concat_ranges,
    row_sums,
)

_POINTS_PER_BATCH = 1 << 13


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, bag_sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a signature of ``num_hashes`` components for each bag of distinct hashed ``elements``.

    ``weights`` are positive integers. Empty bags all get the same signature.
    """
    bag_idx = parent_row_indices(bag_sizes)
    # Each point is packed as its arrival time (a 32-bit float) followed by a 32-bit identifier.
    min_points = np.full(
        (len(bag_sizes), num_hashes), np.iinfo(np.uint64).max, np.uint64
    )
    # About 95% of bags fill every component by this time; the rest retry with a longer horizon.
    horizon = (
        num_hashes
        * (np.log(num_hashes) + 3)
        / np.maximum(row_sums(weights, bag_sizes), 1)
    )
    while len(bag_idx):
        element_idx, seed, time = _find_active_levels(
            elements, weights, horizon[bag_idx]
        )
        for point_bag_idx, hashes, times in _generate_points(
            bag_idx[element_idx], seed, time, horizon
        ):
            component = ((hashes >> 32) * num_hashes >> 32).view(np.int64)
            points = _time_to_bits(times) << 32 | hashes & 0xFFFFFFFF
            np.minimum.at(
                min_points.ravel(),
                (point_bag_idx * num_hashes + component).ravel(),
                points.ravel(),
            )
        unfinished = (min_points.max(axis=1) >> 32 >= _time_to_bits(horizon))[bag_idx]
        bag_idx = bag_idx[unfinished]
        elements = elements[unfinished]
        weights = weights[unfinished]
        horizon *= 1.5
    return min_points.astype(np.uint32)


def _find_active_levels(elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray):
    """Return the element index, seed and first arrival time of each active level.

    A level is active if it is within its element's weight and has a point before the horizon. The
    search starts from the ranges (0, 1], (1, 2], (2, 4] and so on. When a range is bisected, one
    half inherits its first point, and the other adds an exponential delay at its own rate.
    """

    def compute_seeds() -> np.ndarray:
        return mix64(
            elements[element_idx] + (low + high).view(np.uint64) * GOLDEN_GAMMA
        )

    n_ranges = np.frexp(weights - 1)[1] + 1
    element_idx, high = parent_row_indices(n_ranges), 1 << concat_ranges(0, n_ranges)
    low = high >> 1
    seed, levels = compute_seeds(), []
    time = _sample_exponential(seed) / (high - low)
    while len(element_idx):
        is_active = (time <= horizon[element_idx]) & (low < weights[element_idx])
        leaf_idx = np.flatnonzero(is_active & (high - low == 1))
        levels.append((element_idx[leaf_idx], seed[leaf_idx], time[leaf_idx]))
        split_idx = np.flatnonzero(is_active & (high - low > 1))
        middle = low[split_idx] + high[split_idx] >> 1
        upper_inherits = seed[split_idx] & 1 == 1
        low, high = np.append(low[split_idx], middle), np.append(
            middle, high[split_idx]
        )
        element_idx, time = np.tile(element_idx[split_idx], 2), np.tile(
            time[split_idx], 2
        )
        seed = compute_seeds()
        time += (
            np.append(upper_inherits, ~upper_inherits)
            * _sample_exponential(seed)
            / (high - low)
        )
    return map(np.concatenate, zip(*levels))


def _generate_points(
    bag_idx: np.ndarray, seed: np.ndarray, time: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's points up to its bag's horizon, several at a time once few levels remain."""
    while len(bag_idx):
        seed_offsets = (
            np.arange(
                1, min(_POINTS_PER_BATCH // len(bag_idx), 256) + 2, dtype=np.uint64
            )
            * GOLDEN_GAMMA
        )
        hashes = mix64(seed + seed_offsets[:, None])
        intervals = _sample_exponential(mix64(hashes))
        next_times = time + (
            np.cumsum(intervals, axis=0) if len(seed_offsets) > 1 else intervals
        )
        yield bag_idx, hashes, next_times - intervals
        active_idx = np.flatnonzero(next_times[-1] <= horizon[bag_idx])
        bag_idx = bag_idx[active_idx]
        seed = seed[active_idx] + seed_offsets[-1]
        time = next_times[-1, active_idx]


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert random bits to exponentially distributed samples with mean 1."""
    return -np.log(((random_bits >> 12).view(np.int64) + 0.5) / (1 << 52))


def _time_to_bits(times: np.ndarray) -> np.ndarray:
    return times.astype(np.float32).view(np.uint32).astype(np.uint64)
