"""Word shingle bags (multisets), weighted Jaccard similarity, and BagMinHash signatures that estimate it.

Ertl, "BagMinHash - minwise hashing algorithm for weighted sets", KDD 2018.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthroll.llm.arrays import (
    to_python_list,
    mix64,
    lengths_to_offsets,
    run_bounds,
    expand_ranges,
)

# The increment of the SplitMix64 generator.
_RNG_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
# Approximate number of shingles plus signature components per batch, sized to fit in the CPU cache.
_WORK_BATCH_SIZE = 1 << 15


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted shingle hashes, including duplicates, with ``shingle_words`` words per shingle.

    Texts are split on whitespace and lowercased. A shorter or empty text produces a single shingle.
    """
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = to_python_list(pc.utf8_lower(encoded.dictionary).cast(pa.binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    codes = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])

    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words))
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[expand_ranges(offsets[:-1], word_counts)] = word_hashes[codes[is_word]]
    hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(shingle_words):
        hashes = (hashes ^ hashes >> 29) * _RNG_INCREMENT + padded[
            position : position + len(hashes)
        ]
    return [
        np.sort(hashes[start : end - shingle_words + 1])
        for start, end in pairwise(offsets.tolist())
    ]


def bag_to_set(bag: np.ndarray) -> np.ndarray:
    """Convert a sorted bag to a set by adding each hash's occurrence index to it.

    The Jaccard similarity of two such sets equals the weighted Jaccard similarity of their bags.
    """
    return np.sort(
        bag + (np.arange(len(bag)) - np.searchsorted(bag, bag)).astype(np.uint64)
    )


def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sorted sets."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size / (len(merged) - intersection_size)


class _Processes(NamedTuple):
    """A batch of Poisson processes, each covering the weight levels ``low`` < l <= ``low + rate`` of one shingle."""

    bag: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    rate: np.ndarray
    state: (
        np.ndarray
    )  # RNG state; the random stream depends only on the shingle and the levels
    time: np.ndarray

    def at(self, rows: np.ndarray) -> "_Processes":
        return _Processes(*(column[rows] for column in self))


def _derive_seed(shingle: np.ndarray, low: np.ndarray, rate: np.ndarray) -> np.ndarray:
    return mix64(shingle + mix64((low << 32 | rate).astype(np.uint64)))


def _init_root_processes(bags: list[np.ndarray]) -> _Processes:
    """Create each distinct shingle's processes for levels 1, 2, 3-4, 5-8 and so on, up to its count."""
    shingles = np.concatenate(bags)
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    run_offsets = run_bounds(shingles, bag_ids)
    weights = np.diff(run_offsets)
    n_roots = 1 + np.frexp(weights - 1)[1]
    first = np.repeat(run_offsets[:-1], n_roots)
    low = (1 << expand_ranges(np.zeros_like(weights), n_roots)) >> 1
    shingle = shingles[first]
    rate = np.maximum(low, 1)
    state = _derive_seed(shingle, low, rate)
    time = np.zeros(len(low))
    return _Processes(
        bag_ids[first], shingle, np.repeat(weights, n_roots), low, rate, state, time
    )


def _draw_next_points(
    state: np.ndarray, time: np.ndarray, rate: np.ndarray | int, count: int
) -> tuple[np.ndarray, ...]:
    """Return the RNG states, arrival times and random bits of the next ``count`` points, one row per point."""
    states = state + _RNG_INCREMENT * np.arange(1, count + 1, dtype=np.uint64)[:, None]
    bits = mix64(states)
    times = np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / -rate
    for row in times:
        row += time
        time = row
    return states, times, bits


def _first_arrival_times(
    bags: list[np.ndarray], horizons: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the first arrival time per bag and component, or infinity if none is within the time horizon."""
    min_times = np.full((len(bags), num_hashes), np.inf)

    def update_min_times(
        bag_ids: np.ndarray, times: np.ndarray, bits: np.ndarray
    ) -> None:
        components = ((bits & 0xFFFFFF) * num_hashes >> 24).view(np.int64)
        np.minimum.at(
            min_times.ravel(),
            (bag_ids * num_hashes + components).ravel(),
            times.ravel(),
        )

    def simulate_leaf_processes(
        bag_ids: np.ndarray, state: np.ndarray, time: np.ndarray
    ) -> None:
        while len(bag_ids):
            states, times, bits = _draw_next_points(
                state, time, 1, min(64, 1 + _WORK_BATCH_SIZE // 4 // len(bag_ids))
            )
            update_min_times(bag_ids, times, bits)
            active = np.flatnonzero(times[-1] <= horizons[bag_ids])
            bag_ids = bag_ids[active]
            state = states[-1, active]
            time = times[-1, active]

    pending = [_init_root_processes(bags)]
    while pending:
        processes = _Processes(*map(np.concatenate, zip(*pending)))
        is_relevant = processes.low < processes.weight
        leaves = np.flatnonzero(is_relevant & (processes.rate == 1))
        simulate_leaf_processes(
            processes.bag[leaves], processes.state[leaves], processes.time[leaves]
        )

        # Bisect each multi-level process down to the level containing its next point. Reseed the sibling halves.
        current = processes.at(np.flatnonzero(is_relevant & (processes.rate > 1)))
        (state,), (time,), (bits,) = _draw_next_points(
            current.state, current.time, current.rate, 1
        )
        active = time <= horizons[current.bag]
        current, bits, pending = (
            current._replace(state=state, time=time).at(active),
            bits[active],
            [],
        )
        while len(bits):
            state, rate = current.state + _RNG_INCREMENT, current.rate // 2
            is_upper = mix64(state) >> 63 == 1
            other_low = current.low + rate * ~is_upper
            pending.append(
                current._replace(
                    low=other_low,
                    rate=rate,
                    state=_derive_seed(current.shingle, other_low, rate),
                )
            )
            current = current._replace(
                low=current.low + rate * is_upper, rate=rate, state=state
            )
            is_relevant = current.low < current.weight
            is_leaf = is_relevant & (rate == 1)
            needs_split = is_relevant & (rate > 1)
            update_min_times(current.bag[is_leaf], current.time[is_leaf], bits[is_leaf])
            pending.append(current.at(is_leaf))
            current, bits = current.at(needs_split), bits[needs_split]
    return np.where(min_times <= horizons[:, None], min_times, np.inf)


def compute_signatures(bags: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``num_hashes`` components for each bag.

    The probability that two bags match in a component is exactly their weighted Jaccard similarity.

    Each weight level of each shingle is a Poisson process whose points are assigned to random components, and a
    component's hash identifies its earliest point. Levels form a binary tree that is expanded lazily along the
    path to a point, so the cost does not grow with the counts. Points are generated only up to a time horizon
    by which most signatures are complete; the remaining bags are retried with the horizon doubled.
    """
    weights = np.array([len(bag) for bag in bags])
    horizons = num_hashes * (math.log(num_hashes) + 2) / weights
    # Batch bags of similar size together, since they need a similar number of iterations.
    times = np.empty((len(bags), num_hashes))
    pending = np.argsort(weights)
    while len(pending):
        for rows in np.split(
            pending,
            run_bounds(np.cumsum(weights[pending] + num_hashes) // _WORK_BATCH_SIZE)[
                1:-1
            ],
        ):
            times[rows] = _first_arrival_times(
                [bags[row] for row in rows], horizons[rows], num_hashes
            )
        pending = pending[np.isinf(times[pending]).any(axis=1)]
        horizons[pending] *= 2
    # Drop the low bits, since logarithm results can differ slightly between CPUs.
    return mix64(times.view(np.uint64) >> 24)
