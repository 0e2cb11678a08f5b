"""Suffix sorting by bucket-pointer refinement.

Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007.
"""

from itertools import pairwise

import numpy as np

from hearthroll.llm.arrays import run_bounds

_GRAM_BYTES = 8
# Buckets are fully refined in this many batches, so each batch can reuse the pointers refined by earlier ones.
_NUM_BATCHES = 16


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``. Suffixes with a common ``depth``-byte prefix may appear in any order.

    Suffixes are bucketed by their first q-gram, and each has a pointer to its bucket. A bucket with a
    common prefix of d bytes is sorted by the pointers at offset d. Pointers to the new buckets are
    updated immediately, and those buckets are refined in turn. Suffixes that point into the same bucket
    also share that bucket's known common prefix, so the offset grows faster with each pass.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(_GRAM_BYTES, np.uint8)])
    grams = np.ndarray(size, ">u8", padded, strides=(1,)).astype(np.uint64)
    suffixes = np.argsort(grams)
    # Positions past the end are empty suffixes. They sort first, so a shorter suffix precedes a longer one.
    pointers = np.concatenate([np.zeros(size, np.int64), -1 - np.arange(_GRAM_BYTES)])
    prefix_lengths = np.full(len(pointers), _GRAM_BYTES)

    def split_buckets(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys and return the indices that need further refinement."""
        bounds = run_bounds(keys)
        members = suffixes[indices]
        sizes = np.diff(bounds)
        pointers[members] = np.repeat(indices[bounds[:-1]], sizes)
        return indices[np.repeat(sizes > 1, sizes) & (prefix_lengths[members] < depth)]

    def refine_buckets(indices: np.ndarray) -> np.ndarray:
        members = suffixes[indices]
        successors = members + prefix_lengths[members]
        keys = pointers[members] * len(pointers) + pointers[successors]
        order = np.argsort(keys, kind="stable")
        suffixes[indices] = members[order]
        prefix_lengths[members] += prefix_lengths[successors]
        return split_buckets(indices, keys[order])

    unsorted = split_buckets(np.arange(size), grams[suffixes])
    buckets = pointers[suffixes[unsorted]]
    batch_starts = np.searchsorted(
        buckets, buckets[:: len(buckets) // _NUM_BATCHES + 1]
    )
    for start, end in pairwise([*batch_starts, len(unsorted)]):
        indices = unsorted[start:end]
        while len(indices):
            indices = refine_buckets(indices)
    return suffixes
