"""Find the shingles shared between texts and rank them by document frequency.

Similar texts arrive in bounded batches (``parcel``), and counts are pre-aggregated per batch. A shingle of a heavily
duplicated text is thus shuffled once per batch rather than once per copy. Shingles are shuffled as arrays, by hash range.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthroll.llm.arrays import lengths_to_offsets, run_bounds
from hearthroll.llm.tasks import map_groups

_SHINGLES_PER_RANGE = 1 << 16
_COUNTS_SCHEMA = "parcel bigint, shingles array<bigint>, counts array<bigint>"


def _count_batch_shingles(parcels: pa.Array, shingles: pa.Array, ranges: int) -> tuple:
    """Count each distinct shingle within each batch, returning one row per batch and hash range."""
    hashes, batch_ids = shingles.flatten().to_numpy(), np.repeat(
        parcels.to_numpy(), shingles.value_lengths()
    )
    order = np.lexsort((hashes, batch_ids))
    run_offsets = run_bounds(batch_ids[order], hashes[order])
    batch_ids, hashes = (
        batch_ids[order[run_offsets[:-1]]],
        hashes[order[run_offsets[:-1]]],
    )
    hash_range = (hashes >> 32) * ranges >> 32
    row_offsets = run_bounds(batch_ids, hash_range)
    list_columns = (
        pa.ListArray.from_arrays(row_offsets, values)
        for values in (hashes, np.diff(run_offsets))
    )
    return batch_ids[row_offsets[:-1]], *list_columns, hash_range[row_offsets[:-1]]


def _merge_shingle_counts(
    parcels: pa.Array, shingles: pa.Array, counts: pa.Array, _ranges: pa.Array
) -> tuple:
    """Replace each row's counts with totals across all batches, dropping shingles that occur in only one text."""
    hashes = shingles.flatten().to_numpy()
    _, codes = np.unique(hashes, return_inverse=True)
    totals = np.bincount(codes, counts.flatten().to_numpy()).astype(np.int64)[codes]
    row_offsets = lengths_to_offsets(totals > 1)[
        lengths_to_offsets(shingles.value_lengths())
    ]
    return parcels, *(
        pa.ListArray.from_arrays(row_offsets, values[totals > 1])
        for values in (hashes, totals)
    )


def with_shared_shingles(texts: DataFrame, total_shingles: int) -> DataFrame:
    """Replace each text's distinct ``shingles`` with ``shared``: those also found in another text, most frequent first.

    The shingle order is consistent across all texts. ``total_shingles`` only controls how finely the work is partitioned.
    """
    count_shingles = partial(
        _count_batch_shingles, ranges=math.ceil(total_shingles / _SHINGLES_PER_RANGE)
    )
    partial_counts = map_groups(
        texts.select("parcel", "shingles"),
        "parcel",
        count_shingles,
        f"{_COUNTS_SCHEMA}, range bigint",
    )
    ranked = F.sort_array(
        F.flatten(F.collect_list(F.arrays_zip("counts", "shingles"))), asc=False
    )["shingles"]
    rankings = (
        map_groups(partial_counts, "range", _merge_shingle_counts, _COUNTS_SCHEMA)
        .groupBy("parcel")
        .agg(ranked.alias("ranked"))
    )
    # array_intersect preserves the order of its first argument.
    shared = F.array_intersect("ranked", "shingles")
    return (
        texts.join(rankings.hint("merge"), "parcel")
        .withColumn("shared", shared)
        .drop("ranked", "shingles")
    )
