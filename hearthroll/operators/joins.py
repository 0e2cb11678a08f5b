"""Join strategies for skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthroll.settings import (
    get_broadcast_bytes,
    get_rows_per_salt,
    get_rows_per_task,
)
from hearthroll.storage.workspace import stage, stage_and_measure

# Approximate cap on salt buckets across all hot keys, which bounds the size of the broadcast hot-key table.
_SALT_BUDGET = 50_000
# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% at five million keys.
_BLOOM_FILTER_WORDS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_for_output(df: DataFrame, key: str, output_rows: int) -> DataFrame:
    """Repartition ``df`` by ``key``, sizing the partition count for the ``output_rows`` expected downstream.

    Subsequent aggregations and windows whose keys include ``key`` need no additional shuffle.
    """
    spark = df.sparkSession
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            output_rows // get_rows_per_task(spark),
        ),
        key,
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key, using null-safe equality.

    The lookup is staged and measured. A small lookup is broadcast to avoid shuffling ``df``; a large one
    uses a salted join, which reads ``df`` twice. If the lookup already comes from ``stage_and_measure``,
    pass its ``size`` to avoid staging it again.
    """
    if size is None:
        lookup, size = stage_and_measure(lookup)
    if size <= get_broadcast_bytes(df.sparkSession):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, how)


def join_sparse(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_lookup`` when most rows have no match. Join key types must be the same on both sides.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the
    rows that pass it are shuffled for the exact join. This reads ``df`` up to three times.
    """
    lookup, size = stage_and_measure(lookup)
    if size <= get_broadcast_bytes(df.sparkSession):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    key_hash = F.xxhash64(*keys)
    bit_masks = F.array(
        *(F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(64))
    )
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    first, second, third = (
        bit_masks[F.shiftright(key_hash, shift).bitwiseAND(63)]
        for shift in (40, 46, 52)
    )
    key_mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(key_mask) == key_mask
    candidates, unmatched = (
        probed.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    joined = join_salted(candidates, lookup, keys, how)
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its row count.

    Only the lookup rows of hot keys are replicated. The salt is derived from the input partition id,
    so it can spread even identical rows and is stable across task retries.
    """
    min_rows_per_salt = get_rows_per_salt(df.sparkSession)
    counts = stage(
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > min_rows_per_salt)
    )
    rows_per_salt = max(
        min_rows_per_salt, (counts.agg(F.sum("_rows")).first()[0] or 0) / _SALT_BUDGET
    )
    required_salts = F.ceil(F.col("_rows") / rows_per_salt).cast("int")
    hot_keys = F.broadcast(
        counts.select(*keys, required_salts.alias("_salts")).filter(F.col("_salts") > 1)
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    left = join_null_safe(df, hot_keys, keys, "left").withColumn(
        "_salt", F.spark_partition_id() % salt_count
    )
    right = join_null_safe(lookup, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return join_null_safe(
        left.drop("_salts"), right.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def merge_summaries(
    summaries: Iterable[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries that each have at most one row per group into one wide row per group."""
    combined = union_all(summaries)
    metrics = [
        F.first(name, ignorenulls=True).alias(name)
        for name in combined.columns
        if name not in by
    ]
    return combined.groupBy(*by).agg(*metrics)
