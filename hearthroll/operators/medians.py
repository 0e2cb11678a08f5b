"""Exact medians for groups of any size, without sorting a group or collecting it in one task.

The algorithm is similar to radix selection. A coarse histogram identifies the bin that contains the
median rank. That bin is refined into medium bins, the matching medium bin into fine bins, and the
matching fine bin into individual values. Each window therefore runs over bin counts, and the number
of bins does not grow with the group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.joins import join_lookup, join_null_safe, join_sparse
from hearthroll.storage.workspace import stage

# Bins per unit of log(1 + |value|). All doubles fit in 364,000 coarse bins, each containing
# 2^20 fine bins. Powers of two make the bins nest exactly.
_COARSE_BINS = 2.0**8
_MEDIUM_BINS = 2.0**15
_FINE_BINS = 2.0**28


def _log_bin(column: str, bins_per_unit: float) -> Column:
    return F.floor(F.signum(column) * F.log1p(F.abs(column)) * bins_per_unit)


def _find_rank_bin(counts: DataFrame, by: Sequence[str], bin_column: str) -> DataFrame:
    """Return the bin containing each group's ``rank``, with the rank made relative to the start of that bin."""
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(bin_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_count = F.sum("count").over(cumulative_window) - F.col("count")
    return (
        counts.withColumn("rank", F.col("rank") - preceding_count)
        .filter(F.col("rank").between(1, F.col("count")))
        .select(*by, bin_column, "rank")
    )


def exact_medians(
    df: DataFrame, by: Sequence[str], column: str, alias: str, fewest_values: int = 1
) -> DataFrame:
    """Return the lower median of a finite numeric column for each group.

    Groups with fewer than ``fewest_values`` non-null values are omitted. ``df`` is read more than once,
    so it should be a plain scan or a staged DataFrame.
    """
    values = drop_nulls(df, column).select(*by, F.col(column).alias(alias))
    binned = values.withColumn("coarse_bin", _log_bin(alias, _COARSE_BINS))

    coarse_counts = (
        binned.groupBy(*by, "coarse_bin")
        .count()
        .withColumn("size", F.sum("count").over(Window.partitionBy(*by)))
        .filter(F.col("size") >= fewest_values)
        .withColumn("rank", F.shiftright(F.col("size") + 1, 1))
    )
    # Use a surrogate key from here on, since the grouping key may be much wider than the value.
    coarse = _find_rank_bin(coarse_counts, by, "coarse_bin").withColumn(
        "_group", F.monotonically_increasing_id()
    )
    coarse, keys = stage(coarse), ["_group"]

    in_coarse = stage(
        join_lookup(binned, coarse, [*by, "coarse_bin"]).select(*keys, "rank", alias)
    )
    in_coarse = in_coarse.withColumn("medium_bin", _log_bin(alias, _MEDIUM_BINS))
    medium = _find_rank_bin(
        in_coarse.groupBy(*keys, "rank", "medium_bin").count(), keys, "medium_bin"
    )

    in_medium = join_sparse(in_coarse.drop("rank"), medium, [*keys, "medium_bin"])
    value_counts = (
        in_medium.groupBy(*keys, "rank", alias)
        .count()
        .withColumn("fine_bin", _log_bin(alias, _FINE_BINS))
    )
    fine_counts = value_counts.groupBy(*keys, "rank", "fine_bin").agg(
        F.sum("count").alias("count")
    )
    fine = _find_rank_bin(fine_counts, keys, "fine_bin")

    in_fine = join_null_safe(value_counts.drop("rank"), fine, [*keys, "fine_bin"])
    return coarse.join(_find_rank_bin(in_fine, keys, alias), keys).select(*by, alias)
