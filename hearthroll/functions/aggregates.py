"""Aggregate expressions, for use inside ``agg``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_positive(column: str) -> Column:
    """Sum the positive values, returning 0 if there are none."""
    return total(F.when(F.col(column) > 0, F.col(column)))


def _sum_non_null_weights(value_col: str, weight_col: str) -> Column:
    return total(F.when(F.isnotnull(value_col), F.col(weight_col)))


def histogram_mean(value_col: str, weight_col: str) -> Column:
    """Compute the weighted mean of a histogram's values, ignoring the null bin."""
    return F.try_divide(
        F.sum(F.col(value_col) * F.col(weight_col)),
        _sum_non_null_weights(value_col, weight_col),
    )


def histogram_median(value_col: str, weight_col: str) -> Column:
    """Compute the exact lower median of a histogram's integer values, ignoring the null bin.

    Each group's bins are collected into one array, so the values must have low cardinality, such as
    years. Use ``operators.medians`` for other columns.
    """
    bin_struct = F.struct(
        F.col(value_col).alias("value"), F.col(weight_col).alias("weight")
    )
    bins = F.sort_array(F.collect_list(F.when(F.isnotnull(value_col), bin_struct)))
    initial_state = F.struct(
        _sum_non_null_weights(value_col, weight_col).alias("lead"),
        F.lit(None).cast("int").alias("value"),
    )

    def merge_bin(acc: Column, next_bin: Column) -> Column:
        # ``lead`` is the remaining weight minus the cumulative weight; the median is final once it is <= 0.
        median = F.when(acc["lead"] > 0, next_bin["value"]).otherwise(acc["value"])
        return F.struct(
            (acc["lead"] - 2 * next_bin["weight"]).alias("lead"), median.alias("value")
        )

    return F.aggregate(bins, initial_state, merge_bin)["value"]
