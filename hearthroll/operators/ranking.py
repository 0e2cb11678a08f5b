"""Top-k rankings. Each task emits only its local top k rows, which avoids a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthroll.operators.cleaning import drop_nulls
from hearthroll.schema import LISTING_COLUMNS

# Defaults for the standard query: the 25 largest houses over 60 square metres.
AREA_THRESHOLD = 60.0
LARGEST_HOUSES_LIMIT = 25


def with_position(
    df: DataFrame, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Prepend the row number as ``position``. Use only on small inputs, such as one row per region."""
    return df.select(
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).alias("position"),
        "*",
    )


def top_k_rows(
    df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, with their ``position``."""
    if not by:
        return with_position(df.orderBy(*order).limit(k), order)
    return with_position(df, order, by).filter(F.col("position") <= k)


def most_frequent(
    df: DataFrame, column: str, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent non-null values with their ``count``. Ties go to the smaller value."""
    counts = drop_nulls(df, column).groupBy(*by, column).count()
    return top_k_rows(counts, [F.desc("count"), F.asc(column)], k, by)


def filter_above_area(
    houses: DataFrame, threshold: float = AREA_THRESHOLD
) -> DataFrame:
    """Return the listing columns of houses whose area is strictly above the threshold."""
    return houses.filter(F.col("square") > threshold).select(*LISTING_COLUMNS)


def largest_houses(
    houses: DataFrame,
    k: int = LARGEST_HOUSES_LIMIT,
    threshold: float = AREA_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` largest houses above the threshold. Ties go to the lowest id, then the smaller row."""
    tiebreakers = [
        F.asc_nulls_last(name)
        for name in LISTING_COLUMNS
        if name not in ("square", *by)
    ]
    return top_k_rows(
        filter_above_area(houses, threshold), [F.desc("square"), *tiebreakers], k, by
    )
