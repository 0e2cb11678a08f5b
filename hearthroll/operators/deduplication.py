"""Deduplicate rows by key. Both strategies use aggregations, so hot keys are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthroll.functions.rows import null_count, sort_key
from hearthroll.operators.cleaning import filter_valid_ids
from hearthroll.schema import VALUE_COLUMNS


def get_most_complete_rows(
    cleaned: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return ``columns`` from the row with the fewest nulls for each valid id, plus a ``source_rows`` count.

    Ties are broken column by column in ascending order, nulls last. Columns after the last requested one
    cannot affect the selected values, so they are pruned before the shuffle.
    """
    sort_columns = VALUE_COLUMNS[: max(map(VALUE_COLUMNS.index, columns)) + 1]
    return (
        filter_valid_ids(cleaned)
        .select(
            "house_id", sort_key(null_count(VALUE_COLUMNS), sort_columns).alias("row")
        )
        .groupBy("house_id")
        .agg(F.min("row").alias("row"), F.count("*").alias("source_rows"))
        .select("house_id", *(f"row.{name}" for name in columns), "source_rows")
    )


def deduplicate_houses(
    cleaned: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate with ``get_most_complete_rows`` and drop the ``source_rows`` count."""
    return get_most_complete_rows(cleaned, columns).drop("source_rows")


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *more: Column
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls sort lowest), plus any extra aggregates in ``more``."""
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("row"), *more
    )
    return latest.select(*keys, "row.*", *latest.columns[len(keys) + 1 :])
