"""Reconstruct point-in-time register state from the export and the update feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.dates import utc_month
from hearthroll.operators.deduplication import latest_rows
from hearthroll.operators.joins import union_all
from hearthroll.operators.periods import build_validity_periods
from hearthroll.operators.updates import (
    UPDATE_ORDER,
    to_initial_state,
    filter_active,
    usable,
)
from hearthroll.schema import VALUE_COLUMNS
from hearthroll.sources.tables import UPDATES, read_cleaned_table, read_houses
from hearthroll.storage.versions import publish
from hearthroll.storage.workspace import resolve_output_folder, temporary_stages

_STOCK_COLUMNS = ("square", "population", "region")


def _to_state_changes(updates: DataFrame) -> DataFrame:
    state = F.when(~F.col("withdrawn"), F.struct(*VALUE_COLUMNS))
    return updates.select(
        "house_id", F.col("changed_at").alias("valid_from"), state.alias("state")
    )


def build_house_history(houses: DataFrame, cleaned_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per continuous period in which a house was active and unchanged.

    The export's row has a null ``valid_from``. Among updates with the same timestamp, only the highest
    ``update_id`` is kept. No-op updates do not start a new period.
    """
    deduplicated_updates = latest_rows(
        usable(cleaned_updates), ["house_id", "changed_at"], ["update_id"]
    )
    periods = build_validity_periods(
        _to_state_changes(deduplicated_updates),
        "house_id",
        initial=_to_state_changes(to_initial_state(houses)),
    )
    return periods.select("house_id", "version", "valid_from", "valid_to", "state.*")


def compute_month_end_stock(
    houses: DataFrame, cleaned_updates: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Compute each region's month-end (UTC) house count, area and residents for ``months`` consecutive months.

    Only the latest update per house and month is kept, which bounds the rows of frequently updated houses.
    """
    start = F.lit(first_month.replace(day=1))
    month = F.col("month")
    months_since_start = F.months_between(utc_month(F.col("changed_at")), start).cast(
        "int"
    )
    updates = usable(cleaned_updates, _STOCK_COLUMNS).withColumn(
        "month", F.greatest(months_since_start, F.lit(0))
    )
    states = union_all(
        [
            to_initial_state(houses).withColumn("month", F.lit(0)),
            latest_rows(
                updates.filter(month < months), ["house_id", "month"], UPDATE_ORDER
            ),
        ]
    )
    next_change_month = F.lead("month", default=months).over(
        Window.partitionBy("house_id").orderBy("changed_at")
    )
    active_states = filter_active(
        states.withColumn("last_month", next_change_month - 1)
    ).filter(month <= F.col("last_month"))
    return (
        active_states.select(
            F.explode(F.sequence("month", "last_month")).alias("month"), *_STOCK_COLUMNS
        )
        .groupBy("month", "region")
        .agg(
            F.count("*").alias("houses"),
            F.sum("square").alias("total_square"),
            F.sum("population").alias("residents"),
        )
        .select(
            F.last_day(F.add_months(start, month)).alias("month_end"),
            "region",
            "houses",
            "total_square",
            "residents",
        )
    )


@job
def house_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of every house with its validity period."""
    with temporary_stages():
        history = build_house_history(
            read_houses(spark, data_dir), read_cleaned_table(spark, data_dir, UPDATES)
        )
        return publish(
            history,
            f"{resolve_output_folder(spark, output_dir, 'history')}/house_history",
        )


@job
def month_end_stock(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 1, 1),
    months: int = 6,
) -> DataFrame:
    """Reconstruct each region's housing stock as of each month end."""
    houses = read_houses(spark, data_dir, _STOCK_COLUMNS)
    updates = read_cleaned_table(spark, data_dir, UPDATES)
    return compute_month_end_stock(houses, updates, first_month, months)
