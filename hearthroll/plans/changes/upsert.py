"""Upsert batches of updates into the register table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.dates import utc_month
from hearthroll.operators.cleaning import clean, with_decade
from hearthroll.operators.updates import (
    to_initial_state,
    filter_active,
    open_register_table,
    get_rejected_updates,
    usable,
)
from hearthroll.schema import REGISTER_COLUMNS, VALUE_COLUMNS
from hearthroll.sources.tables import UPDATES, read_houses, read_table
from hearthroll.storage.versions import MergeTable, publish
from hearthroll.storage.workspace import resolve_output_folder, stage

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _list_staged_months(batches: DataFrame) -> set[date | None]:
    """Parse the staged months from the partition folder names without scanning any rows."""
    partition_values = {
        path.split("/")[-2].removeprefix("month=") for path in batches.inputFiles()
    }
    return {
        None if value == _NULL_PARTITION else date.fromisoformat(value)
        for value in partition_values
    }


def merge_by_month(register: MergeTable, raw_updates: DataFrame) -> None:
    """Merge the valid updates in one batch per publication month, oldest first.

    Merges are idempotent, so an interrupted run can safely be retried.
    """
    cleaned = clean(raw_updates).withColumn("month", utc_month(F.col("published_at")))
    batches = stage(usable(cleaned, [*VALUE_COLUMNS, "month"]), partition_by=["month"])
    for month in sorted(_list_staged_months(batches)):
        register.merge(batches.filter(F.col("month") == month))


@job
def serving_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the export, merge the feed's inserts, updates and withdrawals, and return the active houses.

    Updates with an invalid house id or no timestamp go to ``<output_dir>/unusable_updates`` with their reason.
    If the folder was initialized from a different export, raises ``SourceChangedError`` and leaves it unchanged.
    """
    folder = resolve_output_folder(spark, output_dir, "register")
    register = open_register_table(spark, f"{folder}/houses")
    register.table.start_with(to_initial_state(read_houses(spark, data_dir)))

    updates = read_table(spark, data_dir, UPDATES)
    publish(get_rejected_updates(updates), f"{folder}/unusable_updates")
    merge_by_month(register, updates)
    return with_decade(filter_active(register.read())).select(
        *REGISTER_COLUMNS, "decade", "update_id"
    )
