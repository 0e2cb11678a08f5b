"""A permanent log of the update feed, appended as daily files and compacted into larger ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.dates import utc_date
from hearthroll.operators.cleaning import clean
from hearthroll.schema import REGISTER_TYPES, to_ddl
from hearthroll.sources.tables import UPDATES, read_table
from hearthroll.storage.versions import TARGET_FILE_BYTES, VersionedTable
from hearthroll.storage.workspace import resolve_output_folder, stage, temporary_stages

_SCHEMA = f"update_id bigint, changed_at timestamp, published_at timestamp, withdrawn boolean, {to_ddl(REGISTER_TYPES)}"


def update_log(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/update_log", _SCHEMA)


def append_new_updates(log_table: VersionedTable, raw_updates: DataFrame) -> None:
    """Deduplicate, clean and append updates not yet in the log, partitioned by UTC publication date."""
    with temporary_stages():
        new_updates = stage(
            raw_updates.dropDuplicates(["update_id"]).join(
                log_table.read(), "update_id", "left_anti"
            )
        )
        if not new_updates.isEmpty():
            # Rebalance so that a low-volume day produces one file and a high-volume day is split across tasks.
            by_day = new_updates.withColumn(
                "day", utc_date(F.col("published_at"))
            ).hint("rebalance", "day")
            log_table.append(clean(by_day), partition_by=["day"])


@job
def update_log_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append updates to the log as daily files, compact them, and return each update with its data file."""
    log_table = update_log(
        spark, resolve_output_folder(spark, output_dir, "update-log")
    )
    append_new_updates(log_table, read_table(spark, data_dir, UPDATES))
    log_table.compact(target_bytes)
    return log_table.read().withColumn("data_file", F.input_file_name())
