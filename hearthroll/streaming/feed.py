"""Clean and monitor the update feed, and maintain the latest record for each house in it.

Two of these streams keep every update id in Spark's state store to deduplicate redeliveries.
On a cluster they require the RocksDB state store provider, which ``session.build_session`` configures.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hearthroll.catalog import job
from hearthroll.functions.dates import MICROS_PER_DAY, utc_date
from hearthroll.operators.cleaning import clean, has_valid_id, drop_nulls
from hearthroll.operators.deduplication import latest_rows
from hearthroll.operators.joins import union_all
from hearthroll.operators.statistics import missing_value_conditions
from hearthroll.operators.updates import UPDATE_ORDER, get_rejected_updates, usable
from hearthroll.schema import REGISTER_COLUMNS, REGISTER_TYPES, VALUE_COLUMNS, to_ddl
from hearthroll.sources.tables import SCHEMAS, UPDATES
from hearthroll.storage.versions import MergeTable, VersionedTable
from hearthroll.storage.workspace import resolve_output_folder, stage
from hearthroll.streaming.runner import append_batch, build_batch_writer, consume_stream

_DAILY_COUNT_COLUMNS = (
    "updates",
    "withdrawals",
    "invalid_ids",
    "late_updates",
    "missing_years",
    "missing_squares",
    "missing_coordinates",
)


def deduplicate_update_stream(updates: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``update_id``.

    Spark's streaming deduplication has no map-side combine, so many redeliveries of one update
    would skew the shuffle towards one task. Each Arrow batch is therefore deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["update_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


def get_accepted_updates_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    schema = f"update_id bigint, changed_at timestamp, withdrawn boolean, {to_ddl(REGISTER_TYPES)}"
    return VersionedTable(spark, f"{output_dir}/accepted", schema)


def get_quarantined_updates_table(
    spark: SparkSession, output_dir: str
) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/quarantine", f"{SCHEMAS[UPDATES]}, reason string"
    )


def typed_log_writer(updates: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append each update once, either as a typed row to the accepted table or as a raw row to the quarantine table."""

    def write_batch(batch_df: DataFrame, version: int) -> None:
        # Staging runs the stateful operator exactly once, regardless of which outputs still need to be written.
        raw_df = stage(batch_df)
        append_batch(
            get_accepted_updates_table(raw_df.sparkSession, output_dir),
            usable(clean(raw_df)),
            version,
        )
        append_batch(
            get_quarantined_updates_table(raw_df.sparkSession, output_dir),
            get_rejected_updates(raw_df),
            version,
        )

    return build_batch_writer(
        deduplicate_update_stream(updates), output_dir, write_batch
    )


def latest_states(spark: SparkSession, output_dir: str) -> MergeTable:
    change_ddl = "house_id bigint, update_id bigint, changed_at timestamp, first_changed_at timestamp, withdrawn boolean"
    schema = f"{change_ddl}, {to_ddl({name: REGISTER_TYPES[name] for name in VALUE_COLUMNS})}"

    def resolve_latest(df: DataFrame) -> DataFrame:
        latest_df = latest_rows(
            df, ["house_id"], UPDATE_ORDER, F.min("first_changed_at").alias("earliest")
        )
        return latest_df.withColumn("first_changed_at", F.col("earliest")).drop(
            "earliest"
        )

    return MergeTable(
        VersionedTable(spark, f"{output_dir}/latest_states", schema), resolve_latest
    )


def latest_state_writer(updates: DataFrame, output_dir: str) -> DataStreamWriter:
    """Upsert each batch into ``latest_states``. Redeliveries resolve to the same row, so no state store is needed."""

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        latest_states(batch_df.sparkSession, output_dir).merge(batch_df, version)

    return build_batch_writer(
        usable(clean(updates)).withColumn("first_changed_at", F.col("changed_at")),
        output_dir,
        upsert_batch,
    )


def daily_figures(spark: SparkSession, output_dir: str) -> MergeTable:
    schema = f"day date, region string, revision bigint, {to_ddl(dict.fromkeys(_DAILY_COUNT_COLUMNS, 'bigint'))}"
    resolve_latest = partial(latest_rows, keys=["day", "region"], order=["revision"])
    return MergeTable(
        VersionedTable(spark, f"{output_dir}/daily_figures", schema), resolve_latest
    )


def daily_quality_writer(updates: DataFrame, output_dir: str) -> DataStreamWriter:
    """Count updates and data quality issues by region and UTC change date, and upsert the counts each batch changes.

    An update is late if it was published more than 24 hours after it took effect.
    """
    quality_flags = {
        "withdrawals": F.col("withdrawn"),
        "invalid_ids": ~has_valid_id(),
        "late_updates": F.unix_micros("published_at") - F.unix_micros("changed_at")
        > MICROS_PER_DAY,
        **{
            name: is_missing & ~F.col("withdrawn")
            for name, is_missing in missing_value_conditions().items()
        },
    }
    flagged_df = clean(drop_nulls(updates, "changed_at")).withColumns(
        {"day": utc_date(F.col("changed_at")), **quality_flags}
    )
    counts_df = (
        deduplicate_update_stream(
            flagged_df.select("update_id", "day", "region", *quality_flags)
        )
        .groupBy("day", "region")
        .agg(
            F.count("*").alias("updates"),
            *(F.count_if(name).alias(name) for name in quality_flags),
        )
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        # Staging runs the stateful operators even if the batch is a replay whose rows are already stored.
        batch_df = stage(batch_df.withColumn("revision", F.lit(version).cast("bigint")))
        daily_figures(batch_df.sparkSession, output_dir).merge(batch_df, version)

    return build_batch_writer(counts_df, output_dir, upsert_batch).outputMode("update")


@job
def stream_clean_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the feed into a typed log and a quarantine table, and return each update's outcome."""
    folder = resolve_output_folder(spark, output_dir, "typed-log")
    consume_stream(spark, data_dir, UPDATES, folder, typed_log_writer, inbox)
    accepted_df = (
        get_accepted_updates_table(spark, folder)
        .read()
        .withColumn("outcome", F.lit("accepted"))
    )
    rejected_df = clean(
        get_quarantined_updates_table(spark, folder).read()
    ).withColumnRenamed("reason", "outcome")
    return union_all([accepted_df, rejected_df]).select(
        "update_id", "outcome", "changed_at", "withdrawn", *REGISTER_COLUMNS
    )


@job
def stream_latest_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the feed, and return the latest record for each house in it."""
    folder = resolve_output_folder(spark, output_dir, "latest-state")
    consume_stream(spark, data_dir, UPDATES, folder, latest_state_writer, inbox)
    return latest_states(spark, folder).read()


@job
def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the feed, and return volume, lateness and missing-value metrics by day and region."""
    folder = resolve_output_folder(spark, output_dir, "daily-quality")
    consume_stream(spark, data_dir, UPDATES, folder, daily_quality_writer, inbox)
    return daily_figures(spark, folder).read().drop("revision")
