"""Run streaming queries and replay stored tables through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hearthroll.sources.tables import ARCHIVES, SCHEMAS, UPDATES, read_table
from hearthroll.storage.versions import VersionedTable
from hearthroll.storage.workspace import temporary_stages

# Builds a writer from a streaming DataFrame and an output folder.
WriterFactory = Callable[[DataFrame, str], DataStreamWriter]

# Process a backlog in micro-batches of about this size, so that only one batch is redone after a failure.
BATCH_BYTES = 256 * 1024**3
BATCHES_PER_COMPACTION = 16

_ARRIVAL_COLUMN = {UPDATES: "published_at", ARCHIVES: "received_at"}


def read_inbox(
    spark: SparkSession, inbox: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a stream with the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(inbox)
    )


def build_batch_writer(
    stream_df: DataFrame, output_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch and its version number to ``write_batch``, checkpointing under ``output_dir``.

    Versions start at 1, because 0 is reserved for an output's initial state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            write_batch(batch_df, batch_id + 1)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_dir}/progress"
    )


def append_batch(table: VersionedTable, rows: DataFrame, version: int) -> None:
    """Append a batch exactly once, compacting periodically to limit the number of folders that readers open."""
    table.append(rows, version)
    table.compact(fewest_patches=BATCHES_PER_COMPACTION)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str,
    make_writer: WriterFactory,
    deliveries: int = 2,
) -> None:
    """Backfill a stream from a stored table in the original arrival order.

    The time range is split into ``deliveries`` equal intervals. The stream stops after each one and
    resumes from its checkpoint for the next.
    """
    rows = read_table(spark, data_dir, table)
    arrival_time = F.col(_ARRIVAL_COLUMN[table])
    min_micros, max_micros = rows.agg(
        *(
            F.zeroifnull(F.unix_micros(agg_fn(arrival_time)))
            for agg_fn in (F.min, F.max)
        )
    ).first()
    interval_micros = (max_micros - min_micros) // deliveries + 1
    inbox = f"{output_dir}/inbox"
    for start in range(
        min_micros, min_micros + deliveries * interval_micros, interval_micros
    ):
        # Use timestamp bounds so that predicate pushdown lets the scan skip the other intervals.
        start_time, end_time = (
            F.timestamp_micros(F.lit(micros))
            for micros in (start, start + interval_micros - 1)
        )
        rows.filter(arrival_time.between(start_time, end_time)).write.mode(
            "append"
        ).parquet(inbox)
        run_available_now(make_writer(read_inbox(spark, inbox, table), output_dir))


def consume_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str,
    make_writer: WriterFactory,
    inbox: str | None,
) -> None:
    """Process the new files in ``inbox``, or replay the stored ``table`` if no inbox is given."""
    if inbox:
        run_available_now(make_writer(read_inbox(spark, inbox, table), output_dir))
    else:
        replay_table(spark, data_dir, table, output_dir, make_writer)
