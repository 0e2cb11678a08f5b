"""Validate and load ZIP archives as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hearthroll.catalog import job
from hearthroll.operators.inspection import inspect_archives
from hearthroll.operators.joins import join_lookup
from hearthroll.schema import REGISTER_TYPES, to_ddl
from hearthroll.sources.tables import ARCHIVES, MANIFEST, read_table
from hearthroll.storage.versions import VersionedTable
from hearthroll.storage.workspace import resolve_output_folder, stage
from hearthroll.streaming.runner import append_batch, build_batch_writer, consume_stream


def get_archive_records_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{output_dir}/records",
        f"archive_id bigint, release_date date, {to_ddl(REGISTER_TYPES)}",
    )


def get_archive_verdicts_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/verdicts", "archive_id bigint, verdict string"
    )


def _deduplicate_archives(archives: DataFrame, repeated_ids: DataFrame) -> DataFrame:
    """Deduplicate by ``archive_id``, shuffling the content of duplicated archives only."""
    if repeated_ids.isEmpty():
        return archives
    unique_df, duplicates_df = (
        join_lookup(archives, repeated_ids, ["archive_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(["archive_id"]))


def archive_writer(
    archives: DataFrame, output_dir: str, manifest: DataFrame
) -> DataStreamWriter:
    """Validate each incoming archive independently, record the verdict, and append its records if it passes.

    The possible verdicts are those of ``operators.inspection``, plus ``unlisted``. A redelivered
    archive, in the same batch or a later one, is ingested only once.
    """

    def write_batch(batch_df: DataFrame, version: int) -> None:
        spark = batch_df.sparkSession
        records_table = get_archive_records_table(spark, output_dir)
        verdicts_table = get_archive_verdicts_table(spark, output_dir)
        new_ids_df = stage(
            batch_df.groupBy("archive_id")
            .count()
            .join(verdicts_table.read(), "archive_id", "left_anti")
        )
        deduplicated_df = _deduplicate_archives(
            batch_df, repeated_ids=new_ids_df.filter(F.col("count") > 1)
        )
        inspection = inspect_archives(
            deduplicated_df,
            new_ids_df.join(manifest, "archive_id"),
            ids_unique_in="archive_id",
        )
        append_batch(records_table, inspection.sound_records(), version)
        # Write verdicts last: until they are stored, a replayed batch still treats its archives as new.
        verdicts_df = new_ids_df.join(inspection.verdicts, "archive_id", "left").fillna(
            {"verdict": "unlisted"}
        )
        append_batch(verdicts_table, verdicts_df, version)

    return build_batch_writer(archives, output_dir, write_batch)


@job
def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest the archive stream, and return each archive's verdict, stored row count and total stored area."""
    folder = resolve_output_folder(spark, output_dir, "archive-stream")
    make_writer = partial(
        archive_writer, manifest=read_table(spark, data_dir, MANIFEST)
    )
    consume_stream(spark, data_dir, ARCHIVES, folder, make_writer, inbox)
    records_by_archive = (
        get_archive_records_table(spark, folder).read().groupBy("archive_id")
    )
    totals_df = records_by_archive.agg(
        F.count("*").alias("stored_rows"), F.sum("square").alias("stored_square")
    )
    return (
        get_archive_verdicts_table(spark, folder)
        .read()
        .join(totals_df, "archive_id", "left")
        .fillna({"stored_rows": 0})
    )
