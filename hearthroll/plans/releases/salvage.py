"""Recover the valid archives from releases that failed validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.operators.deduplication import latest_rows
from hearthroll.operators.inspection import Inspection
from hearthroll.plans.releases.validation import inspect_releases
from hearthroll.schema import REGISTER_COLUMNS
from hearthroll.storage.versions import MergeTable, VersionedTable, publish
from hearthroll.storage.workspace import resolve_output_folder, temporary_stages


def merge_partial_releases(inspection: Inspection, output_dir: str) -> DataFrame:
    """Load the latest valid release, upsert the valid archives of later releases, and return the table.

    Keeps the latest record for each house. Houses are never deleted, since a failed release is
    incomplete. Skipped archives are listed in ``<output_dir>/skipped_archives``.
    """
    release_date = F.col("release_date")
    base_date = F.lit(inspection.newest_passed()).cast("date")
    is_after_base = base_date.isNull() | (release_date > base_date)
    skipped_archives = inspection.verdicts.filter(
        is_after_base & (F.col("verdict") != "ok")
    )
    publish(
        skipped_archives.select("archive_id", "release_date", "verdict"),
        f"{output_dir}/skipped_archives",
    )

    valid_records = inspection.sound_records().select(
        *REGISTER_COLUMNS, "release_date", "archive_id"
    )
    target = MergeTable(
        VersionedTable(
            valid_records.sparkSession, f"{output_dir}/houses", valid_records.schema
        ),
        resolve=partial(latest_rows, keys=["house_id"], order=["release_date"]),
    )
    target.table.replace(valid_records.filter(release_date == base_date))
    target.merge(valid_records.filter(is_after_base))
    return target.read()


@job
def partial_release_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the latest valid release with the valid archives of later, failed releases."""
    with temporary_stages():
        return merge_partial_releases(
            inspect_releases(spark, data_dir),
            resolve_output_folder(spark, output_dir, "salvage"),
        )
