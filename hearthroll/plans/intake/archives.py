"""Audit and read individual ZIP archives. See ``plans.releases`` for release-level processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.operators.inspection import audit_checksums, with_listing
from hearthroll.operators.joins import union_all
from hearthroll.sources.lines import read_lines
from hearthroll.sources.tables import ARCHIVES, MANIFEST, read_table


def read_member_lines(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Read numbered lines from the member that the manifest specifies for each archive.

    A failed archive yields one row at line 0, with ``error`` set to ``missing``, ``member`` or
    ``encoding``. Member names with path traversal are rejected, even though nothing is extracted to disk.
    """
    listed = with_listing(archives, manifest, ["member_name"])
    lines = read_lines(listed, member=F.col("member_name")).filter(
        F.isnotnull("line") | F.isnotnull("fault")
    )
    missing = manifest.join(archives, "archive_id", "left_anti").select(
        "archive_id", F.lit(0).alias("line_no"), F.lit("missing").alias("fault")
    )
    return union_all([lines, missing]).select(
        "archive_id", "line_no", "line", F.col("fault").alias("error")
    )


@job
def archive_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archives with the manifest to find missing archives, unlisted archives and checksum mismatches."""
    return audit_checksums(
        read_table(spark, data_dir, ARCHIVES),
        read_table(spark, data_dir, MANIFEST),
        "archive_id",
    )


@job
def zip_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the register file inside each listed archive as numbered lines."""
    return read_member_lines(
        read_table(spark, data_dir, ARCHIVES), read_table(spark, data_dir, MANIFEST)
    )
