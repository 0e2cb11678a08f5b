"""Extract the archives to plain UTF-8 CSV files, for consumers that cannot read ZIP or UTF-16."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hearthroll.catalog import job
from hearthroll.operators.inspection import with_listing
from hearthroll.sinks.working_copies import COPY_SCHEMA, copy_batches
from hearthroll.sources.lines import limit_arrow_batch_size
from hearthroll.sources.tables import ARCHIVES, MANIFEST, read_table
from hearthroll.storage.filesystem import qualify_path
from hearthroll.storage.workspace import resolve_output_folder, stage


def write_working_copies(
    archives: DataFrame, manifest: DataFrame, output_dir: str
) -> DataFrame:
    """Extract each listed archive's member to ``<output_dir>/<release date>/<archive id>.csv`` and return its status.

    The content is only re-encoded and stripped of its byte order mark. ``status`` is ``copied``, or the first
    failed check up to the header check; the other columns describe the copy as read back. Writes are atomic
    and idempotent: an identical copy is skipped, and any other is overwritten. Files are never deleted, so if
    an archive has become invalid since an earlier run, only the returned status shows that its copy is stale.
    """
    copy_fn = partial(
        copy_batches, output_dir=qualify_path(archives.sparkSession, output_dir)
    )
    listed_archives = with_listing(
        archives, manifest, ["release_date", "member_name", "expected_md5"]
    )
    with limit_arrow_batch_size(archives.sparkSession):
        copy_results = stage(
            listed_archives.mapInArrow(copy_fn, from_arrow_schema(COPY_SCHEMA))
        )
    expected_archives = manifest.select("archive_id", "release_date")
    return expected_archives.join(copy_results, "archive_id", "left").fillna(
        {"status": "missing"}
    )


@job
def release_working_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract every verified archive to a UTF-8 CSV file, writing only missing or stale files."""
    archives = read_table(spark, data_dir, ARCHIVES)
    manifest = read_table(spark, data_dir, MANIFEST)
    return write_working_copies(
        archives, manifest, resolve_output_folder(spark, output_dir, "working-copies")
    )
