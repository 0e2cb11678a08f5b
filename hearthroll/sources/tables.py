"""Readers for the Parquet tables in a data folder. All schemas are explicit rather than inferred."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthroll.functions.geo import is_located, position
from hearthroll.operators.cleaning import clean
from hearthroll.operators.deduplication import deduplicate_houses
from hearthroll.schema import RAW_TYPES, VALUE_COLUMNS, to_ddl

CURRENT_EXPORT = "houses_raw"
PRIOR_EXPORT = "houses_prior"
UPDATES = "house_updates"
ARCHIVES = "house_archives"
MANIFEST = "archive_manifest"
FILES = "house_files"

SCHEMAS = {
    CURRENT_EXPORT: to_ddl(RAW_TYPES),
    PRIOR_EXPORT: to_ddl(RAW_TYPES),
    UPDATES: f"update_id bigint, changed_at timestamp, published_at timestamp, withdrawn boolean, {to_ddl(RAW_TYPES)}",
    ARCHIVES: "archive_id bigint, file_name string, received_at timestamp, content binary",
    MANIFEST: "archive_id bigint, release_date date, member_name string, expected_md5 string, expected_rows bigint",
    FILES: "file_id bigint, file_name string, received_at timestamp, expected_rows bigint, content binary",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from the file or folder ``<data_dir>/<table>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_cleaned_table(
    spark: SparkSession, data_dir: str, table: str = CURRENT_EXPORT
) -> DataFrame:
    """Read all rows of an export or the update feed, with the register columns cleaned and typed."""
    return clean(read_table(spark, data_dir, table))


def read_houses(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = VALUE_COLUMNS,
    table: str = CURRENT_EXPORT,
) -> DataFrame:
    """Read ``house_id`` and ``columns`` from an export, deduplicated to the most complete row per house."""
    return deduplicate_houses(read_cleaned_table(spark, data_dir, table), columns)


def read_located_houses(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``read_houses``, but keep only houses with valid coordinates and include the coordinate columns."""
    return read_houses(spark, data_dir, ["latitude", "longitude", *columns]).filter(
        is_located(position())
    )
