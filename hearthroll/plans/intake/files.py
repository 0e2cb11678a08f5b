"""Audit and ingest uncompressed register files, given as rows of ``file_id``, ``file_name`` and ``content``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.csv_fields import split_fields
from hearthroll.operators.cleaning import clean, has_valid_id
from hearthroll.operators.joins import join_lookup, union_all
from hearthroll.schema import REGISTER_COLUMNS
from hearthroll.sources.decoding import first_line
from hearthroll.sources.lines import (
    RECORD_KINDS,
    WELL_FORMED_KINDS,
    explode_lines,
    is_blank,
    count_lines_by_kind,
    parse_lines,
    read_blocks,
    read_lines,
)
from hearthroll.sources.tables import FILES, read_table
from hearthroll.storage.versions import publish
from hearthroll.storage.workspace import resolve_output_folder, stage, temporary_stages

_FILE_COLUMNS = ("file_id", "expected_rows", "fault")
# Matches valid UTF-16 in either byte order: a BOM, then non-surrogate code units or surrogate pairs.
_UTF16_BYTES_PATTERN = (
    r"(?s)\A(?:\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    r"|\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+)\z"
)


class ScanResult(NamedTuple):
    """The accepted and rejected rows of a scan. Each rejected row has a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def transcode_to_utf8(files: DataFrame) -> DataFrame:
    """Transcode ``content`` to UTF-8, or set it to null if it is not valid UTF-16."""
    # Decoding invalid bytes would fail the job, so validate them first as Latin-1 (one character per byte).
    is_decodable = F.decode("content", "ISO-8859-1").rlike(_UTF16_BYTES_PATTERN)
    utf8_content = F.when(is_decodable, F.decode("content", "UTF-16").cast("binary"))
    return files.withColumns(
        {"source_bytes": F.length("content").cast("bigint"), "content": utf8_content}
    )


def audit_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with the register's column names.

    ``verdict`` is ``ok``, ``case``, ``order``, ``other``, or ``encoding`` for an unreadable file.
    ``first_difference`` is the 1-based position of the first mismatched column name.
    """
    first_lines = read_blocks(files.select("file_id", "content"), cut=first_line)
    line = F.col("text")
    fields = F.transform(split_fields(line), lambda field: F.coalesce(field, F.lit("")))
    headers = first_lines.select(
        "file_id",
        F.when(line != "", fields).when(F.isnull("fault"), F.array()).alias("names"),
    )

    names = F.col("names")
    expected = F.lit(list(REGISTER_COLUMNS))
    verdict = (
        F.when(names.isNull(), "encoding")
        .when(names == expected, "ok")
        .when(F.transform(names, lambda name: F.lower(name)) == expected, "case")
        .when(F.sort_array(names) == F.sort_array(expected), "order")
        .otherwise("other")
    )
    first_difference = F.array_position(
        F.zip_with(names, expected, lambda left, right: left.eqNullSafe(right)), False
    )
    return headers.select(
        "file_id",
        verdict.alias("verdict"),
        F.array_size(names).alias("field_count"),
        F.nullifzero(first_difference).cast("int").alias("first_difference"),
    )


def _null_unless_decodable(counts: DataFrame, *columns: str) -> DataFrame:
    masked_columns = [
        F.when(F.isnull("fault"), F.col(name)).alias(name) for name in columns
    ]
    return counts.select("file_id", "expected_rows", *masked_columns)


def audit_line_counts(files: DataFrame) -> DataFrame:
    """Count lines per file. ``passed`` requires ``expected_rows`` + 1 lines, none of them blank.

    Lines are counted in the task that decodes the file, which is cheaper than shuffling them.
    """
    lines = explode_lines(
        read_blocks(files.select("file_id", "expected_rows", "content"))
    )
    counts = lines.groupBy(*_FILE_COLUMNS).agg(
        F.count("line").alias("line_count"),
        F.count_if(is_blank(F.col("line"))).alias("blank_lines"),
    )
    is_valid = (F.col("line_count") - 1 == F.col("expected_rows")) & (
        F.col("blank_lines") == 0
    )
    counts = _null_unless_decodable(counts, "line_count", "blank_lines")
    return counts.withColumn("passed", is_valid.eqNullSafe(True)).drop("expected_rows")


def audit_records(files: DataFrame) -> DataFrame:
    """Count records per file. ``passed`` requires ``expected_rows`` records, none of them malformed or empty."""
    counts = count_lines_by_kind(
        parse_lines(read_lines(files.select("file_id", "expected_rows", "content"))),
        _FILE_COLUMNS,
    )
    defect_count = F.col("malformed_records") + F.col("empty_records")
    is_valid = (F.col("record_count") == F.col("expected_rows")) & (defect_count == 0)
    counts = _null_unless_decodable(
        counts, "record_count", "malformed_records", "empty_records"
    )
    return counts.withColumn("passed", is_valid.eqNullSafe(True))


def _find_unusable_files(lines: DataFrame) -> DataFrame:
    """Find files that cannot be decoded or lack the header. Both are detected from the file's first row."""
    first_rows = lines.filter(
        (F.col("line_no") <= 1) & ~F.col("kind").eqNullSafe("header")
    )
    return first_rows.withColumn("reason", F.coalesce("fault", F.lit("header")))


def scan_strict(files: DataFrame) -> ScanResult:
    """Return the raw records of well-formed files, and the rejected files with a reason.

    Every line is parsed and staged first, so downstream column pruning cannot change
    whether a file is accepted.
    """
    lines = stage(
        parse_lines(read_lines(files.select("file_id", "file_name", "content"))).drop(
            "line", "is_blank"
        )
    )
    malformed = lines.filter(F.col("kind") == "malformed").withColumn(
        "reason", F.col("kind")
    )
    rejected = (
        _find_unusable_files(lines)
        .unionByName(malformed)
        .groupBy("file_id", "file_name")
        .agg(
            F.min_by("reason", "line_no").alias("reason"),
            F.min("line_no").alias("line_no"),
        )
    )
    records = lines.filter(F.col("kind").isin(*WELL_FORMED_KINDS)).select(
        "file_id", *REGISTER_COLUMNS
    )
    return ScanResult(
        join_lookup(records, rejected.select("file_id"), ["file_id"], "left_anti"),
        rejected,
    )


def scan_with_quarantine(files: DataFrame) -> ScanResult:
    """Return the cleaned valid records of all files, and the raw rejected lines with a reason.

    Records are deduplicated by id, keeping the first by ``file_id`` and ``line_no``. An entirely
    unusable file yields a single rejected row at line 0.
    """
    lines = stage(
        clean(
            parse_lines(read_lines(files.select("file_id", "file_name", "content")))
        ).drop("is_blank")
    )
    lineage = ("file_id", "file_name", "line_no")
    unusable = (
        _find_unusable_files(lines)
        .withColumn("line_no", F.lit(0))
        .select(*lineage, "reason", "line")
    )
    records = lines.filter(F.col("kind").isin(*RECORD_KINDS))
    records = join_lookup(records, unusable.select("file_id"), ["file_id"], "left_anti")

    is_valid = (F.col("kind") == "record") & has_valid_id()
    sort_key = F.struct("file_id", "line_no")
    duplicate_ids = (
        records.filter(is_valid)
        .groupBy("house_id")
        .agg(F.min(sort_key).alias("first_place"), F.count("*").alias("claims"))
        .filter(F.col("claims") > 1)
    )
    reason = (
        F.when(F.col("kind") != "record", F.col("kind"))
        .when(~has_valid_id(), "invalid_id")
        .when(sort_key > F.col("first_place"), "duplicate_id")
    )
    classified = join_lookup(records, duplicate_ids, ["house_id"], "left").withColumn(
        "reason", reason
    )
    rejected = classified.filter(F.isnotnull("reason")).select(
        *lineage,
        "reason",
        "line",
        F.when(is_valid, F.col("house_id")).alias("house_id"),
    )
    return ScanResult(
        classified.filter(F.isnull("reason")).select(*lineage, *REGISTER_COLUMNS),
        union_all([rejected, unusable]),
    )


@job
def csv_transcode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a UTF-8 working copy of every UTF-16 file and return the copies' sizes and checksums."""
    folder = resolve_output_folder(spark, output_dir, "transcoded")
    transcoded = publish(
        transcode_to_utf8(read_table(spark, data_dir, FILES)), f"{folder}/utf8_files"
    )
    return transcoded.select(
        "file_id",
        F.isnotnull("content").alias("decodable"),
        "source_bytes",
        F.length("content").cast("bigint").alias("utf8_bytes"),
        F.md5("content").alias("utf8_md5"),
    )


@job
def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the expected columns and report how it differs."""
    return audit_headers(read_table(spark, data_dir, FILES))


@job
def line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's physical and blank lines to detect missing lines and broken records."""
    return audit_line_counts(read_table(spark, data_dir, FILES))


@job
def record_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's actual and expected record counts, and count malformed and empty records."""
    return audit_records(read_table(spark, data_dir, FILES))


@job
def csv_strict_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the files as twelve string columns, rejecting malformed files entirely and recording the reason."""
    records, rejected = scan_strict(read_table(spark, data_dir, FILES))
    publish(
        rejected,
        f"{resolve_output_folder(spark, output_dir, 'strict-scan')}/refused_files",
    )
    return records


@job
def csv_quarantine_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the valid records of damaged files, quarantine the rest, and return each line's outcome."""
    folder = resolve_output_folder(spark, output_dir, "ingest")
    with temporary_stages():
        accepted, rejected = scan_with_quarantine(read_table(spark, data_dir, FILES))
        outputs = [
            publish(accepted, f"{folder}/accepted").withColumn(
                "outcome", F.lit("accepted")
            ),
            publish(rejected, f"{folder}/quarantine").withColumnRenamed(
                "reason", "outcome"
            ),
        ]
    return union_all(
        df.select("file_id", "line_no", "outcome", "house_id") for df in outputs
    )
