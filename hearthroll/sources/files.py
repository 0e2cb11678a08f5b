"""I/O for register files and archives stored on a file system rather than in a table."""

import re
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.errors import DataQualityError
from hearthroll.operators.joins import join_lookup
from hearthroll.schema import REGISTER_COLUMNS
from hearthroll.sources.lines import WELL_FORMED_KINDS, parse_lines
from hearthroll.storage.filesystem import read_bytes
from hearthroll.storage.versions import VersionedFolder
from hearthroll.storage.workspace import stage

# The register's CSV dialect: a header line, quotes escaped by doubling, and surrounding whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, including empty files that the scan skips."""
    return df.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(df.inputFiles(), pa.string())})
    )


def _read_whole_files(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("uri", F.input_file_name())
    )
    empty_files = _list_input_files(files).join(files.select("uri"), "uri", "left_anti")
    escaped_name = F.replace(
        F.substring_index("uri", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return files.unionByName(
        empty_files.withColumn("content", F.lit(b"")), allowMissingColumns=True
    ).select(
        F.xxhash64("uri").alias(id_column),
        F.url_decode(escaped_name).alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        "content",
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ZIP files from a path, folder or glob into the archives table schema. Each may be up to 2 GiB."""
    return _read_whole_files(spark, path, "archive_id")


def read_register_files(
    spark: SparkSession, path: str, expected_rows: int | None = None
) -> DataFrame:
    """Read files from a path, folder or glob into the files table schema. Each may be up to 2 GiB."""
    return _read_whole_files(spark, path, "file_id").withColumn(
        "expected_rows", F.lit(expected_rows).cast("bigint")
    )


def build_single_archive_manifest(
    archive: DataFrame,
    release_date: date,
    member_name: str,
    md5: str,
    expected_rows: int,
) -> DataFrame:
    """Build the manifest for a release that consists of one archive."""
    return archive.select(
        "archive_id",
        F.lit(release_date).alias("release_date"),
        F.lit(member_name).alias("member_name"),
        F.lit(md5.lower()).alias("expected_md5"),
        F.lit(expected_rows).cast("bigint").alias("expected_rows"),
    )


def _has_cr_line_endings(spark: SparkSession, uri: str, encoding: str) -> bool:
    """Return whether the first line ends with a bare CR and the file does not end with LF."""
    head, tail = (read_bytes(spark, unquote(uri), offset) for offset in (0, -2))
    cr_match = re.match(r"[^\r\n]*\r[^\n]", head.decode(encoding, "replace"))
    return bool(cr_match) and not tail.endswith("\n".encode(encoding))


def _split_lines(
    spark: SparkSession, path: str, encoding: str, split_on_cr: bool
) -> DataFrame:
    """Read each ``line`` with its file's ``uri`` and an ``in_first_split`` flag. Invalid bytes fail the read.

    The reader splits on LF, or on CR if ``split_on_cr`` is set. Other line endings are handled after decoding.
    """
    line_sep, other_sep, crlf_remainder = (
        ("\r", "\n", r"\A\n") if split_on_cr else ("\n", "\r", r"\r\z")
    )
    text = F.decode(F.col("value").cast("binary"), encoding)
    return (
        spark.read.option("encoding", encoding)
        .text(path, lineSep=line_sep)
        .select(
            F.input_file_name().alias("uri"),
            (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
            F.explode(
                F.split(F.regexp_replace(text, crlf_remainder, ""), other_sep)
            ).alias("line"),
        )
    )


def read_unpacked_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-16LE"
) -> DataFrame:
    """Read an uncompressed register file of any size in parallel, in the output format of ``lines.read_lines``.

    A task cannot know how many lines precede its split, so only the header, which follows the byte
    order mark, has a ``line_no``. Bytes that are invalid in ``encoding`` fail the read.
    """
    split_on_cr = all(
        _has_cr_line_endings(spark, uri, encoding)
        for uri in spark.read.text(path).inputFiles()
    )
    line = F.col("line")
    is_header = F.col("in_first_split") & line.startswith("\N{BYTE ORDER MARK}")
    return _split_lines(spark, path, encoding, split_on_cr).select(
        F.lit(None).cast("string").alias("fault"),
        F.when(is_header, 1).cast("bigint").alias("line_no"),
        F.when(is_header, F.substr(line, F.lit(2))).otherwise(line).alias("line"),
    )


def scan_csv(
    spark: SparkSession, path: str, encoding: str = "UTF-16LE", line_sep: str = "\n"
) -> DataFrame:
    """Read uncompressed register files of any size as twelve string columns, splitting each file across tasks.

    A file is splittable only if its byte order and ``line_sep`` are known in advance. Bytes that are invalid in
    ``encoding`` fail the read. Raises ``DataQualityError`` if any file lacks the exact header or has a malformed
    record, regardless of which columns the caller selects.
    """
    # IDs increase in read order, so a file's first line has the lowest ID in its first split.
    row_id = F.when(F.col("in_first_split"), F.monotonically_increasing_id())
    lines = stage(
        _split_lines(spark, path, encoding, line_sep == "\r").select(
            "uri", row_id.alias("place"), "line"
        )
    )
    first_line_ids = (
        lines.filter(F.isnotnull("place"))
        .groupBy("uri")
        .agg(F.min("place").alias("place"))
    )
    numbered = join_lookup(
        lines,
        first_line_ids.select("place", F.lit(1).alias("line_no")),
        ["place"],
        "left",
    )
    header_without_bom = F.when(
        F.col("line_no") == 1, F.regexp_replace("line", "\\A\N{BYTE ORDER MARK}", "")
    )
    parsed = parse_lines(
        numbered.withColumn("line", F.coalesce(header_without_bom, "line"))
    )
    parsed = stage(parsed.select("kind", *REGISTER_COLUMNS))
    kind = F.col("kind")

    header_count, malformed_count = parsed.agg(
        F.count_if(kind == "header"), F.count_if(kind == "malformed")
    ).first()
    failure_counts = {
        "header": len(spark.read.text(path).inputFiles()) - header_count,
        "malformed": malformed_count,
    }
    if any(failure_counts.values()):
        raise DataQualityError(
            path, {check: count for check, count in failure_counts.items() if count}
        )
    return parsed.filter(kind.isin(*WELL_FORMED_KINDS)).drop("kind")


def write_utf8_csv(raw_df: DataFrame, folder: str) -> None:
    """Publish raw rows as UTF-8 CSV files in the register's dialect, for tools that cannot read UTF-16."""
    with VersionedFolder(raw_df.sparkSession, folder).draft() as path:
        raw_df.write.options(**CSV_DIALECT).csv(path, encoding="UTF-8")
