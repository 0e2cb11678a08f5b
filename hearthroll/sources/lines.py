"""Parse lines and records from register files stored in a binary ``content`` column.

A register file is UTF-16 with a byte order mark. Line 1 is the header; every later line is a
record unless it contains only spaces and tabs. Only LF, CRLF and CR end a line, even inside quotes.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthroll.functions.csv_fields import split_fields
from hearthroll.schema import REGISTER_COLUMNS
from hearthroll.settings import by_default
from hearthroll.sources.decoding import BlockSplitter, decode_batches, text_blocks

# Unicode whitespace, plus the four separator control characters that are commonly stripped with it.
_BLANK_LINE_PATTERN = r"\A[\p{IsWhite_Space}\x1c-\x1f]*+\z"
_SKIPPED_LINE_PATTERN = r"\A[ \t]*+\z"

# Approximate sizes above which an uncompressed file and a ZIP, respectively, span multiple blocks.
_LARGE_FILE_BYTES = 512 * 1024
_LARGE_ZIP_BYTES = 64 * 1024

WELL_FORMED_KINDS = ("record", "empty_record")
RECORD_KINDS = (*WELL_FORMED_KINDS, "malformed")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to about 1 MB, or one larger file, unless a limit is already configured."""
    return by_default(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "1m")


def read_blocks(
    files: DataFrame,
    member: Column | None = None,
    fault: Column | None = None,
    cut: BlockSplitter = text_blocks,
) -> DataFrame:
    """Decode ``content`` into bounded blocks of lines, replacing it with ``fault``, ``first_line_no`` and ``text``.

    If ``member`` is given, the content is treated as a ZIP and that member is read. Files with a non-null
    ``fault`` are reported with that fault and not decoded. ``cut`` splits the decoded text into blocks.
    """
    null_string = F.lit(None).cast("string")
    inputs = files.withColumns(
        {
            "member": null_string if member is None else member,
            "fault": null_string if fault is None else fault,
        }
    )
    block_fields = StructType.fromDDL(
        "fault string, first_line_no bigint, text string"
    ).fields
    schema = StructType(files.drop("content").schema.fields + block_fields)
    return inputs.mapInArrow(partial(decode_batches, cut=cut), schema)


def explode_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, replacing ``first_line_no`` and ``text`` with ``line_no`` and ``line``.

    A file with a fault or no lines produces one row, with ``line_no`` 0 and a null ``line``.
    """
    lines = blocks.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("offset", "line")
    )
    line_no = F.col("first_line_no") + F.zeroifnull("offset")
    return lines.withColumn("line_no", line_no).drop("first_line_no", "text", "offset")


def read_lines(
    files: DataFrame, member: Column | None = None, fault: Column | None = None
) -> DataFrame:
    """Replace ``content`` with ``fault``, ``line_no`` and ``line``. See ``read_blocks`` for the arguments.

    Compressed files are not splittable, so the blocks of large files are repartitioned to spread the work
    after decompression across the cluster. Small files are not shuffled.
    """
    is_large = F.length("content") > (
        _LARGE_FILE_BYTES if member is None else _LARGE_ZIP_BYTES
    )
    large, small = (
        read_blocks(files.filter(condition), member, fault)
        for condition in (is_large, ~is_large)
    )
    return explode_lines(
        small.unionByName(large.repartition(*large.drop("text").columns))
    )


def is_blank(line: Column) -> Column:
    """Return true for whitespace-only lines. Checking for a comma first skips the regex for nearly all lines."""
    return ~line.contains(",") & line.rlike(_BLANK_LINE_PATTERN)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the twelve register columns as raw strings, ``is_blank`` and the ``kind`` of each line.

    The kinds are ``header``, ``wrong_header``, ``skipped``, ``malformed`` (not twelve fields),
    ``empty_record`` and ``record``. The placeholder row for a file with no lines has a null ``kind``.
    """
    line, fields = F.col("line"), F.col("fields")
    field_columns = {
        name: F.get(fields, index) for index, name in enumerate(REGISTER_COLUMNS)
    }
    is_header = fields == F.lit(list(REGISTER_COLUMNS))
    kind = (
        F.when(line.isNull(), None)
        .when(
            F.col("line_no") == 1, F.when(is_header, "header").otherwise("wrong_header")
        )
        .when((F.size(fields) == 1) & line.rlike(_SKIPPED_LINE_PATTERN), "skipped")
        .when(F.size(fields) != len(REGISTER_COLUMNS), "malformed")
        .when(F.trim(F.concat_ws("", fields)) == "", "empty_record")
        .otherwise("record")
    )
    return (
        lines.withColumn("fields", split_fields(line))
        .withColumns(field_columns)
        .withColumns({"kind": kind, "is_blank": is_blank(line)})
        .drop("fields")
    )


def count_lines_by_kind(
    parsed: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each file's lines by kind, from the output of ``parse_lines``."""
    kind = F.col("kind")
    return parsed.groupBy(*by).agg(
        F.count("kind").alias("line_count"),
        F.count_if("is_blank").alias("blank_lines"),
        (F.count_if(kind == "header") > 0).alias("has_header"),
        F.count_if(kind.isin(*RECORD_KINDS)).alias("record_count"),
        F.count_if(kind == "malformed").alias("malformed_records"),
        F.count_if(kind == "empty_record").alias("empty_records"),
        *extra_aggs,
    )
