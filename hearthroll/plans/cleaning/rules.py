"""Apply each cleaning rule to the export and show the raw values alongside the results.

Use these jobs to validate a rule, or a change to one, against real data. Low-cardinality columns
are aggregated into value counts. The others are listed cell by cell, which avoids a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.parsing import (
    number_text,
    text_or_null,
    to_double,
    to_id,
    to_int,
)
from hearthroll.operators.cleaning import get_column_parsers, with_decade
from hearthroll.schema import NUMERIC_COLUMNS, TEXT_COLUMNS
from hearthroll.sources.tables import CURRENT_EXPORT, read_cleaned_table, read_table


def evaluate_rule(
    raw: DataFrame, columns: Sequence[str], rule: Callable[[Column], Column]
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``raw_value``, and add the rule's result as ``value``."""
    return raw.unpivot([], list(columns), "column_name", "raw_value").withColumn(
        "value", rule(F.col("raw_value"))
    )


def count_rule_results(
    raw: DataFrame, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Apply a rule like ``evaluate_rule``, but return one row per distinct raw value with its ``count``."""
    counts = raw.groupBy(
        F.lit(column).alias("column_name"), F.col(column).alias("raw_value")
    ).count()
    return counts.select(
        "column_name", "raw_value", rule(F.col("raw_value")).alias("value"), "count"
    )


@job
def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the text columns are trimmed, and which values become null."""
    return evaluate_rule(
        read_table(spark, data_dir, CURRENT_EXPORT), TEXT_COLUMNS, text_or_null
    )


@job
def normalize_number_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show numeric strings after removing spaces and replacing commas with decimal points."""
    raw = read_table(spark, data_dir, CURRENT_EXPORT)
    return evaluate_rule(
        raw, NUMERIC_COLUMNS, lambda text: number_text(text_or_null(text))
    )


@job
def parse_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how coordinates and areas are parsed as doubles."""
    return evaluate_rule(
        read_table(spark, data_dir, CURRENT_EXPORT),
        ["latitude", "longitude", "square"],
        to_double,
    )


@job
def parse_truncated_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how population values are parsed and truncated to integers."""
    return count_rule_results(
        read_table(spark, data_dir, CURRENT_EXPORT), "population", to_int
    )


@job
def parse_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw house id is parsed."""
    return evaluate_rule(
        read_table(spark, data_dir, CURRENT_EXPORT), ["house_id"], to_id
    )


@job
def valid_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how years are parsed, and which are rejected as out of range."""
    rule = get_column_parsers(spark)["maintenance_year"]
    return count_rule_results(
        read_table(spark, data_dir, CURRENT_EXPORT), "maintenance_year", rule
    )


@job
def decade_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per cleaned year and show each year's decade bucket."""
    return with_decade(
        read_cleaned_table(spark, data_dir).groupBy("maintenance_year").count()
    )
