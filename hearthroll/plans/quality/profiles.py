"""Data quality profiles that locate and explain defects in an export. They are informational and never fail a run."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.aggregates import total
from hearthroll.functions.parsing import (
    BLANK_PATTERN,
    ID_PATTERN,
    NUMBER_PATTERN,
    text_or_null,
)
from hearthroll.functions.rows import row_fingerprint, hash_if_long
from hearthroll.operators.cleaning import clean, get_column_parsers, drop_nulls
from hearthroll.operators.joins import join_lookup, union_all
from hearthroll.operators.ranking import most_frequent
from hearthroll.operators.statistics import count_missing_values
from hearthroll.schema import NUMERIC_COLUMNS, REGISTER_TYPES
from hearthroll.sources.tables import CURRENT_EXPORT, read_cleaned_table, read_table

PARSE_OUTCOMES = ("blank", "unreadable", "out_of_range", "usable")
_CELL_TYPE = (
    "struct<column_name:string,number:double,whole:bigint,text:string,length:int>"
)


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return each duplicated id with its number of distinct raw spellings and distinct row versions."""
    cleaned_df = clean(raw_df.withColumn("spelling", F.col("house_id")))
    id_counts = (
        drop_nulls(cleaned_df, "house_id")
        .groupBy("house_id")
        .agg(F.count("*").alias("row_count"))
    )
    variants = cleaned_df.select(
        "house_id", "spelling", row_fingerprint(REGISTER_TYPES).alias("version")
    )
    return (
        join_lookup(variants, id_counts.filter(F.col("row_count") > 1), ["house_id"])
        .groupBy("house_id", "row_count")
        .agg(
            F.count_distinct("spelling").alias("spellings"),
            F.count_distinct("version").alias("versions"),
        )
        .withColumn("conflicting", F.col("versions") > 1)
    )


def count_parse_outcomes(raw_df: DataFrame) -> DataFrame:
    """Count the values in each of ``PARSE_OUTCOMES``, by region and numeric column."""
    parsers = get_column_parsers(raw_df.sparkSession)

    def classify_outcome(name: str) -> Column:
        raw_value = F.col(name)
        return (
            F.when(parsers[name](raw_value).isNotNull(), "usable")
            .when(
                raw_value.rlike(ID_PATTERN if name == "house_id" else NUMBER_PATTERN),
                "out_of_range",
            )
            .when(~raw_value.rlike(BLANK_PATTERN), "unreadable")
            .otherwise("blank")
            .alias(name)
        )

    outcomes = raw_df.select(
        text_or_null(F.col("region")).alias("region"),
        *map(classify_outcome, NUMERIC_COLUMNS)
    )
    # There are few distinct combinations of outcomes, so aggregate before unpivoting.
    outcome_counts = outcomes.groupBy(*outcomes.columns).count()
    return (
        outcome_counts.unpivot(
            ["region", "count"], list(NUMERIC_COLUMNS), "column_name", "outcome"
        )
        .groupBy("region", "column_name")
        .agg(
            *(
                total(F.when(F.col("outcome") == name, F.col("count"))).alias(name)
                for name in PARSE_OUTCOMES
            )
        )
    )


def get_top_rejected_values(raw_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent non-blank values that cleaning sets to null, per numeric column."""
    parsers = get_column_parsers(raw_df.sparkSession)
    rejected_df = raw_df.select(
        *(
            F.when(
                parsers[name](F.col(name)).isNull(), text_or_null(F.col(name))
            ).alias(name)
            for name in NUMERIC_COLUMNS
        )
    )
    unpivoted_df = rejected_df.unpivot(
        [], list(NUMERIC_COLUMNS), "column_name", "raw_value"
    )
    ranked_df = most_frequent(unpivoted_df, "raw_value", k, by=["column_name"])
    return ranked_df.select("column_name", "position", "raw_value", "count")


def _cell(name: str, dtype: str) -> Column:
    """Wrap a value of any type in a common struct. Integers keep full precision and long strings are hashed."""
    value, null = F.col(name), F.lit(None)
    if dtype == "string":
        fields = (null, null, hash_if_long(value), F.length(value))
    else:
        fields = (value, null if dtype == "double" else value, null, null)
    return F.struct(F.lit(name), *fields).cast(_CELL_TYPE)


def profile_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Return one row per column with its null count, exact cardinality, top value count and range."""
    unpivoted_df = df.select(
        F.inline(F.array(*(_cell(name, dtype) for name, dtype in column_types.items())))
    )
    value_counts = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    # A placeholder row per column keeps the profile complete for an empty table without affecting counts.
    placeholder_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(column_types))).alias("column_name")
    )
    is_null = F.isnull("number") & F.isnull("text")
    return (
        union_all([value_counts, placeholder_df])
        .groupBy("column_name")
        .agg(
            total(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(F.col("count"))).alias("top_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max("length").alias("max_length"),
        )
    )


@job
def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated ids, distinguishing identical duplicates from conflicting records."""
    return find_duplicate_ids(read_table(spark, data_dir, CURRENT_EXPORT))


@job
def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows missing a year, an area or a position after cleaning."""
    return count_missing_values(read_cleaned_table(spark, data_dir))


@job
def parse_outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, unreadable, out-of-range and usable values by region and numeric column."""
    return count_parse_outcomes(read_table(spark, data_dir, CURRENT_EXPORT))


@job
def rejected_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most frequently rejected values, to show which new cleaning rule would recover the most data."""
    return get_top_rejected_values(read_table(spark, data_dir, CURRENT_EXPORT))


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each typed column for completeness, cardinality, skew and range."""
    return profile_columns(read_cleaned_table(spark, data_dir), REGISTER_TYPES)
