"""Parse raw string columns into typed columns, and apply the filters common to most jobs."""

from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.functions.dates import decade_of
from hearthroll.functions.parsing import (
    is_valid_id,
    text_or_null,
    to_bigint,
    to_double,
    to_id,
    to_int,
    to_year,
)
from hearthroll.functions.rows import all_not_null
from hearthroll.schema import MIN_VALID_YEAR, REGISTER_TYPES
from hearthroll.settings import get_reporting_year

_PARSERS_BY_TYPE = {
    "string": text_or_null,
    "double": to_double,
    "int": to_int,
    "bigint": to_bigint,
}


def _build_parsers(last_year: int) -> dict[str, Callable[[Column], Column]]:
    parsers = {
        name: _PARSERS_BY_TYPE[data_type] for name, data_type in REGISTER_TYPES.items()
    }
    return {
        **parsers,
        "house_id": to_id,
        "maintenance_year": partial(to_year, first=MIN_VALID_YEAR, last=last_year),
    }


def get_column_parsers(spark: SparkSession) -> dict[str, Callable[[Column], Column]]:
    """Return the parser for each register column, chosen by data type except for the id and the year."""
    return _build_parsers(get_reporting_year(spark))


@lru_cache(maxsize=4)
def _get_typed_columns(last_year: int, _application: str) -> dict[str, Column]:
    """Return the parsing expressions, cached per application because building them takes hundreds of JVM calls."""
    return {
        name: parse(F.col(name)) for name, parse in _build_parsers(last_year).items()
    }


def clean(raw: DataFrame) -> DataFrame:
    """Parse the twelve register columns to their schema types, preserving all rows and other columns."""
    spark = raw.sparkSession
    return raw.withColumns(
        _get_typed_columns(get_reporting_year(spark), spark.sparkContext.applicationId)
    )


def has_valid_id() -> Column:
    return is_valid_id(F.col("house_id"))


def filter_valid_ids(houses: DataFrame) -> DataFrame:
    return houses.filter(has_valid_id())


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_not_null(columns))


def with_decade(houses: DataFrame) -> DataFrame:
    return houses.withColumn("decade", decade_of(F.col("maintenance_year")))
