"""Build the typed register and the subsets used by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.catalog import job
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.deduplication import get_most_complete_rows
from hearthroll.operators.ranking import filter_above_area
from hearthroll.schema import LISTING_COLUMNS
from hearthroll.sources.tables import read_cleaned_table


@job
def clean_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's twelve columns into their types. Unparseable values become null; no rows are dropped."""
    return read_cleaned_table(spark, data_dir)


@job
def deduplicate_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export by house id, keeping the most complete row for each house."""
    return get_most_complete_rows(read_cleaned_table(spark, data_dir))


@job
def not_null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with a non-null region and area, which are the input to regional area statistics."""
    return drop_nulls(read_cleaned_table(spark, data_dir), "region", "square").select(
        *LISTING_COLUMNS
    )


@job
def threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with an area above 60 square metres, regardless of id validity."""
    return filter_above_area(read_cleaned_table(spark, data_dir))
