"""Export the register for downstream consumers, as JSON Lines or partitioned by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.operators.cleaning import drop_nulls, filter_valid_ids
from hearthroll.operators.ranking import filter_above_area
from hearthroll.operators.statistics import count_missing_values
from hearthroll.sinks.json_files import read_json_lines, write_json_lines
from hearthroll.sinks.regional import RegionalTable
from hearthroll.sources.tables import CURRENT_EXPORT, PRIOR_EXPORT, read_cleaned_table
from hearthroll.storage.workspace import resolve_output_folder, stage


def find_incomplete_regions(
    houses: DataFrame, max_missing_percent: int = 30
) -> DataFrame:
    """Find regions where the percentage of rows without a year exceeds ``max_missing_percent``."""
    counts = count_missing_values(drop_nulls(houses, "region"), ["region"])
    return counts.filter(
        F.col("missing_years") * 100 > F.col("row_count") * max_missing_percent
    ).select("region")


@job
def json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every cleaned row losslessly as JSON Lines and read the files back."""
    folder = f"{resolve_output_folder(spark, output_dir, 'export')}/houses_json"
    cleaned = read_cleaned_table(spark, data_dir)
    write_json_lines(cleaned, folder)
    return read_json_lines(spark, folder, cleaned.schema)


@job
def houses_over_60_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write houses above 60 square metres, partitioned by region, and return the extract."""
    houses = filter_above_area(filter_valid_ids(read_cleaned_table(spark, data_dir)))
    extract = RegionalTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'extract')}/houses",
        houses.schema,
    )
    extract.replace(houses)
    return extract.read()


@job
def region_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prior export by region, reload only partitions with too many missing years, and return the table."""
    prior, current = (
        filter_valid_ids(read_cleaned_table(spark, data_dir, export)).withColumn(
            "source_table", F.lit(export)
        )
        for export in (PRIOR_EXPORT, CURRENT_EXPORT)
    )
    table = RegionalTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'regions')}/houses",
        prior.schema,
    )
    table.replace(prior)
    table.replace_regions(stage(find_incomplete_regions(table.read())), current)
    return table.read()
