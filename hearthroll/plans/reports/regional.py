"""Per-region metrics, rankings and samples.

The data can be heavily skewed by region, so no window runs over all of a region's houses. Windows run
over pre-aggregated counts, or after a top-k limit that each task applies before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.joins import join_null_safe, merge_summaries
from hearthroll.operators.medians import exact_medians
from hearthroll.operators.ranking import largest_houses, most_frequent, top_k_rows
from hearthroll.operators.statistics import (
    missing_value_conditions,
    sum_missing_value_counts,
    year_averages,
    count_by_region_and_year,
)
from hearthroll.schema import LOCALITY_KEY
from hearthroll.sources.tables import read_cleaned_table, read_houses
from hearthroll.storage.workspace import stage

_REGION_KEY = ["region"]


def score_regions(houses: DataFrame) -> DataFrame:
    """Compute counts, missing values, year statistics, median area and busiest decade per region, including null."""
    houses = stage(
        houses.select(
            *LOCALITY_KEY, "maintenance_year", "square", "latitude", "longitude"
        )
    )
    decade_row_count = F.sum("row_count").over(Window.partitionBy("region", "decade"))
    busiest_decade = F.min_by(
        "decade", F.when(F.isnotnull("decade"), F.struct(-F.col("in_decade"), "decade"))
    )
    grouped_counts = (
        count_by_region_and_year(houses)
        .withColumn("in_decade", decade_row_count)
        .groupBy(*_REGION_KEY)
    )
    summaries = [
        grouped_counts.agg(
            *sum_missing_value_counts(),
            *year_averages("row_count"),
            busiest_decade.alias("busiest_decade"),
        ),
        houses.groupBy(*_REGION_KEY).agg(
            F.count_distinct("locality_name").alias("localities")
        ),
        exact_medians(houses, _REGION_KEY, "square", "median_square"),
    ]
    return merge_summaries(summaries, _REGION_KEY).select(
        "region",
        "row_count",
        "localities",
        *missing_value_conditions(),
        "average_year",
        "median_year",
        "median_square",
        "busiest_decade",
    )


def get_largest_localities(houses: DataFrame, k: int = 10) -> DataFrame:
    """Return each region's top ``k`` localities by row count, with their ``share`` of the region's rows."""
    houses = drop_nulls(houses, "region")
    region_counts = houses.groupBy("region").agg(F.count("*").alias("region_rows"))
    share = (F.col("count") / F.col("region_rows")).alias("share")
    ranking = most_frequent(houses, "locality_name", k, _REGION_KEY)
    return ranking.join(region_counts, "region").select(
        "region", "position", "locality_name", "count", share
    )


def draw_stratified_sample(
    houses: DataFrame, size: int = 50, seed: str = "audit"
) -> DataFrame:
    """Sample the ``size`` houses per region with the lowest MD5 hash of ``<seed>:<house_id>``.

    The sample is reproducible with any tool. ``weight`` is the number of houses each sampled row represents.
    """
    hashed = houses.withColumn(
        "ticket", F.md5(F.concat(F.lit(f"{seed}:"), F.col("house_id").cast("string")))
    )
    sample = top_k_rows(
        hashed, [F.asc("ticket"), F.asc("house_id")], size, _REGION_KEY
    ).drop("ticket")
    weights = houses.groupBy("region").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    return join_null_safe(sample, weights, _REGION_KEY)


@job
def region_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national report's metrics for each region."""
    return score_regions(read_cleaned_table(spark, data_dir))


@job
def top_localities_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten largest localities per region, counting same-named localities in other regions separately."""
    return get_largest_localities(read_cleaned_table(spark, data_dir))


@job
def top_houses_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each region's 25 largest houses above 60 square metres, counting each house once."""
    detail_columns = ("locality_name", "address", "square", "maintenance_year")
    houses = drop_nulls(
        read_houses(spark, data_dir, ("region", *detail_columns)), "region"
    )
    return largest_houses(houses, by=_REGION_KEY).select(
        "region", "position", "house_id", *detail_columns
    )


@job
def regional_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 50 houses per region for manual audit."""
    sample = draw_stratified_sample(
        read_houses(spark, data_dir, ["region", "full_address"])
    )
    return sample.select("house_id", "region", "position", "full_address", "weight")
