"""Approximate aggregations. Each task emits a bounded-size sketch instead of rows, which keeps shuffles small.

Sketches are merged in two stages, first within partition groups (``lane``), so no single task merges them all.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.dates import utc_date
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.updates import usable
from hearthroll.sources.tables import UPDATES, read_cleaned_table
from hearthroll.storage.versions import publish
from hearthroll.storage.workspace import resolve_output_folder

# Each of the two stages adds a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500
# Theta sketches retain the 2^14 smallest hashes. Counts are exact below that, with a standard error of
# 0.8% above it. Unlike with HyperLogLog, the estimate depends only on the set of values.
DISTINCT_LOG2_ENTRIES = 14
# With this many counters, the error in a frequent item's count is below 1/4,000 of the row count.
TRACKED_ITEMS = 10_000
# Merge fan-in. Two stages cover up to a million tasks.
TASKS_PER_LANE = 1_000

_COUNTED_COLUMNS = {
    "house_ids": "house_id",
    "addresses": "full_address",
    "localities": "locality_name",
    "services": "communal_service_id",
}


def _with_partition_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lane", F.floor(F.spark_partition_id() / TASKS_PER_LANE))


def estimate_area_quantiles(
    houses: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate area percentiles for each ``scope`` (``region`` and ``all``), without interpolation.

    Spark does not expose its quantile sketch, so each partition group emits the medians of equal-frequency bins.
    """
    num_bins = QUANTILE_ACCURACY // 2
    midpoints = F.from_json(
        F.lit(json.dumps([(i + 0.5) / num_bins for i in range(num_bins)])),
        "array<double>",
    )
    weighted = (
        _with_partition_group(drop_nulls(houses, "square"))
        .groupingSets([["lane", "region"], ["lane"]], "lane", "region")
        .agg(
            F.when(F.grouping("region") == 1, "all").otherwise("region").alias("scope"),
            F.count("*").alias("rows"),
            F.percentile_approx("square", midpoints, QUANTILE_ACCURACY).alias(
                "squares"
            ),
        )
        .filter((F.col("scope") == "all") | F.isnotnull("region"))
        .withColumn("square", F.explode("squares"))
        .groupBy("scope", "region", "square")
        .agg(F.sum("rows").alias("weight"))
    )
    window = Window.partitionBy("scope", "region")
    rank = F.greatest(F.col("total") / 100 * F.col("percent"), F.lit(1))
    return (
        weighted.withColumn("total", F.sum("weight").over(window))
        .withColumn("reach", F.sum("weight").over(window.orderBy("square")))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter((F.col("reach") - F.col("weight") < rank) & (rank <= F.col("reach")))
        .select(
            "scope",
            "region",
            "percent",
            (F.col("total") / num_bins).cast("bigint").alias("value_count"),
            "square",
        )
    )


def _distinct_sketch(column: str) -> Column:
    return F.theta_sketch_agg(column, DISTINCT_LOG2_ENTRIES).alias(column)


def _union_sketches(sketch_column: str) -> Column:
    return F.theta_union_agg(sketch_column, DISTINCT_LOG2_ENTRIES)


def estimate_distinct_counts(houses: DataFrame) -> DataFrame:
    """Estimate distinct ids, addresses, localities and companies per region, alongside an exact ``row_count``."""
    # With many regions Spark falls back to sort-based aggregation, so hash strings first to keep rows small.
    hashes = [
        F.when(F.isnotnull(column), F.xxhash64(column)).alias(name)
        for name, column in _COUNTED_COLUMNS.items()
    ]
    estimates = [
        F.theta_sketch_estimate(_union_sketches(name)).alias(name)
        for name in _COUNTED_COLUMNS
    ]
    return (
        _with_partition_group(houses.select("region", *hashes))
        .groupBy("region", "lane")
        .agg(F.count("*").alias("rows"), *map(_distinct_sketch, _COUNTED_COLUMNS))
        .groupBy("region")
        .agg(F.sum("rows").alias("row_count"), *estimates)
    )


def estimate_frequent_values(rows: DataFrame, column: str) -> DataFrame:
    """Return values with their ``estimated_count``: all with a frequency of at least 0.2%, and none below 0.1%."""
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), F.lit(TRACKED_ITEMS)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(TRACKED_ITEMS)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(1_000))
    threshold = F.col("total_rows") * (1 / 500 + 1 / 1_000) / 2
    return (
        _with_partition_group(drop_nulls(rows, column))
        .groupBy("lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit("all"))
        .agg(merged.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(F.inline(top_items).alias(column, "estimated_count"), "total_rows")
        .filter(F.col("estimated_count") >= threshold)
    )


def daily_sketches(cleaned_updates: DataFrame) -> DataFrame:
    """Build one ``sketch`` of the changed house ids per UTC ``day``."""
    grouped = _with_partition_group(usable(cleaned_updates, columns=())).groupBy(
        utc_date(F.col("changed_at")).alias("day"), "lane"
    )
    return (
        grouped.agg(_distinct_sketch("house_id"))
        .groupBy("day")
        .agg(_union_sketches("house_id").alias("sketch"))
    )


def estimate_changed_houses(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct changed houses. Windows process only one row per day."""
    date_window = Window.orderBy(F.unix_date("day"))
    merged = _union_sketches("sketch")
    return sketches.select(
        "day",
        F.theta_sketch_estimate("sketch").alias("houses_day"),
        F.theta_sketch_estimate(merged.over(date_window.rangeBetween(-29, 0))).alias(
            "houses_30_days"
        ),
        F.theta_sketch_estimate(merged.over(date_window)).alias("houses_to_date"),
    )


@job
def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate floor area quantiles per region and nationally, with a bounded rank error."""
    return estimate_area_quantiles(read_cleaned_table(spark, data_dir))


@job
def approx_distinct_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's distinct houses, addresses, localities and companies, as a cheap sanity check."""
    return estimate_distinct_counts(read_cleaned_table(spark, data_dir))


@job
def approx_frequent_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent locality names with a top-k sketch instead of counting every name."""
    return estimate_frequent_values(
        read_cleaned_table(spark, data_dir), "locality_name"
    )


@job
def approx_changed_houses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches of changed houses and merge them to estimate counts over longer periods."""
    folder = f"{resolve_output_folder(spark, output_dir, 'sketches')}/daily_sketches"
    return estimate_changed_houses(
        publish(daily_sketches(read_cleaned_table(spark, data_dir, UPDATES)), folder)
    )
