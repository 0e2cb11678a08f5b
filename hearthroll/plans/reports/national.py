"""Standard reports on the current export. All rows are counted, including duplicates and invalid ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.rows import all_blank
from hearthroll.operators.cleaning import clean, drop_nulls, filter_valid_ids
from hearthroll.operators.ranking import largest_houses, most_frequent, with_position
from hearthroll.operators.report import YEAR_FIGURES, build_report
from hearthroll.operators.statistics import (
    find_area_extremes,
    decade_counts,
    missing_value_conditions,
    compute_year_stats,
)
from hearthroll.schema import LISTING_COLUMNS, REGISTER_COLUMNS
from hearthroll.sinks.json_files import write_largest_houses, write_report
from hearthroll.sources.tables import CURRENT_EXPORT, read_cleaned_table, read_table
from hearthroll.storage.versions import VersionedFolder, publish
from hearthroll.storage.workspace import resolve_output_folder, stage

# Minimum area plotted on a logarithmic axis.
LOG_AXIS_FLOOR = 0.01


def build_export_report(raw_df: DataFrame) -> DataFrame:
    """Build the single-row report for a raw table. Line counts are null because a table has no physical lines."""
    null_bigint = F.lit(None).cast("bigint")
    cleaned_df = clean(raw_df.withColumn("is_empty", all_blank(REGISTER_COLUMNS)))
    houses = stage(
        cleaned_df.select(*LISTING_COLUMNS, "latitude", "longitude", "is_empty")
    )
    source_counts = houses.agg(
        F.count_if("is_empty").alias("empty_record_count"),
        null_bigint.alias("physical_line_count_including_header"),
        null_bigint.alias("blank_line_count"),
    )
    return stage(build_report(houses, source_counts))


def _metric_struct(
    section: Column | str,
    label: Column | str,
    value: Column,
    house_id: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(label).cast("string").alias("label"),
        value.cast("double").alias("value"),
        F.lit(house_id).cast("bigint").alias("house_id"),
    )


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a report to one row per metric: ``section``, ``label``, ``value`` and, for extremes, ``house_id``."""
    scalar_metrics = {
        "counts": ("row_count", "empty_record_count"),
        "numeric_quality": missing_value_conditions(),
        "year_statistics": YEAR_FIGURES,
    }

    def build_count_metrics(section: str, label_field: str) -> Column:
        return F.transform(
            section,
            lambda entry: _metric_struct(section, entry[label_field], entry["count"]),
        )

    def build_area_metric(house: Column) -> Column:
        return _metric_struct(
            F.concat(F.lit("area_"), house["extreme"]),
            house["region"],
            house["square"],
            house["house_id"],
        )

    metrics = F.concat(
        F.array(
            *(
                _metric_struct(section, name, F.col(name))
                for section, names in scalar_metrics.items()
                for name in names
            )
        ),
        build_count_metrics("top_10_regions", "region"),
        build_count_metrics("top_10_cities", "locality_name"),
        F.transform("area_extremes_by_region", build_area_metric),
        build_count_metrics("buildings_by_decade", "decade"),
    )
    return report.select(F.inline(metrics))


def compute_area_ranges(houses: DataFrame, floor: float = LOG_AXIS_FLOOR) -> DataFrame:
    """Return each region's min and max area, ranked by ascending max, with plot values clamped to at least ``floor``."""
    ranges = (
        drop_nulls(houses, "region", "square")
        .groupBy("region")
        .agg(F.min("square").alias("min_square"), F.max("square").alias("max_square"))
    )
    return with_position(ranges, [F.asc("max_square"), F.asc("region")]).select(
        "region",
        "position",
        "min_square",
        "max_square",
        F.greatest("min_square", F.lit(floor)).alias("plot_min"),
        F.greatest("max_square", F.lit(floor)).alias("plot_max"),
    )


@job
def analytics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all standard metrics, publish them as one JSON document, and return one row per metric."""
    report = build_export_report(read_table(spark, data_dir, CURRENT_EXPORT))
    with VersionedFolder(
        spark, f"{resolve_output_folder(spark, output_dir, 'report')}/results"
    ).draft() as results_dir:
        write_report(report, CURRENT_EXPORT, results_dir)
    return flatten_report(report)


@job
def top_25_houses_over_60(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the typed listing of all houses, find the 25 largest above 60 square metres, and write them as JSON."""
    folder = resolve_output_folder(spark, output_dir, "largest")
    listing = publish(
        filter_valid_ids(read_cleaned_table(spark, data_dir)).select(*LISTING_COLUMNS),
        f"{folder}/houses",
    )
    top_houses = largest_houses(listing)
    with VersionedFolder(spark, f"{folder}/results").draft() as results_dir:
        write_largest_houses(top_houses, results_dir)
    return top_houses


@job
def year_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median year built. The median is exact and always a year present in the data."""
    return compute_year_stats(read_cleaned_table(spark, data_dir))


@job
def top_10_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten regions by row count."""
    return most_frequent(read_cleaned_table(spark, data_dir), "region")


@job
def top_10_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten locality names by row count. Identical names in different regions are counted together."""
    return most_frequent(read_cleaned_table(spark, data_dir), "locality_name")


@job
def area_extremes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest and the smallest house of each region."""
    return find_area_extremes(read_cleaned_table(spark, data_dir)).orderBy(
        "region", "extreme"
    )


@job
def max_area_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest house of each region."""
    return find_area_extremes(read_cleaned_table(spark, data_dir), ["max"])


@job
def min_area_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest house of each region. Zero and negative areas are included."""
    return find_area_extremes(read_cleaned_table(spark, data_dir), ["min"])


@job
def area_range_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's area range, ranked and ready to plot on a logarithmic axis."""
    return compute_area_ranges(read_cleaned_table(spark, data_dir))


@job
def buildings_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows by the decade in which the house was built."""
    return decade_counts(read_cleaned_table(spark, data_dir)).orderBy("decade")
