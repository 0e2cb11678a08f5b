"""Use nearby houses to validate coordinates and suggest missing construction years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.geo import Position, distance_m, is_located, position
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.joins import join_lookup
from hearthroll.operators.medians import exact_medians
from hearthroll.operators.proximity import find_nearest_within_radius
from hearthroll.schema import LOCALITY_KEY
from hearthroll.sources.tables import read_houses, read_located_houses
from hearthroll.storage.workspace import stage, stage_partitioned_by_flag

_COORDINATES = ["latitude", "longitude"]


def compute_median_centres(houses: DataFrame, min_houses: int = 5) -> DataFrame:
    """Compute the median ``centre_latitude`` and ``centre_longitude`` of each locality with enough located houses."""
    located_houses = drop_nulls(houses, *LOCALITY_KEY).filter(is_located(position()))
    unpivoted = located_houses.unpivot(
        list(LOCALITY_KEY), _COORDINATES, "axis", "degrees"
    )
    medians = exact_medians(
        unpivoted,
        [*LOCALITY_KEY, "axis"],
        "degrees",
        "median",
        fewest_values=min_houses,
    )
    return medians.groupBy(*LOCALITY_KEY).agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                f"centre_{axis}"
            )
            for axis in _COORDINATES
        )
    )


def find_invalid_positions(
    houses: DataFrame, tolerance_m: float = 100_000.0
) -> DataFrame:
    """Find houses whose position is ``zero``, ``swapped``, ``out_of_range`` or ``far`` from their locality centre."""

    def is_near_centre(point: Position) -> Column:
        return distance_m(point, position("centre_")) <= tolerance_m

    houses = stage(
        drop_nulls(houses, *_COORDINATES).select(
            "house_id", *_COORDINATES, *LOCALITY_KEY
        )
    )
    latitude, longitude = original = position()
    swapped = (longitude, latitude)
    reason = (
        F.when((latitude == 0) & (longitude == 0), "zero")
        .when(is_located(swapped) & is_near_centre(swapped), "swapped")
        .when(~is_located(original), "out_of_range")
        .otherwise("far")
    )
    return (
        join_lookup(houses, compute_median_centres(houses), LOCALITY_KEY, "left")
        .filter(~is_located(original) | ~is_near_centre(original))
        .select("house_id", *_COORDINATES, reason.alias("reason"))
    )


def find_nearest_dated_neighbours(
    located_houses: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Match each undated house to its nearest neighbour with a year, or to nulls if none is within the radius."""
    located_houses = stage_partitioned_by_flag(
        located_houses.withColumn(
            "dated", F.when(F.isnotnull("maintenance_year"), True)
        ),
        "dated",
    )
    undated = located_houses.filter(F.isnull("dated"))
    nearest = find_nearest_within_radius(
        undated, drop_nulls(located_houses, "dated").drop("dated"), radius_m
    )
    return undated.join(nearest, "house_id", "left").select(
        "house_id",
        F.col("neighbour.house_id").alias("neighbour_id"),
        F.col("neighbour.maintenance_year").alias("neighbour_year"),
        "distance_m",
    )


@job
def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates that are valid numbers but geographically implausible."""
    return find_invalid_positions(
        read_houses(spark, data_dir, [*_COORDINATES, *LOCALITY_KEY])
    )


@job
def nearest_dated_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a year for each undated house from its nearest dated neighbour within 500 m."""
    return find_nearest_dated_neighbours(
        read_located_houses(spark, data_dir, ["maintenance_year"])
    )
