"""Spatial aggregations: grid density, locality centres and built-up area clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.aggregates import sum_positive
from hearthroll.operators.centres import approx_geometric_medians
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.proximity import cluster_by_distance
from hearthroll.schema import LOCALITY_KEY
from hearthroll.sources.tables import read_located_houses
from hearthroll.storage.workspace import stage


def compute_grid_density(
    located_houses: DataFrame, zoom_levels: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Compute house count, residents and mean year per non-empty cell at each ``cells_per_degree`` resolution."""
    zoom = F.col("cells_per_degree")
    return (
        located_houses.withColumn(
            "cells_per_degree", F.explode(F.lit(list(zoom_levels)))
        )
        .groupBy(
            zoom,
            F.floor(F.col("latitude") * zoom).cast("int").alias("cell_y"),
            F.floor(F.col("longitude") * zoom).cast("int").alias("cell_x"),
        )
        .agg(
            F.count("*").alias("houses"),
            sum_positive("population").alias("residents"),
            F.avg("maintenance_year").alias("average_year"),
        )
    )


@job
def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate houses into grid cells at three zoom levels."""
    return compute_grid_density(
        read_located_houses(spark, data_dir, ["maintenance_year", "population"])
    )


@job
def locality_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each locality's geometric median, which is more robust to outliers than the mean."""
    houses = drop_nulls(
        read_located_houses(spark, data_dir, LOCALITY_KEY), *LOCALITY_KEY
    )
    return approx_geometric_medians(stage(houses.drop("house_id")), LOCALITY_KEY)


@job
def built_up_clusters(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0
) -> DataFrame:
    """Find contiguous built-up areas as connected components, linking houses within ``radius_m`` of each other."""
    clusters = cluster_by_distance(read_located_houses(spark, data_dir), radius_m)
    return clusters.toDF("house_id", "cluster_id", "cluster_size")
