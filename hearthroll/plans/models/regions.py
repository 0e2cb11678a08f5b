"""Predict a house's region from its coordinates.

The model is a multi-resolution grid, with each cell labelled by the most frequent region among its
training houses. It is a lookup table, so fitting (an aggregation) and prediction (a join) scale to any size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.operators.joins import join_lookup
from hearthroll.plans.models.holdout import (
    filter_by_role,
    report_model_metrics,
    with_split_role,
)
from hearthroll.sources.tables import read_located_houses
from hearthroll.storage.workspace import resolve_output_folder, stage

# Cells per degree. The last level is a single global cell, so every position has a fallback label.
_ZOOM_LEVELS = [64.0, 16.0, 4.0, 1.0, 0.25, 0.0625, 0.0]
# Minimum votes for a cell's label to be reliable, since a single house may have a misspelled region.
_MIN_VOTES = 2
_CELL_KEY = ("zoom", "cell_y", "cell_x")


def _explode_grid_cells(houses: DataFrame) -> DataFrame:
    zoom = F.col("zoom")
    return houses.withColumn("zoom", F.explode(F.lit(_ZOOM_LEVELS))).withColumns(
        {
            "cell_y": F.floor(F.col("latitude") * zoom),
            "cell_x": F.floor(F.col("longitude") * zoom),
        }
    )


def fit_region_grid(training: DataFrame) -> DataFrame:
    """Return each non-empty cell with its most frequent region as ``label`` and that region's ``votes``."""
    counts = _explode_grid_cells(training).groupBy(*_CELL_KEY, "region").count()
    label = F.min_by("region", F.struct(-F.col("count"), "region"))
    return counts.groupBy(*_CELL_KEY).agg(
        label.alias("label"), F.max("count").alias("votes")
    )


def predict_regions(located_houses: DataFrame) -> DataFrame:
    """Return a ``predicted_region`` for each non-training house, preferring its finest cell with enough votes."""
    houses = stage(with_split_role(located_houses, "region"))
    region_grid = fit_region_grid(filter_by_role(houses, "training"))
    return (
        join_lookup(
            _explode_grid_cells(filter_by_role(houses, "holdout", "missing")),
            region_grid,
            _CELL_KEY,
        )
        .groupBy("house_id", "role", F.col("region").alias("actual_region"))
        .agg(
            F.max_by("label", F.struct(F.col("votes") >= _MIN_VOTES, "zoom")).alias(
                "predicted_region"
            )
        )
    )


@job
def region_from_coordinates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict missing regions from coordinates and publish the holdout accuracy."""
    predictions = stage(
        predict_regions(read_located_houses(spark, data_dir, ["region"]))
    )
    is_correct = (F.col("predicted_region") == F.col("actual_region")).cast("int")
    metrics = filter_by_role(predictions, "holdout").agg(
        F.count("*").alias("holdout_houses"), F.avg(is_correct).alias("accuracy")
    )
    report_model_metrics(
        metrics,
        f"{resolve_output_folder(spark, output_dir, 'region-model')}/holdout_accuracy",
    )
    return predictions
