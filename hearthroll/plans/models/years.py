"""Predict the year built from a house's location, street, company and size.

Each feature is a target encoding, based on the mean year of the training houses in the same peer group.
A linear regression learns the feature weights. Training rows use leave-one-out encoding to avoid
target leakage, so features are as noisy during training as they are at prediction time.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.addresses import parse_address
from hearthroll.functions.geo import is_located, position
from hearthroll.operators.joins import join_lookup
from hearthroll.operators.statistics import compute_year_stats
from hearthroll.plans.models.holdout import (
    filter_by_role,
    report_model_metrics,
    with_split_role,
)
from hearthroll.schema import MIN_VALID_YEAR, LOCALITY_KEY
from hearthroll.settings import get_reporting_year
from hearthroll.sources.tables import read_houses
from hearthroll.storage.workspace import resolve_output_folder, stage

# Pseudo-count that shrinks each group's mean towards the national mean.
_SMOOTHING_WEIGHT = 0.5
_RIDGE_PENALTY = 0.01


def _peer_group_keys() -> dict[str, Column]:
    """Return a hashed group key for each grouping, null for houses where the grouping does not apply."""
    street = parse_address(F.col("address"))["street_name"]
    latitude, longitude = position()
    groupings = {
        "street": (street.isNotNull(), *LOCALITY_KEY, street),
        "locality": (F.isnotnull("locality_name"), *LOCALITY_KEY),
        "block": (
            is_located(position()),
            F.floor(latitude * 512),
            F.floor(longitude * 256),
        ),
        "district": (
            is_located(position()),
            F.floor(latitude * 8),
            F.floor(longitude * 4),
        ),
        "company": (F.isnotnull("communal_service_id"), F.col("communal_service_id")),
        "area": (F.col("square") > 0, F.floor(F.log("square") * 2)),
        "residents": (F.col("population") >= 0, F.floor(F.log1p("population") * 2)),
    }
    return {
        name: F.when(condition, F.xxhash64(*fields))
        for name, (condition, *fields) in groupings.items()
    }


def predict_years(houses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a ``predicted_year`` for each non-training house, and a single row of holdout metrics.

    The metrics compare the model's mean absolute error with a baseline that always predicts the training median.
    """
    group_keys = _peer_group_keys()
    passthrough = ["house_id", "role", "maintenance_year"]
    houses = stage(
        with_split_role(houses, "maintenance_year").select(
            *passthrough, *(key.alias(name) for name, key in group_keys.items())
        )
    )
    mean_year, median_year = compute_year_stats(
        filter_by_role(houses, "training")
    ).first()

    if mean_year is None:
        estimates = houses.filter(F.lit(False)).withColumn("prediction", F.lit(0.0))
    else:
        features = stage(
            _target_encode_groups(houses, passthrough, list(group_keys), mean_year)
        )
        features = VectorAssembler(
            inputCols=list(group_keys), outputCol="features"
        ).transform(features)
        model = LinearRegression(
            labelCol="maintenance_year", regParam=_RIDGE_PENALTY
        ).fit(filter_by_role(features, "training"))
        estimates = model.transform(filter_by_role(features, "holdout", "missing"))

    clamped_year = F.least(
        F.greatest("prediction", F.lit(MIN_VALID_YEAR)),
        F.lit(get_reporting_year(houses.sparkSession)),
    )
    predictions = estimates.select(
        "house_id",
        "role",
        F.col("maintenance_year").alias("actual_year"),
        clamped_year.alias("predicted_year"),
    )
    metrics = filter_by_role(predictions, "holdout").agg(
        F.count("*").alias("holdout_houses"),
        F.avg(F.abs(F.col("actual_year") - F.col("predicted_year"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("actual_year") - F.lit(median_year))).alias("baseline_error"),
    )
    return predictions, metrics


def _target_encode_groups(
    houses: DataFrame,
    passthrough: list[str],
    group_columns: list[str],
    mean_year: float,
) -> DataFrame:
    """Replace each group key with the group's smoothed leave-one-out mean residual from ``mean_year``.

    Each house stays a single row, so tasks hold only per-group totals and no per-house state.
    """
    features = houses
    for name in group_columns:
        residual = F.when(
            (F.col("role") == "training") & F.isnotnull(name),
            F.col("maintenance_year") - mean_year,
        )
        totals = (
            houses.filter(residual.isNotNull())
            .groupBy(name)
            .agg(F.sum(residual).alias("sum"), F.count("*").alias("count"))
        )
        peer_count = F.zeroifnull("count") - residual.isNotNull().cast("int")
        feature = (F.zeroifnull("sum") - F.zeroifnull(residual)) / (
            peer_count + _SMOOTHING_WEIGHT
        )
        features = (
            join_lookup(features, totals, [name], "left")
            .withColumn(name, feature)
            .select(*passthrough, *group_columns)
        )
    return features


@job
def year_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a year-built model, score holdout and undated houses, and publish the holdout error."""
    columns = [
        "latitude",
        "longitude",
        "maintenance_year",
        "square",
        "population",
        *LOCALITY_KEY,
        "address",
        "communal_service_id",
    ]
    predictions, metrics = predict_years(read_houses(spark, data_dir, columns))
    report_model_metrics(
        metrics,
        f"{resolve_output_folder(spark, output_dir, 'year-model')}/holdout_error",
    )
    return predictions
