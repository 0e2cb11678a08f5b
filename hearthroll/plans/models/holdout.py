"""Training/holdout split and metrics reporting for the models."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthroll.storage.versions import publish

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def with_split_role(houses: DataFrame, target: str) -> DataFrame:
    """Add ``role``: ``missing`` if the target is null, ``holdout`` for ids divisible by 5, else ``training``.

    The split depends only on the id, so it is stable across exports.
    """
    is_held_out = F.col("house_id") % HOLDOUT_MODULUS == 0
    role = (
        F.when(F.isnull(target), "missing")
        .when(is_held_out, "holdout")
        .otherwise("training")
    )
    return houses.withColumn("role", role)


def filter_by_role(houses: DataFrame, *roles: str) -> DataFrame:
    return houses.filter(F.col("role").isin(*roles))


def report_model_metrics(metrics: DataFrame, path: str) -> None:
    """Publish and log a single row of model evaluation metrics."""
    log.info("%s: %s", path, publish(metrics, path).first().asDict())
