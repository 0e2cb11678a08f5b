"""Measure changes between releases. A release can pass every check and still drop half the houses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.rows import row_fingerprint
from hearthroll.operators.inspection import Inspection
from hearthroll.operators.joins import union_all
from hearthroll.plans.releases.validation import inspect_releases
from hearthroll.schema import REGISTER_TYPES


def compute_release_turnover(inspection: Inspection) -> DataFrame:
    """Count the ``houses`` in each valid release, and how many were ``added``, ``removed`` and ``changed``.

    Each release is compared with the preceding valid one, its ``previous_release``. House ids are unique
    within a release, so partitions of both windows hold at most one row per release.
    """
    passed = inspection.passed()
    release_number = F.array_position(
        F.lit(inspection.passed_releases()).cast("array<date>"), F.col("release_date")
    )
    fingerprints = passed.records.select(
        "release_date",
        "house_id",
        release_number.alias("number"),
        row_fingerprint(REGISTER_TYPES).alias("digest"),
    )
    house_window = Window.partitionBy("house_id").orderBy("number")
    previous_digest = F.when(
        F.lag("number").over(house_window) == F.col("number") - 1,
        F.lag("digest").over(house_window),
    )
    # The verdict rows keep empty releases in the result without affecting the counts.
    counts = (
        union_all(
            [
                fingerprints.withColumn("previous_digest", previous_digest),
                passed.verdicts.select("release_date"),
            ]
        )
        .groupBy("release_date")
        .agg(
            F.count("digest").alias("houses"),
            F.count("previous_digest").alias("carried_over"),
            F.count_if(F.col("digest") != F.col("previous_digest")).alias("changed"),
        )
    )
    release_window = Window.orderBy("release_date")
    return counts.select(
        "release_date",
        F.lag("release_date").over(release_window).alias("previous_release"),
        "houses",
        (F.col("houses") - F.col("carried_over")).alias("added"),
        (F.lag("houses", default=0).over(release_window) - F.col("carried_over")).alias(
            "removed"
        ),
        "changed",
    )


@job
def release_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the houses added, removed and changed between consecutive valid releases."""
    return compute_release_turnover(inspect_releases(spark, data_dir))
