"""Data quality checks that an export must pass before publishing, as combined gates and standalone jobs."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.errors import DataQualityError
from hearthroll.functions.aggregates import total
from hearthroll.functions.rows import all_blank
from hearthroll.operators.checks import (
    check_export,
    count_defects,
    assert_checks_passed,
)
from hearthroll.operators.cleaning import clean
from hearthroll.operators.inspection import CHECKS
from hearthroll.plans.releases.validation import inspect_releases
from hearthroll.schema import REGISTER_COLUMNS
from hearthroll.sources.tables import CURRENT_EXPORT, read_cleaned_table, read_table
from hearthroll.storage.versions import publish
from hearthroll.storage.workspace import resolve_output_folder, stage

log = logging.getLogger(__name__)


def _expect_zero(defect_count: Column) -> list[Column]:
    return [defect_count.alias("observed"), (defect_count == 0).alias("passed")]


@job
def table_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the export only if it has no empty records and no invalid or duplicate ids.

    Check results are always returned. Failures are also logged, and leave the target unchanged.
    """
    raw = read_table(spark, data_dir, CURRENT_EXPORT)
    checks = stage(check_export(raw))
    try:
        assert_checks_passed(checks, CURRENT_EXPORT)
    except DataQualityError as error:
        log.warning("%s", error)
    else:
        publish(
            clean(raw), f"{resolve_output_folder(spark, output_dir, 'checked')}/houses"
        )
    return checks


@job
def empty_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows of the export in which every field is null or only spaces."""
    return read_table(spark, data_dir, CURRENT_EXPORT).agg(
        *_expect_zero(F.count_if(all_blank(REGISTER_COLUMNS)))
    )


@job
def null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the export whose id is missing or cannot be parsed."""
    return read_cleaned_table(spark, data_dir).agg(
        *_expect_zero(F.count_if(F.isnull("house_id")))
    )


@job
def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that occur in more than one row of the export."""
    return count_defects(read_table(spark, data_dir, CURRENT_EXPORT)).select(
        *_expect_zero(F.col("duplicate_ids"))
    )


def _passed_prior_checks(check: str) -> Column:
    """Return whether an archive passed every check that precedes ``check``."""
    return ~F.col("verdict").isin(list(CHECKS[: CHECKS.index(check)]))


@job
def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each release's readable record count with the expected count in its manifest.

    ``passed`` requires every archive to match its own expected count, so errors cannot cancel out.
    """
    count_matches = _passed_prior_checks("header") & F.col("record_count").eqNullSafe(
        F.col("expected_rows")
    )
    return (
        inspect_releases(spark, data_dir, columns=["house_id"])
        .verdicts.groupBy("release_date")
        .agg(
            F.try_sum("expected_rows").alias("expected"),
            total("record_count").alias("observed"),
            F.bool_and(count_matches).alias("passed"),
        )
    )


@job
def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each release's checks in execution order, with the number of archives that failed each.

    ``examined`` counts the archives that reached a check. If none did, ``passed`` is null.
    """
    steps = []
    for step, check in enumerate(CHECKS, start=1):
        examined = F.count_if(_passed_prior_checks(check))
        failed = F.count_if(F.col("verdict") == check)
        metrics = {
            "observed": failed,
            "passed": F.when(examined > 0, failed == 0),
            "examined": examined,
        }
        metric_columns = (metric.alias(name) for name, metric in metrics.items())
        steps.append(
            F.struct(
                F.lit(step).alias("step"),
                F.lit(check).alias("check_name"),
                *metric_columns,
            )
        )
    verdicts = inspect_releases(spark, data_dir, columns=["house_id"]).verdicts
    check_results = verdicts.groupBy("release_date").agg(F.array(*steps).alias("steps"))
    return check_results.select("release_date", F.inline("steps"))
