"""Table-level data quality checks and source-to-target reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthroll.errors import DataQualityError
from hearthroll.functions.aggregates import total
from hearthroll.functions.parsing import to_id
from hearthroll.functions.rows import all_blank, row_fingerprint
from hearthroll.schema import REGISTER_COLUMNS


def count_defects(raw: DataFrame) -> DataFrame:
    """Count the rows and defects of a raw export in one scan, returning a single row.

    ``duplicate_ids`` counts the distinct duplicated ids, not their extra rows. Ids are compared after
    cleaning, so ``7``, ``07`` and ``7.0`` are equal.
    """
    house_id = F.col("house_id")
    row_count = F.col("rows")
    counts_by_id = raw.groupBy(to_id(house_id).alias("house_id")).agg(
        F.count("*").alias("rows"),
        F.count_if(all_blank(REGISTER_COLUMNS)).alias("empty_records"),
    )
    return counts_by_id.agg(
        total(row_count).alias("row_count"),
        total("empty_records").alias("empty_records"),
        total(F.when(house_id.isNull(), row_count)).alias("null_ids"),
        total(F.when(house_id < 0, row_count)).alias("negative_ids"),
        F.count_if(house_id.isNotNull() & (row_count > 1)).alias("duplicate_ids"),
    )


def check_export(raw: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Return one row per check: ``check_name``, the ``observed`` defect count, ``passed`` and ``gate_passed``.

    If ``expected_rows`` is given, an additional check reports the absolute difference in row count.
    """
    defects: dict[str, Column] = {
        name: F.col(name)
        for name in ("empty_records", "null_ids", "negative_ids", "duplicate_ids")
    }
    if expected_rows is not None:
        defects["row_count"] = F.abs(F.col("row_count") - expected_rows)
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            count.alias("observed"),
            (count == 0).alias("passed"),
        )
        for name, count in defects.items()
    ]
    gate_passed = F.greatest(*defects.values()) == 0
    return count_defects(raw).select(
        F.inline(F.array(*checks)), gate_passed.alias("gate_passed")
    )


def assert_checks_passed(checks: DataFrame, subject: str) -> None:
    """Raise a ``DataQualityError`` listing any failures in a ``check_export`` result (small enough to collect)."""
    failures = {
        row.check_name: row.observed
        for row in checks.filter(~F.col("passed")).collect()
    }
    if failures:
        raise DataQualityError(subject, failures)


def compute_row_digests(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Compute one ``digest`` per row, as input to ``reconcile``."""
    return df.select(row_fingerprint(types).alias("digest"))


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two ``compute_row_digests`` results as multisets and return a one-row summary.

    Equal rows are matched one to one; ``only_in_source`` and ``only_in_target`` count the unmatched rows.
    """
    combined = source.withColumn("is_source", F.lit(True)).unionByName(
        target.withColumn("is_source", F.lit(False))
    )
    counts_by_digest = combined.groupBy("digest").agg(
        F.count_if("is_source").alias("sent"),
        F.count_if(~F.col("is_source")).alias("held"),
    )
    count_diff = F.col("sent") - F.col("held")
    return counts_by_digest.agg(
        total("sent").alias("source_rows"),
        total("held").alias("target_rows"),
        (total(count_diff) == 0).alias("counts_match"),
        total(F.greatest(count_diff, F.lit(0))).alias("only_in_source"),
        total(F.greatest(-count_diff, F.lit(0))).alias("only_in_target"),
        (F.count_if(count_diff != 0) == 0).alias("rows_match"),
    )
