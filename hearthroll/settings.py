"""Settings shared by all jobs, read from the Spark session configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

REPORTING_YEAR_SETTING = "spark.hearthroll.reportingYear"
BROADCAST_BYTES_SETTING = "spark.hearthroll.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.hearthroll.rowsPerSalt"
ROWS_PER_TASK_SETTING = "spark.hearthroll.rowsPerTask"


@contextmanager
def by_default(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def get_reporting_year(spark: SparkSession) -> int:
    """Return the latest valid construction year.

    Defaults to a fixed year so that reruns are reproducible. Set it to ``current`` to use
    the current calendar year.
    """
    value = spark.conf.get(REPORTING_YEAR_SETTING, "2025")
    return date.today().year if value == "current" else int(value)


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 * 1024 * 1024)))


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the maximum rows per join key in one task before the key is salted."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, "200000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per task for steps that fan out after the shuffle."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "1000000"))
