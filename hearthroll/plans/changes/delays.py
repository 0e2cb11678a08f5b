"""Measure update feed latency to determine how long to wait before finalizing a period's metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.dates import MICROS_PER_HOUR
from hearthroll.operators.updates import usable
from hearthroll.sources.tables import UPDATES, read_cleaned_table

# No delay, an hour, six hours, a day, three days, a week, a month and a quarter.
DELAY_THRESHOLDS_HOURS = (0, 1, 6, 24, 72, 168, 720, 2160)


def compute_completeness_by_delay(
    cleaned_updates: DataFrame, thresholds_hours: Sequence[int] = DELAY_THRESHOLDS_HOURS
) -> DataFrame:
    """For each delay threshold, count the valid updates that ``arrived`` within that time of taking effect.

    A redelivered update counts once. ``share_arrived`` is null if there are no updates.
    """
    delay = (F.unix_micros("published_at") - F.unix_micros("changed_at")).alias("delay")
    delays = (
        usable(cleaned_updates, ["published_at"]).select("update_id", delay).distinct()
    )
    threshold_structs = [
        F.struct(
            F.lit(hours).alias("wait_hours"),
            F.count_if(F.col("delay") <= hours * MICROS_PER_HOUR).alias("arrived"),
        )
        for hours in thresholds_hours
    ]
    counts = delays.agg(
        F.count("*").alias("updates"), F.array(*threshold_structs).alias("rows")
    ).select("updates", F.inline("rows"))
    return counts.select(
        "wait_hours",
        "arrived",
        (F.col("updates") - F.col("arrived")).alias("outstanding"),
        F.try_divide("arrived", "updates").alias("share_arrived"),
    )


@job
def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of updates published within each delay threshold (hour, day, week, etc.) of taking effect."""
    return compute_completeness_by_delay(read_cleaned_table(spark, data_dir, UPDATES))
