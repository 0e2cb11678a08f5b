"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hearthroll.operators.updates import usable
from hearthroll.plans.estimates import sketches
from hearthroll.sources.tables import UPDATES, read_cleaned_table
from tests.support import assert_same_rows, latest, to_tuples


@pytest.fixture(scope="module")
def many(spark):
    """Return a DataFrame large enough to exceed the capacity of every sketch."""
    row_id = F.col("id")
    return spark.range(300_000, numPartitions=12).select(
        row_id.alias("house_id"),
        F.when(row_id % 3 > 0, "Север").when(row_id % 2 > 0, "Юг").alias("region"),
        (F.hash(row_id) / 1000).alias("square"),
        F.when(row_id % 2 == 0, row_id)
        .otherwise(F.floor(300_000 / (row_id + 1)))
        .cast("string")
        .alias("locality_name"),
        F.concat(F.lit("д. "), (row_id % 90_001).cast("string")).alias("full_address"),
        F.when(row_id % 3 > 0, row_id % 7).alias("communal_service_id"),
        row_id.alias("update_id"),
        F.timestamp_seconds(row_id * 20).alias("changed_at"),
        F.lit(False).alias("withdrawn"),
    )


def _is_close(estimate, exact):
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def _check_quantiles(estimates, houses_df):
    groups = defaultdict(list)
    for region, area in to_tuples(
        houses_df.select("region", "square")
        .filter(F.isnotnull("square"))
        .orderBy("square")
    ):
        groups["all", None].append(area)
        if region is not None:
            groups["region", region].append(area)
    estimates = to_tuples(estimates)
    assert Counter(row[:3] for row in estimates) == {
        (*group, percentile): 1
        for group in groups
        for percentile in (1, 25, 50, 75, 99)
    }
    for scope, region, percentile, count, area in estimates:
        values = groups[scope, region]
        min_rank = bisect_left(values, area) + 1
        max_rank = bisect_right(values, area)
        tolerance = count / 1000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def _check_distinct_counts(estimates, houses_df):
    groups = defaultdict(list)
    for region, *values in to_tuples(
        houses_df.select(
            "region", "house_id", "full_address", "locality_name", "communal_service_id"
        )
    ):
        groups[region].append(values)
    estimates = to_tuples(estimates)
    assert {row[0]: row[1] for row in estimates} == {
        region: len(rows) for region, rows in groups.items()
    }
    for region, _, *counts in estimates:
        assert all(
            _is_close(count, len(set(column) - {None}))
            for count, column in zip(counts, zip(*groups[region]), strict=True)
        )


def _check_frequent_items(estimates, houses_df):
    counts = Counter(
        name
        for (name,) in to_tuples(houses_df.select("locality_name"))
        if name is not None
    )
    row_count, estimates = counts.total(), to_tuples(estimates)
    assert {name for name in counts if counts[name] >= row_count / 500} <= {
        row[0] for row in estimates
    }
    for name, estimate, total_rows in estimates:
        assert (
            total_rows == row_count
            and counts[name] >= row_count / 1000
            and abs(estimate - counts[name]) <= row_count / 1000
        )


def _check_changed_house_counts(estimates, updates_df):
    house_ids_by_day = defaultdict(set)
    for house_id, changed_at in to_tuples(
        usable(updates_df, ()).select("house_id", "changed_at")
    ):
        house_ids_by_day[changed_at.date()].add(house_id)
    estimates = sorted(to_tuples(estimates))
    assert [row[0] for row in estimates] == sorted(house_ids_by_day)
    for day, *counts in estimates:
        for count, lookback_days in zip(counts, (0, 29, 100_000), strict=True):
            assert _is_close(
                count,
                len(
                    set().union(
                        *(
                            house_ids_by_day[change_day]
                            for change_day in house_ids_by_day
                            if day - timedelta(lookback_days) <= change_day <= day
                        )
                    )
                ),
            )


def test_area_quantiles(spark, data_dir):
    _check_quantiles(
        sketches.approx_area_quantiles(spark, data_dir),
        read_cleaned_table(spark, data_dir),
    )


def test_distinct_counts(spark, data_dir):
    _check_distinct_counts(
        sketches.approx_distinct_by_region(spark, data_dir),
        read_cleaned_table(spark, data_dir),
    )


def test_frequent_localities(spark, data_dir):
    _check_frequent_items(
        sketches.approx_frequent_localities(spark, data_dir),
        read_cleaned_table(spark, data_dir),
    )


def test_changed_house_counts_use_stored_sketches(spark, data_dir, tmp_path):
    estimates_df = sketches.approx_changed_houses(spark, data_dir, str(tmp_path))
    _check_changed_house_counts(
        estimates_df, read_cleaned_table(spark, data_dir, UPDATES)
    )
    assert set(estimates_df.inputFiles()) == set(
        latest(spark, tmp_path / "daily_sketches").inputFiles()
    )


@pytest.mark.parametrize("tasks_per_lane", [sketches.TASKS_PER_LANE, 5])
def test_errors_stay_within_bounds_when_sketches_are_at_capacity(
    many, monkeypatch, tasks_per_lane
):
    monkeypatch.setattr(sketches, "TASKS_PER_LANE", tasks_per_lane)
    _check_quantiles(sketches.estimate_area_quantiles(many), many)
    _check_distinct_counts(sketches.estimate_distinct_counts(many), many)
    _check_frequent_items(
        sketches.estimate_frequent_values(many, "locality_name"), many
    )
    _check_changed_house_counts(
        sketches.estimate_changed_houses(sketches.daily_sketches(many)), many
    )


def test_duplicate_rows_do_not_change_distinct_counts(many):
    baseline_df = sketches.estimate_distinct_counts(many.coalesce(1))
    with_duplicates_df = sketches.estimate_distinct_counts(
        many.union(many).repartition(7)
    )
    assert_same_rows(
        with_duplicates_df.drop("row_count"), baseline_df.drop("row_count")
    )
