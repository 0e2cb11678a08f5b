"""Tests for upserting the update feed into the register table: rows scanned and edge-case handling."""

import pytest

from hearthroll.operators.updates import open_register_table
from hearthroll.plans.changes.upsert import serving_table_upsert
from hearthroll.storage.versions import compute_content_digest
from tests.support import (
    assert_same_rows,
    latest,
    raw_row,
    measure_scan,
    to_tuples,
    update_row,
    write_tables,
)


def test_digest_and_month_list_need_no_extra_scan(spark, tmp_path):
    houses = [raw_row(house_id, square=50) for house_id in range(500)]
    updates = [
        update_row(i, i, "2025-01-01", f"2025-0{1 + i % 2}-09") for i in range(20)
    ]
    data_dir = write_tables(tmp_path, houses_raw=houses, house_updates=updates)
    result_df, rows_scanned = measure_scan(
        spark, lambda: serving_table_upsert(spark, data_dir)
    )
    # Each update is read three times: for validation, for batching and for the merge.
    assert rows_scanned == len(houses) + 3 * len(updates)
    assert result_df.filter("update_id IS NOT NULL").count() == len(updates)


def test_recorded_digest_matches_stored_snapshot(spark, data_dir, tmp_path):
    serving_table_upsert(spark, data_dir, str(tmp_path))
    (marker,) = (tmp_path / "houses" / "_published").glob("00000000-*")
    assert marker.read_text() == compute_content_digest(
        spark.read.parquet(str(tmp_path / "houses" / marker.name))
    )


def test_edge_case_rows_are_upserted_in_monthly_batches(spark, tmp_path):
    houses = [raw_row(house_id, square=50) for house_id in (1, 1, 2, 3, 4, None)] + [
        raw_row("01"),
        raw_row(5),
        raw_row(),
    ]
    updates = [
        update_row(1, 1, "2025-01-01", "2025-03-01", square=70),
        update_row(2, 1, "2025-01-02", "2025-01-31 23:59", square=60),
        update_row(2, 1, "2025-01-02", "2025-01-31 23:59", square=60),
        update_row(3, 2, "2025-01-02", "2025-02-01", withdrawn=True),
        update_row(4, 3, "2025-01-02", "2025-02-01"),
        update_row(5, 4, None, "2025-04-01", square=99),
        update_row(6, None, "2025-01-02", "2025-05-01", square=99),
    ]
    data_dir = write_tables(tmp_path / "data", houses_raw=houses, house_updates=updates)
    output_dir = tmp_path / "out"
    result_df = serving_table_upsert(spark, data_dir, str(output_dir)).select(
        "house_id", "square", "update_id"
    )
    assert_same_rows(
        result_df, [(1, 60.0, 2), (3, None, 4), (4, 50.0, None), (5, None, None)]
    )

    patches = open_register_table(spark, str(output_dir / "houses")).table.published()[
        1:
    ]
    merged_ids = [
        sorted(row.update_id for row in spark.read.parquet(patch.path).collect())
        for patch in patches
    ]
    assert merged_ids == [[2], [3, 4], [1]]
    rejected_df = latest(spark, output_dir / "unusable_updates").select(
        "update_id", "reason"
    )
    assert sorted(to_tuples(rejected_df)) == [(5, "no_time"), (6, "invalid_id")]


def test_null_publication_time_raises_instead_of_dropping_update(spark, tmp_path):
    updates = [update_row(1, 1, "2025-01-01", None), update_row(2, 2, "2025-01-01")]
    with pytest.raises(TypeError):
        serving_table_upsert(spark, write_tables(tmp_path, house_updates=updates))
