"""Tests for house history scan volume and edge-case handling."""

from datetime import datetime

import pytest

from hearthroll.plans.changes.history import house_history
from tests.support import (
    assert_same_rows,
    configured,
    get_latest_version_folder,
    raw_row,
    measure_scan,
    update_row,
    write_tables,
)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_export_is_scanned_once_and_stored_history_is_not_copied(
    spark, tmp_path, broadcast_limit
):
    houses = [raw_row(house_id, square=50) for house_id in range(2_000)]
    updates = [
        update_row(house_id, house_id, "2025-02-01", square=60)
        for house_id in range(20)
    ]
    data_dir = write_tables(tmp_path / "data", houses_raw=houses, house_updates=updates)
    output_dir = tmp_path / "out"
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        history_df, rows_scanned = measure_scan(
            spark, lambda: house_history(spark, data_dir, str(output_dir))
        )
    assert len(houses) < rows_scanned < 2 * len(houses)
    assert history_df.count() == len(houses) + len(updates)
    assert all(
        str(get_latest_version_folder(spark, output_dir / "house_history")) in path
        for path in history_df.inputFiles()
    )


def test_history_handles_edge_case_rows(spark, tmp_path):
    houses = [
        raw_row(house_id, square=50) for house_id in (1, 1, 2, 3, 4, None, -1)
    ] + [raw_row("01"), raw_row(5)]
    updates = [
        update_row(1, 1, "2025-01-01", square=50),
        update_row(2, 1, "2025-02-01", square=60),
        update_row(2, 1, "2025-02-01", square=60),
        update_row(3, 2, "2025-01-01", withdrawn=True),
        update_row(4, 2, "2025-02-01", square=50),
        update_row(5, 3, "2025-01-01", square=99),
        update_row(6, 3, "2025-01-01", square=50),
        update_row(7, 4, None, square=99),
        update_row(8, None, "2025-01-01", square=99),
        update_row(9, 5, "2025-01-01"),
        update_row(10, 6, "2025-01-01", withdrawn=True),
        update_row(11, 6, "2025-02-01"),
    ]
    history_df = house_history(
        spark, write_tables(tmp_path, houses_raw=houses, house_updates=updates)
    )
    january = datetime(2025, 1, 1)
    february = datetime(2025, 2, 1)
    assert_same_rows(
        history_df.select("house_id", "version", "valid_from", "valid_to", "square"),
        [
            (1, 1, None, february, 50.0),
            (1, 2, february, None, 60.0),
            (2, 1, None, january, 50.0),
            (2, 2, february, None, 50.0),
            (3, 1, None, None, 50.0),
            (4, 1, None, None, 50.0),
            (5, 1, None, None, None),
            (6, 1, february, None, None),
        ],
    )
