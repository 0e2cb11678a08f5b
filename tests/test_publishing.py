import json

import pyarrow.parquet as pq
import pytest

from hearthroll.catalog import get_all_jobs
from hearthroll.errors import SourceChangedError, DataQualityError
from hearthroll.operators.checks import check_export, assert_checks_passed
from hearthroll.operators.cleaning import with_decade
from hearthroll.plans.changes.snapshots import (
    IncrementalCellCounts,
    incremental_decade_counts,
)
from hearthroll.plans.changes.upsert import serving_table_upsert
from hearthroll.plans.publishing.extracts import json_export
from hearthroll.plans.quality.gates import table_quality_gate
from hearthroll.schema import REGISTER_COLUMNS
from hearthroll.sinks.regional import RegionalTable
from hearthroll.sources.tables import (
    CURRENT_EXPORT,
    PRIOR_EXPORT,
    UPDATES,
    read_cleaned_table,
    read_houses,
    read_table,
)
from hearthroll.storage.versions import MergeTable
from tests import by_hand
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    latest,
    get_latest_version_folder,
    raw_row,
    read_rows,
    to_tuples,
    write_tables,
)


def _expected_load_summary(data_dir):
    valid_flags = [
        by_hand.is_valid(by_hand.clean_record(row.values()))
        for row in read_rows(data_dir, CURRENT_EXPORT)
    ]
    return valid_flags.count(True), valid_flags.count(False)


def test_json_export_writes_unescaped_json_lines_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    json_export(spark, awkward_dir, str(tmp_path))
    exported_df = json_export(spark, awkward_dir, str(tmp_path))
    text = "".join(
        path.read_text("utf-8")
        for path in get_latest_version_folder(spark, tmp_path / "houses_json").glob(
            "*.json"
        )
    )
    records = [json.loads(line) for line in text.split("\n")[:-1]]
    assert "Север" in text and all(
        tuple(record) == REGISTER_COLUMNS for record in records
    )
    assert_same_rows(
        [tuple(record.values()) for record in records],
        read_cleaned_table(spark, awkward_dir),
    )
    assert exported_df.count() == len(records)


def test_json_export_skips_unchanged_data_and_updates_current_pointer_on_change(
    spark, tmp_path
):
    before_dir = write_tables(tmp_path / "before", houses_raw=[raw_row(1, region="Юг")])
    after_dir = write_tables(tmp_path / "after", houses_raw=[raw_row(1, address="Юг")])
    output_dir = tmp_path / "out"
    json_export(spark, before_dir, str(output_dir))
    mtimes_before = get_file_mtimes(output_dir)
    json_export(spark, before_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before

    json_export(spark, after_dir, str(output_dir))
    current_dir = (
        output_dir
        / "houses_json"
        / (output_dir / "houses_json" / "CURRENT").read_text().strip()
    )
    assert [
        json.loads(path.read_text("utf-8"))["address"]
        for path in current_dir.glob("*.json")
    ] == ["Юг"]


@pytest.mark.parametrize(
    "name",
    [
        "serving_table_upsert",
        "incremental_decade_counts",
        "stream_region_statistics",
        "stream_top_25",
    ],
)
def test_incremental_job_rejects_changed_source_export(spark, tmp_path, name):
    job = get_all_jobs()[name]
    output_dir = tmp_path / "out"
    before_dir = write_tables(
        tmp_path / "before", houses_raw=[raw_row(1, square=100, region="Юг")]
    )
    after_dir = write_tables(
        tmp_path / "after",
        houses_raw=[raw_row(1, square=999, region="Юг"), raw_row(2, region="Юг")],
    )
    assert to_tuples(job(spark, before_dir, str(output_dir))) == to_tuples(
        job(spark, before_dir, str(output_dir))
    )
    mtimes_before = get_file_mtimes(output_dir)
    with pytest.raises(SourceChangedError, match="another export"):
        job(spark, after_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_region_partitions_are_read_and_overwritten_independently(spark, tmp_path):
    schema = "region string, house_id int"
    initial_df = spark.createDataFrame(
        [("Север", 1), ("север", 2), ("Юг", 3), ("a/..", 4), (None, 5)], schema
    )
    table = RegionalTable(spark, str(tmp_path), initial_df.schema)
    table.replace(initial_df)
    for row in initial_df.collect():
        assert to_tuples(table.read_region(row.region)) == [tuple(row)]
        assert len(table.read_region(row.region).inputFiles()) == 1

    unchanged_files = table.read_region("север").inputFiles()
    regions_to_replace = spark.createDataFrame([("Север",), ("Юг",)], "region string")
    table.replace_regions(
        regions_to_replace,
        spark.createDataFrame([("Север", 6), ("север", 7), (None, 8)], schema),
    )
    assert_same_rows(table.read(), [("Север", 6), ("север", 2), ("a/..", 4), (None, 5)])
    assert table.read_region("Юг").isEmpty()
    assert table.read_region("север").inputFiles() == unchanged_files


def test_quality_gate_publishes_valid_export_and_blocks_invalid_export(
    spark, awkward_dir, tmp_path, caplog
):
    valid_dir = write_tables(
        tmp_path / "sound", houses_raw=[raw_row(1, square="60,5"), raw_row(2)]
    )
    output_dir = tmp_path / "output"
    assert all(
        row.gate_passed
        for row in table_quality_gate(spark, valid_dir, str(output_dir)).collect()
    )
    assert_same_rows(
        latest(spark, output_dir / "houses"), read_cleaned_table(spark, valid_dir)
    )

    mtimes_before = get_file_mtimes(output_dir)
    assert not any(
        row.gate_passed
        for row in table_quality_gate(spark, awkward_dir, str(output_dir)).collect()
    )
    assert get_file_mtimes(output_dir) == mtimes_before
    assert "duplicate_ids" in caplog.text


def test_data_quality_error_lists_failed_checks(spark, tmp_path):
    raw_df = read_table(
        spark,
        write_tables(tmp_path, houses_raw=map(raw_row, ["7", "07", "7.0"])),
        CURRENT_EXPORT,
    )
    with pytest.raises(DataQualityError) as exc_info:
        assert_checks_passed(check_export(raw_df, expected_rows=5), "The export")
    assert exc_info.value.failures == {"duplicate_ids": 1, "row_count": 2}


def test_interrupted_upsert_can_be_retried(spark, awkward_dir, tmp_path, monkeypatch):
    original_merge = MergeTable.merge

    def merge_then_interrupt(table, batch):
        original_merge(table, batch)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "merge", merge_then_interrupt)
        serving_table_upsert(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        serving_table_upsert(spark, awkward_dir, str(tmp_path)),
        serving_table_upsert(spark, awkward_dir),
    )

    reasons = {}
    for update in read_rows(awkward_dir, UPDATES):
        if not by_hand.is_valid({"house_id": by_hand.identifier(update["house_id"])}):
            reasons[update["update_id"]] = "invalid_id"
        elif update["changed_at"] is None:
            reasons[update["update_id"]] = "no_time"
    assert (
        dict(
            latest(spark, tmp_path / "unusable_updates")
            .select("update_id", "reason")
            .collect()
        )
        == reasons
    )


def test_incremental_counts_apply_deltas_once_and_in_order(
    spark, awkward_dir, tmp_path
):
    first_result = to_tuples(
        incremental_decade_counts(spark, awkward_dir, str(tmp_path))
    )
    assert_same_rows(
        incremental_decade_counts(spark, awkward_dir, str(tmp_path)), first_result
    )

    prior_df, current_df = (
        with_decade(read_houses(spark, awkward_dir, table=export)).select(
            "house_id", "region", "decade"
        )
        for export in (PRIOR_EXPORT, CURRENT_EXPORT)
    )
    counts = IncrementalCellCounts(spark, str(tmp_path / "decade_counts"))
    with pytest.raises(ValueError, match="out of turn"):
        counts.advance(current_df, prior_df, export_number=3)
    counts.advance(current_df, prior_df, export_number=2)
    nonzero_counts = (
        counts.table.read()
        .filter("current_count > 0")
        .select("region", "decade", "current_count")
    )
    assert_same_rows(nonzero_counts, prior_df.groupBy("region", "decade").count())
