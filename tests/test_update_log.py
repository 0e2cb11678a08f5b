import math
from pathlib import Path

import pytest

from hearthroll.plans.changes.update_log import (
    append_new_updates,
    update_log,
    update_log_compaction,
)
from hearthroll.sources.tables import UPDATES, read_cleaned_table, read_table
from hearthroll.storage import versions
from tests.support import assert_same_rows, get_file_mtimes, update_row, write_tables


def _get_file_sizes(uris):
    return [Path(uri.removeprefix("file:")).stat().st_size for uri in set(uris)]


def test_updates_are_deduplicated_and_compacted_into_one_file(spark, data_dir):
    log_df = update_log_compaction(spark, data_dir)
    assert_same_rows(
        log_df.drop("data_file"),
        read_cleaned_table(spark, data_dir, UPDATES).distinct(),
    )
    assert len(_get_file_sizes(row.data_file for row in log_df.collect())) <= 1


def test_compaction_merges_daily_files_and_is_idempotent(spark, sample_dir, tmp_path):
    log = update_log(spark, str(tmp_path))
    target_bytes = 200_000
    append_new_updates(log, read_table(spark, sample_dir, UPDATES))
    daily_sizes = _get_file_sizes(log.read().inputFiles())
    compacted_sizes = _get_file_sizes(
        update_log_compaction(
            spark, sample_dir, str(tmp_path), target_bytes
        ).inputFiles()
    )
    assert len(daily_sizes) > 100
    assert (
        1 < len(compacted_sizes) <= math.ceil(sum(daily_sizes) / (target_bytes / 2))
        and max(compacted_sizes) <= 2 * target_bytes
    )

    mtimes_before = get_file_mtimes(tmp_path)
    update_log_compaction(spark, sample_dir, str(tmp_path), target_bytes)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_compaction_is_not_visible_and_log_stays_writable(
    spark, tmp_path, monkeypatch
):
    updates = [update_row(i, 1, None, f"2025-03-0{i} 23:59") for i in (1, 2, 3)]
    first_dir, second_dir = (
        write_tables(tmp_path / str(i), house_updates=updates[i : i + 2] * 2)
        for i in (0, 1)
    )
    output_dir = str(tmp_path / "out")
    create_file = versions.create_file

    def interrupt_compaction(session, path, text):
        if "since" in path.rpartition("/")[2]:
            raise InterruptedError
        create_file(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versions, "create_file", interrupt_compaction)
        update_log_compaction(spark, first_dir, output_dir)
    log = update_log(spark, output_dir)
    assert_same_rows(log.read().select("update_id"), [(1,), (2,)])
    log.compact()
    append_new_updates(log, read_table(spark, second_dir, UPDATES))
    assert_same_rows(log.read().select("update_id"), [(1,), (2,), (3,)])
