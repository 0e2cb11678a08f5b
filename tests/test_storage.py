import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hearthroll.operators.deduplication import latest_rows
from hearthroll.storage.versions import MergeTable, VersionedTable
from hearthroll.storage.workspace import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    stage,
    stage_and_measure,
    temporary_stages,
)
from tests.support import get_file_mtimes, to_tuples


def _ids(table):
    return sorted(row.id for row in table.read().collect())


def _list_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_append_adds_rows_and_replace_supersedes_prior_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a folder"), "id bigint")
    assert _ids(table) == []
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    assert _ids(table) == [0, 1, 2]
    mtimes_before = get_file_mtimes(tmp_path)
    table.replace(spark.range(7, 8))
    assert _ids(table) == [7]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert [version.number for version in table.superseded()] == [0, 1]


def test_append_with_version_number_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for _ in range(2):
        table.append(spark.range(2), number=1)
    assert _ids(table) == [0, 1]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    failing_df = spark.range(1000, numPartitions=4).filter(
        F.assert_true(F.col("id") < 999, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df)
    assert _ids(table) == [0]


def test_patch_compaction_preserves_table_contents(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id bigint, age int")
    table = MergeTable(
        versioned_table, partial(latest_rows, keys=["id"], order=["age"]), max_patches=2
    )
    expected = {}
    for age in (3, 1, 4, 1, 5, 2):
        table.merge(spark.range(age, age + 2).withColumn("age", F.lit(age)))
        expected |= {key: max(age, expected.get(key, 0)) for key in (age, age + 1)}
        assert sorted(to_tuples(table.read())) == sorted(expected.items())
        assert len(versioned_table.current()) <= 3
    table.compact()
    assert len(versioned_table.current()) == 1
    assert sorted(to_tuples(table.read())) == sorted(expected.items())


def test_compaction_between_batches_does_not_consume_next_version_number(
    spark, tmp_path
):
    table = MergeTable(
        VersionedTable(spark, str(tmp_path), "id bigint"), lambda df: df.distinct()
    )
    for batch_id in (1, 2):
        table.merge(spark.range(batch_id, batch_id + 1), batch_id)
    table.compact()
    table.merge(spark.range(3, 4), number=3)
    assert _ids(table) == [1, 2, 3]
    assert [
        (version.number, version.is_full) for version in table.table.superseded()
    ] == [(1, False), (2, False)]


def test_unrelated_file_in_commit_marker_folder_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    (tmp_path / "_published" / "notes.txt").touch()
    assert _ids(table) == [0]


def test_staging_writes_to_configured_shared_folder(spark):
    assert all(
        path.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING))
        for path in _list_input_files(stage(spark.range(3)))
    )


def test_stage_and_measure_reports_uncompressed_size(spark):
    _, size_bytes = stage_and_measure(
        spark.range(1_000).withColumn("name", F.lit("x" * 1_000))
    )
    assert size_bytes > 1_000 * 1_000


def test_temporary_stages_deletes_only_files_staged_in_context(spark):
    staged_before = _list_input_files(stage(spark.range(3)))
    with temporary_stages():
        staged_inside = _list_input_files(stage(spark.range(3)))
    staged_after = _list_input_files(stage(spark.range(3)))
    assert staged_inside and not any(path.exists() for path in staged_inside)
    assert all(path.exists() for path in staged_before + staged_after)


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)


def test_compaction_skips_large_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for df in (
        spark.range(5_000),
        spark.range(5_000, 5_001),
        spark.range(5_001, 5_002),
    ):
        table.append(df.coalesce(1))
        table.compact(file_bytes=10_000)
    assert [(version.first, version.number) for version in table.current()] == [
        (0, 0),
        (1, 2),
    ]
    assert _ids(table) == list(range(5_002))


def test_staging_cleans_up_shuffle_files_and_preserves_spark_conf(spark):
    def list_shuffle_files():
        local_dirs = spark._jsc.sc().env().blockManager().getLocalDiskDirs()
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    conf_before = spark.conf.getAll
    files_before = list_shuffle_files()
    stage(spark.range(30).groupBy(F.col("id") % 2).count())
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert spark.conf.getAll == conf_before
