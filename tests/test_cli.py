import hashlib
import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from hearthroll import cli
from hearthroll.catalog import get_all_jobs
from hearthroll.sources.tables import UPDATES
from tests.deliveries import MEMBER, record, make_csv_text
from tests.support import (
    make_arrow_table,
    latest,
    get_latest_version_folder,
    update_row,
    encode_utf16,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, options: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_list_prints_every_job_with_description(run, capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("job", ["top_10_cities", "top_25_houses_over_60"])
def test_run_writes_full_job_result(run, spark, awkward_dir, tmp_path, job):
    assert run("run", job, awkward_dir, "--output", tmp_path) == 0
    assert (
        sorted(latest(spark, tmp_path / "result").collect())
        == get_all_jobs()[job](spark, awkward_dir).collect()
    )


def test_describe_prints_job_options(run, capsys):
    assert run("describe", "month_end_stock") == 0
    assert capsys.readouterr().out.splitlines()[1:] == [
        "  --set first_month=2025-01-01",
        "  --set months=6",
    ]


def test_options_are_parsed_as_type_of_default_value(run, spark, awkward_dir, tmp_path):
    options = ["--set", "first_month=2025-02-01", "--set", "months=1"]
    assert (
        run("run", "month_end_stock", awkward_dir, "--output", tmp_path, *options) == 0
    )
    assert {row.month_end for row in latest(spark, tmp_path / "result").collect()} == {
        date(2025, 2, 28)
    }


def test_rejects_unknown_option(run, awkward_dir):
    with pytest.raises(SystemExit, match="no option month;"):
        run("run", "month_end_stock", awkward_dir, "--set", "month=1")


def test_scheduled_stream_processes_new_files_incrementally(
    run, spark, empty_dir, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    inbox_dir.mkdir()
    for run_number in (1, 2):
        pq.write_table(
            make_arrow_table(
                UPDATES, [update_row(run_number, run_number, "2025-02-01")]
            ),
            inbox_dir / f"{run_number}.parquet",
        )
        assert (
            run(
                "run",
                "stream_latest_state",
                empty_dir,
                "--output",
                output_dir,
                "--set",
                f"inbox={inbox_dir}",
            )
            == 0
        )
        assert latest(spark, output_dir / "result").count() == run_number
        assert latest(spark, output_dir / "latest_states").count() == 1


def test_to_utf8_transcodes_files(run, spark, tmp_path):
    (tmp_path / MEMBER).write_bytes(encode_utf16(make_csv_text(record(1), end="\r\n")))
    assert run("to-utf8", tmp_path / MEMBER, "--output", tmp_path / "out") == 0
    (output_file,) = get_latest_version_folder(spark, tmp_path / "out").glob("*.csv")
    assert output_file.read_text("utf-8") == make_csv_text(record(1))
