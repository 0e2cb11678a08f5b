"""Tests for the physical plan properties that determine how the jobs scale on a large cluster."""

import re
from pathlib import Path

import pytest

from hearthroll.catalog import get_all_jobs
from hearthroll.operators.cleaning import clean
from hearthroll.operators.updates import latest_per_house, usable
from hearthroll.plans.quality.profiles import parse_outcome_profile
from hearthroll.sources.lines import parse_lines, read_lines
from hearthroll.sources.tables import (
    FILES,
    UPDATES,
    read_cleaned_table,
    read_houses,
    read_table,
)
from hearthroll.storage.workspace import get_shared_folder
from tests.support import configured, get_physical_plan, plans_run


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(get_all_jobs()[name](spark, sample_dir))


def _find_shuffles(plan):
    return re.findall(r"Exchange (?:hash|range|Single|RoundRobin)", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_10_regions", "region:string"),
        ("year_statistics", "maintenance_year:string"),
        ("duplicate_key_check", "house_id:string"),
        ("area_range_by_region", "square:string,region:string"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert re.findall(r"ReadSchema: struct<(.*?)>", plan_of(name)) == [columns]


def test_cleaning_uses_no_shuffle_or_python_udf(plan_of):
    plan = plan_of("clean_typed_table")
    assert not _find_shuffles(plan) and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["top_10_regions", "top_10_cities", "top_25_houses_over_60"]
)
def test_top_n_jobs_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_area_filter_is_pushed_down(plan_of):
    assert "GreaterThan(square,60.0)" in plan_of("top_25_houses_over_60")


@pytest.mark.parametrize(
    "name",
    [
        "top_houses_per_region",
        "top_localities_per_region",
        "regional_audit_sample",
        "rejected_value_ranking",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "area_extremes_by_region",
        "deduplicate_houses",
        "column_profile",
        "parse_outcome_profile",
        "stock_rollup",
    ],
)
def test_export_is_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_deduplication_uses_partial_aggregation_and_one_shuffle(plan_of):
    plan = plan_of("deduplicate_houses")
    assert "partial_min" in plan and len(_find_shuffles(plan)) == 1


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, data_dir: clean(
            parse_lines(read_lines(read_table(spark, data_dir, FILES)))
        ),
        lambda spark, data_dir: latest_per_house(
            usable(read_cleaned_table(spark, data_dir, UPDATES))
        ),
        read_houses,
        parse_outcome_profile,
    ],
    ids=["files", "updates", "houses", "outcomes"],
)
def test_codegen_methods_fit_within_jit_size_limit(spark, sample_dir, capsys, build):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        build(spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8_000
    )


def test_only_blocks_of_large_archives_are_shuffled(spark, plan_of):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of("zip_member_scan")
    unshuffled_plan, shuffled_plan = re.split(
        r"Exchange hashpartitioning\(.*first_line_no", plan
    )
    assert re.search(
        r"length\(content#\d+\) <=", unshuffled_plan
    ) and not _find_shuffles(unshuffled_plan)
    assert (
        re.search(r"length\(content#\d+\) >", shuffled_plan)
        and plan.count("BroadcastHashJoin") == 2
    )


@pytest.mark.parametrize(
    "name", ["blank_to_null", "normalize_number_text", "parse_double", "parse_id"]
)
def test_cleaning_rule_jobs_do_not_shuffle(plan_of, name):
    assert not _find_shuffles(plan_of(name))


@pytest.mark.parametrize("name", ["analytics_report", "region_scorecard"])
def test_job_parses_export_once_across_all_queries(spark, awkward_dir, name):
    with plans_run(spark) as plans:
        get_all_jobs()[name](spark, awkward_dir).collect()
    assert "".join(plans).count("houses_raw.parquet") == 1


def test_archive_stream_detects_duplicates_without_shuffling_content(
    spark, awkward_dir
):
    with plans_run(spark) as plans:
        get_all_jobs()["stream_archive_ingest"](spark, awkward_dir)
    assert "MapInArrow" in "".join(plans) and not re.search(
        r"\) Exchange\nInput.*content#", "".join(plans)
    )


def test_completed_job_cleans_up_intermediate_data(spark, awkward_dir):
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.glob("*"))
    result = get_all_jobs()["same_building_groups"](spark, awkward_dir)
    assert len(set(shared_dir.glob("*")) - paths_before) == 1 and result.count() > 0
