"""Check that each job with a reference SQL query matches the result of running that query in DuckDB."""

import pyarrow as pa
import pytest

from hearthroll.catalog import get_all_jobs, load_reference_sql
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if load_reference_sql(job)
}
JOBS_WITH_LOOKUPS = [
    "area_outliers",
    "duplicate_key_report",
    "fill_missing_years",
    "house_history",
    "misplaced_coordinates",
    "nearest_dated_house",
    "region_reload",
    "region_scorecard",
    "residents_by_area_model",
    "same_building_groups",
    "service_portfolio",
]


def _column_types(table):
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _assert_matches_sql(spark, job_name, data_dir):
    job = JOBS_WITH_SQL[job_name]
    actual = job(spark, data_dir).toArrow()
    expected = run_sql(data_dir, load_reference_sql(job))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    _assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_case_tables(spark, odd_dir, name):
    _assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, as_if_large, name
):
    _assert_matches_sql(spark, name, awkward_dir)
