"""Helpers for building small tables and comparing results."""

import io
import math
import zipfile
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hearthroll.schema import REGISTER_COLUMNS
from hearthroll.sources.tables import SCHEMAS
from hearthroll.storage.versions import VersionedFolder

HEADER = ",".join(REGISTER_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parse_utc(text):
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw_row(house_id=None, **values):
    """Build a raw register row, converting non-null values with ``str``."""
    values = {"house_id": house_id, **values}
    assert set(values) <= set(REGISTER_COLUMNS)
    return {
        name: None if values.get(name) is None else str(values[name])
        for name in REGISTER_COLUMNS
    }


def update_row(
    update_id,
    house_id,
    changed_at,
    published_at="2025-06-01",
    withdrawn=False,
    **values,
):
    timestamps = {
        "changed_at": parse_utc(changed_at),
        "published_at": parse_utc(published_at),
    }
    return {
        "update_id": update_id,
        **timestamps,
        "withdrawn": withdrawn,
        **raw_row(house_id, **values),
    }


def make_arrow_table(table_name, rows):
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def write_tables(data_dir, **rows_by_table):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written with no rows."""
    Path(data_dir).mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def encode_utf16(text, order="le"):
    return ("\N{BYTE ORDER MARK}" + text).encode(f"utf-16-{order}", "surrogatepass")


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def to_tuples(table):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps as naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row):
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance because summation order can vary."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with the physical plan of each query executed in the block."""

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    plans = []
    executions = iter_executions_newest_first()
    previous_execution_id = (
        executions.next().executionId() if executions.hasNext() else -1
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans
    executions = iter_executions_newest_first()
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > previous_execution_id
    ):
        plans.append(execution.physicalPlanDescription())


def _run_with_stage_metrics(spark, action):
    sc = spark.sparkContext
    jvm_sc, tag = sc._jsc.sc(), uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    # Long sessions evict skipped stages from the status store. They shuffle no data, so are safe to omit.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return result, [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def measure_shuffle(spark, action):
    """Run ``action`` and return its result, shuffle records written and shuffle bytes written."""
    result, stages = _run_with_stage_metrics(spark, action)
    return (
        result,
        sum(s.shuffleWriteRecords() for s in stages),
        sum(s.shuffleWriteBytes() for s in stages),
    )


def measure_scan(spark, action):
    """Run ``action`` and return its result and the number of rows read from files."""
    result, stages = _run_with_stage_metrics(spark, action)
    return result, sum(s.inputRecords() for s in stages)


def get_latest_version_folder(spark, output_dir):
    """Return the local path of an output's latest version."""
    return Path(
        VersionedFolder(spark, str(output_dir)).latest_path().removeprefix("file:")
    )


def latest(spark, output_dir):
    return spark.read.parquet(str(get_latest_version_folder(spark, output_dir)))


def get_file_mtimes(directory):
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
