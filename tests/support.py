"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from notelake.sources.inputs import INPUT_SCHEMAS
from notelake.sources.stored import StoredTable, TableSpec


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(folder: Path, **tables) -> str:
    """Write every input table to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    normalized_columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-8)
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that two DataFrames or lists of tuples match in any order, counting duplicates."""
    actual, expected = (
        sorted(rows_of(data) if isinstance(data, DataFrame) else data, key=_sort_key)
        for data in (actual, expected)
    )
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(_values_equal, a, e))
    ]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns, types and rows match DuckDB's result on the same input tables."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recorded_tasks(spark):
    """Yield a list that is filled on exit with the metrics of every Spark task run in the block."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    metrics = []
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        tasks = sc.statusStore().taskList(stage_id, 0, 100_000)
        optional_metrics = (tasks.apply(n).taskMetrics() for n in range(tasks.size()))
        metrics.extend(
            option.get() for option in optional_metrics if option.isDefined()
        )


@contextmanager
def failing_write(spec: TableSpec, after: int = 0, once_published: bool = False):
    """Inject a failure after `after` successful writes to `spec` and expect the block to raise it.

    The failure occurs before the write, or right after it is published if `once_published` is set.
    """
    original_write = StoredTable._write
    call_counter = count()

    def write_or_fail(table, *args, **kwargs):
        if table.spec != spec or next(call_counter) < after:
            return original_write(table, *args, **kwargs)
        if once_published:
            original_write(table, *args, **kwargs)
        raise RuntimeError("planted stop")

    with (
        patch.object(StoredTable, "_write", write_or_fail),
        pytest.raises(Exception, match="planted stop"),
    ):
        yield
