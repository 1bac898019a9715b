"""Helpers for inspecting results and query plans, and for order-insensitive row comparisons."""

import io
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, changes: dict) -> Iterator[None]:
    """Temporarily override the session configuration within a block."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def counting_scans(spark: SparkSession, name: str) -> Iterator[list]:
    """Yield a list that is populated on exit with the block's file scans of `name`."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = store.executionsList(max(store.executionsCount() - 60, 0), 60)
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    baseline_id = max(get_recent_executions(), default=-1)
    scans = []
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield scans
    for exec_id in (
        exec_id for exec_id in get_recent_executions() if exec_id > baseline_id
    ):
        nodes = store.planGraph(exec_id).allNodes()
        descriptions = (nodes.apply(index).desc() for index in range(nodes.size()))
        scans += [
            text
            for text in descriptions
            if text.startswith("FileScan") and name in text
        ]


@contextmanager
def recording_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)


def count_shuffled_rows(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Accepts DataFrames, Arrow tables or lists of tuples."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            pairs = zip(actual_row, expected_row, strict=True)
            assert all(
                _is_close(*pair, tolerance) for pair in pairs
            ), f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data folder."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that `result` has the same column names, types and rows as the query output."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected, tolerance=1e-8)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (column.name, str(column.type).removeprefix("large_"))
        for column in table.schema
    ]


def _sort_rows(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors cannot misalign them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    row_tuples = (
        collect_rows(rows)
        if isinstance(rows, (DataFrame, pa.Table))
        else map(tuple, rows)
    )
    return sorted(row_tuples, key=sort_key)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
