"""Test helpers for comparing Spark results with expected rows and DuckDB queries."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `tables_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        result = connection.execute(sql)
        return [description[0] for description in result.description], result.fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    """Return a sort key of non-float values, then rounded floats, so floating-point error does not affect row order."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(expected) and found == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` contains exactly the expected rows, in any order, with a float tolerance of 1e-9."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, tables_dir)
    assert (
        df.columns == expected_columns
    ), f"found columns {df.columns}, expected {expected_columns}"
    assert_rows(df, expected_rows)


def table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from column values, inferring the schema."""
    return spark.createDataFrame(pa.table(columns))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of input records read by all Spark jobs that `action` triggers."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # In a long session, Spark evicts skipped stages from the status store first. They read no rows, so ignore them.
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))
