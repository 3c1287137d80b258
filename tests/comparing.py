"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import inspect
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from millwright.sources.schemas import INPUT_TABLES

CASES = ("typical", "awkward", "empty")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order. Doubles may differ by ``tolerance``, and NaN equals NaN."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_sql_path(job: Callable) -> Path:
    """Return the path of a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def load_tables_into_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with every input table loaded.

    The tables are materialized because DuckDB relies on Parquet statistics, which exclude NaN.
    """
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create(table)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns and rows that ``sql`` returns for the same input tables."""
    with load_tables_into_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, row-at-a-time Python UDF or unpartitioned window."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )


def check_job(spark: SparkSession, job: Callable, data_dir: str) -> None:
    """Run a job, check its plan, and compare its result with its reference SQL, if any."""
    result_df = job(spark, data_dir)
    assert_scalable_plan(result_df)
    if get_sql_path(job).exists():
        assert_matches_sql(
            result_df, get_sql_path(job).read_text(encoding="utf-8"), data_dir
        )
    else:
        collect_sorted_rows(result_df)


def submit_job_checks(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dirs: Mapping[str, str],
    jobs: Mapping[str, Callable],
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run ``check_job`` concurrently for a module's selected cases, since jobs on small tables mostly wait."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            check_job, spark, jobs[case["job"]], data_dirs[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
