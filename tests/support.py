"""Test helpers for running jobs and comparing their results."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from binwright.jobs import sql
from binwright.operators import features
from tests import samples


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``compute`` for the ``name`` parameter of each selected test that uses the requesting fixture.

    Calls run concurrently because small jobs spend most of their time waiting.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {name: pool.submit(compute, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def make_runs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(samples.table(rows))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = (tuple(row.values()) for row in collect_dicts(result))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def group_values_by_key(rows: list[dict], key: str, value: str) -> dict[object, list]:
    groups: dict[object, list] = {}
    for row in rows:
        groups.setdefault(row[key], []).append(row[value])
    return groups


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            # Without can_have_nan, DuckDB infers from a file's min/max statistics that it contains no NaN.
            connection.sql(
                f"FROM read_parquet('{file_pattern}', can_have_nan = true)"
            ).create_view(path.stem)
        return pa.table(connection.sql(sql.build_query(query_name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point error."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        left.column_names == right.column_names
    ), f"{left.column_names}\n{right.column_names}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    sorted_tables = (
        sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)
        for table in (left, right)
    )
    for actual_row, expected_row in zip(*sorted_tables, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{left.column_names}\n{actual_row}\n{expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_values, [round(value, 8) for value in row if isinstance(value, float)]


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        tolerance = 1e-6 if abs(wanted) > 1e5 else 1e-9
        return math.isclose(found, wanted, rel_tol=tolerance, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted
