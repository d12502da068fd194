"""Assertion helpers for comparing DataFrames with expected rows and with the jobs' SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.plans.definitions import load_sql_definition

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def run_query(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB on the tables in `data_dir` and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.sql(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types)
        ], result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance, other values exactly."""
    actual_rows = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected_rows = [tuple(row) for row in expected]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    if not ordered:
        actual_rows = sorted(actual_rows, key=_non_float_key)
        expected_rows = sorted(expected_rows, key=_non_float_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} instead of {right}"


def assert_matches_definition(
    result: DataFrame, data_dir: str, name: str, ordered: bool = False
) -> None:
    """Assert that `result` has the same schema and rows as the output of the SQL definition `name`."""
    expected_dtypes, expected_rows = run_query(data_dir, load_sql_definition(name))
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(result, expected_rows, ordered)


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
