"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "**" / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                table.stem
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def fetch_sql_records(sql: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(sql, data_dir)
    return [dict(zip((name for name, _ in columns), row)) for row in rows]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches a DuckDB query's schema, including column order, and rows."""
    columns, rows = run_sql(sql, data_dir)
    assert result.dtypes == columns
    try:
        assert_same_rows(result.collect(), rows)
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    """Sort by the exact values first, so that floating-point error cannot change the order."""
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
