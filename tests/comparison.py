"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _arrow_to_records(table) -> list[dict]:
    return [
        {name: _strip_timezone(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC regardless of the system time zone."""
    return _arrow_to_records(df.toArrow())


def sql_records(data_dir: Path | str, statement: str) -> list[dict]:
    with connect(data_dir) as connection:
        return _arrow_to_records(connection.sql(statement).to_arrow_table())


def index_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Index rows by key, asserting uniqueness. A single-column key is not wrapped in a tuple."""
    records = collect_records(df)
    by_key = {
        tuple(row[name] for name in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in records
    }
    assert len(by_key) == len(records), f"{key_cols} is not unique"
    return by_key


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(expected[0]), f"columns are {list(actual[0])}"

    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return exact_values, [
            round(value, 6) for value in row.values() if isinstance(value, float)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"\n{actual_row}\ninstead of\n{expected_row}"
