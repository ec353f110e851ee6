"""Helpers for comparing Spark results with DuckDB queries and literal rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result matches the query's schema, including column order, and its rows in any order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = (str(sql_type).lower() for sql_type in expected.types)
        columns = [
            (name, SPARK_TYPE_NAMES.get(sql_type, sql_type))
            for name, sql_type in zip(expected.columns, types)
        ]
        assert (
            result_df.dtypes == columns
        ), f"found columns {result_df.dtypes}, expected {columns}"
        assert_rows_equal(result_df, expected.fetchall())


def assert_rows_equal(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (result_df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_sequential(result_df: DataFrame, column: str, first: int = 1) -> None:
    """Assert that the column contains consecutive integers from ``first``, with no gaps or duplicates."""
    ids = sorted(row[0] for row in result_df.select(column).collect())
    assert ids == list(range(first, first + len(ids))), f"{column} has gaps or repeats"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> list[tuple]:
    """Sort by non-float values first, so rounding errors cannot misalign the actual and expected rows."""
    return [
        (value is None, 0 if isinstance(value, float) else value) for value in row
    ] + [(False, value) for value in row if isinstance(value, float)]
