"""Order-insensitive row comparisons, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("txn_history", "txn_messages", "txn_csv_lines", "customer_profiles")
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(actual_df, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    normalized = [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in rows
    ]
    return sorted(normalized, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, value)
    return (0, 0) if value is None else (2, value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
