"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_TABLES = (
    "game_sales_raw",
    "game_csv_lines",
    "game_sales_revisions",
    "platform_colors",
)
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates, comparing floats with a small tolerance."""
    actual = collect_tuples(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in _TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str | Path, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), dtype))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(df, expected.fetchall(), ordered)
