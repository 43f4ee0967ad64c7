"""Assertions that compare Spark results with expected rows or a DuckDB query."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def open_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, int | float)]
    return non_numeric, [
        round(value, 6) for value in row if isinstance(value, int | float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    *,
    ordered: bool = False,
) -> None:
    """Assert that two results have the same rows, tolerating floating-point error from summation order."""
    actual_rows, expected_rows = (
        [tuple(row) for row in (r.collect() if isinstance(r, DataFrame) else r)]
        for r in (actual, expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match a DuckDB query, including row order if it has a top-level ORDER BY."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        order_by_parts = re.split(r"\bORDER BY\b", sql)[1:]
        is_ordered = bool(order_by_parts) and _has_no_unmatched_close_paren(
            order_by_parts[-1]
        )
        assert_rows(actual_df, expected.fetchall(), ordered=is_ordered)


def _has_no_unmatched_close_paren(sql: str) -> bool:
    depth = 0
    for character in sql:
        depth += (character == "(") - (character == ")")
        if depth < 0:
            return False
    return True
