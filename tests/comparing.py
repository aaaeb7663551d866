"""Compare Spark results against DuckDB results or explicit expected rows."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable
from fractions import Fraction
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from duewatch import schemas

NUMERIC_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def get_sample_tables_dir(scale: str) -> str:
    """Return the directory of the sample tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_exact_id(text: str, bits: int = 64) -> int | None:
    """Parse a signed integer using exact arithmetic. Return None if invalid or out of range."""
    if not NUMERIC_PATTERN.fullmatch(text):
        return None
    value, limit = Fraction(text), 2 ** (bits - 1)
    return int(value) if value.denominator == 1 and -limit <= value < limit else None


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            file_glob = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_glob}')"
            )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality, tolerating floating-point error caused by summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            mismatches = [
                pair
                for pair in zip(actual_row, expected_row, strict=True)
                if not _values_match(*pair)
            ]
            assert (
                not mismatches
            ), f"{mismatches} in {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of the DuckDB query."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
        expected_schema = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert (
            actual_schema == expected_schema
        ), f"columns {actual_schema}, expected {expected_schema}"
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
