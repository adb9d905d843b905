"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> list:
    """Assert that the schema and rows match the query result, and return the collected rows."""
    expected = connect_duckdb(folder).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    rows = actual_df.collect()
    assert_same_rows(rows, expected.fetchall())
    return rows


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            tuple(actual_row), tuple(expected_row)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def _row_sort_key(row) -> tuple:
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return _value_sort_key(exact_values), _value_sort_key(list(row))


def _value_sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list):
        return (1, [_value_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (1, value)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, (tuple, list)) and isinstance(theirs, (tuple, list)):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, (float, int)):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
    return ours == theirs
