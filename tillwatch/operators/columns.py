"""Helpers for selecting, dropping and cleaning columns of wide DataFrames in bulk."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from tillwatch.functions.numbers import finite_or_null
from tillwatch.sources.schemas import require_columns


def select_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, or raise an error listing all that are missing."""
    require_columns(rows.columns, columns, "the table")
    return rows.select(*columns)


def drop_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``. Unlike ``DataFrame.drop``, this raises an error if any are missing."""
    require_columns(rows.columns, columns, "the table")
    return rows.drop(*columns)


def find_matching_columns(rows: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regex ``pattern``, in schema order."""
    return [name for name in rows.columns if re.search(pattern, name)]


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream predicate on it.
    The output of an explode cannot be inlined, so it acts as an optimization barrier.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def nonfinite_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("double", "float")]
    return rows.withColumns({name: finite_or_null(col(name)) for name in float_cols})


def fill_missing(rows: DataFrame, pattern: str = "") -> DataFrame:
    """Fill nulls with 0 in the numeric columns whose names match ``pattern`` (all by default)."""
    return rows.fillna(0, subset=find_matching_columns(rows, pattern))
