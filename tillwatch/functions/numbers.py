"""Numeric column expressions with well-defined results for null, zero, NaN and infinite inputs."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_xor,
    coalesce,
    concat_ws,
    isnull,
    lit,
    shiftright,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    # Spark orders NaN above infinity, so a single comparison excludes all three.
    return when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return or_zero(try_divide(numerator, denominator))


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Return ``current / previous - 1``, or 0 if either is null or ``previous`` is 0.

    A drop to 0 returns -1.
    """
    return or_zero(try_divide(current, previous) - 1)


def row_sum(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise from left to right; null if any value is null."""
    return reduce(operator.add, columns)


def row_non_null_count(columns: Sequence[Column]) -> Column:
    """Count the non-null values across the columns of each row."""
    return row_sum(column.isNotNull().cast("bigint") for column in columns)


def row_mean(columns: Sequence[Column]) -> Column:
    """Return the row-wise mean, ignoring nulls; null if all values are null."""
    return try_divide(row_sum(map(or_zero, columns)), row_non_null_count(columns))


def row_stddev(columns: Sequence[Column]) -> Column:
    """Return the row-wise sample standard deviation; null for fewer than two non-null values."""
    non_null = array_compact(array(*columns)).cast("array<double>")
    count = size(non_null)

    def compute_stddev(total: Column) -> Column:
        sum_sq = aggregate(
            non_null, lit(0.0), lambda acc, x: acc + (x - total / count) ** 2
        )
        return sqrt(sum_sq / (count - 1))

    return when(
        count > 1, aggregate(non_null, lit(0.0), lambda acc, x: acc + x, compute_stddev)
    )


def group_checksum(*columns: Column | str) -> Column:
    """Aggregate a group's rows into an order-independent checksum for change detection."""
    # xxhash64 skips nulls, so null flags are hashed too. The top 24 bits of each hash are also
    # summed, because duplicate rows cancel out under XOR.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws(
        ":", F.count("*"), bit_xor(row_hash), F.sum(shiftright(row_hash, 40))
    )
