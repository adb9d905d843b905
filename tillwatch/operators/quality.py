"""Data quality checks that validate delivered profiles against the model's assumptions."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lpad,
    split,
    try_divide,
    when,
)

from tillwatch.functions.csv_fields import is_full_match
from tillwatch.functions.dates import parse_date
from tillwatch.functions.numbers import finite_or_null, or_zero, row_sum
from tillwatch.functions.risk import churn_label
from tillwatch.operators.columns import with_column_once
from tillwatch.operators.features import CATEGORY, UNITS, month_total_columns
from tillwatch.operators.skew import lookup_join
from tillwatch.session import checkpoint
from tillwatch.sources.schemas import KEY_LENGTH, REAL, WHOLE, get_profile_columns


def build_profile_rules(has_label: bool) -> dict[str, Column]:
    """Map each validation rule's name to the condition under which a profile row violates it."""
    key = col("reg_no")
    first_date, last_date = (
        parse_date(col(name)) for name in ("min_xmit_date", "mx_xmit_date")
    )
    float_values = array(*get_profile_columns(REAL))
    rules = {
        "bad_key": key.isNull() | ~is_full_match(key, f"[0-9]{{{KEY_LENGTH}}}"),
        "repeated_key": col("rows_with_key") > 1,
        "unknown_merchant": ~col("registered"),
        "bad_date": first_date.isNull() | last_date.isNull(),
        "reversed_dates": first_date > last_date,
        "total_mismatch": reduce(operator.or_, map(_has_total_mismatch, UNITS)),
        "nonfinite": exists(
            float_values, lambda x: x.isNotNull() & finite_or_null(x).isNull()
        ),
    }
    if has_label:
        rules["bad_label"] = churn_label(col("churn_yn")).isNull()
    return rules


def find_invalid_profiles(
    profiles: DataFrame, registry: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return the profile rows that fail validation, with all violated rule names in ``rules``."""
    all_keys = profiles.select("reg_no", lit(True).alias("is_profile")).unionByName(
        registry.select("reg_no", lit(False).alias("is_profile"))
    )
    is_profile = col("is_profile")
    rows_with_key = col("rows_with_key")
    invalid_keys = (
        all_keys.where(col("reg_no").isNotNull())
        .groupBy("reg_no")
        .agg(
            count_if(is_profile).alias("rows_with_key"),
            F.max(~is_profile).alias("registered"),
        )
        .where((rows_with_key > 1) | ~col("registered"))
    )
    violations = concat_ws(
        " ", *(when(condition, name) for name, condition in rules.items())
    )
    return (
        lookup_join(profiles, invalid_keys, ["reg_no"])
        .transform(with_column_once, "rules", violations)
        .where(col("rules") != "")
        .select(split("rules", " ").alias("rules"), *profiles.columns)
    )


def audit_category_join(
    profile_keys: DataFrame, category_entries: DataFrame
) -> DataFrame:
    """Count the profiles that the category join drops, keeps or duplicates, per ``dataset``.

    Both sides are aggregated by key before the join, so the audit itself does not fan out.
    """
    key = col("reg_no")
    profile_counts = profile_keys.groupBy("dataset", "reg_no").agg(
        count("*").alias("n")
    )
    match_counts = category_entries.groupBy("reg_no").agg(
        count(CATEGORY).alias("matches"),
        (F.min(CATEGORY) == F.max(CATEGORY)).alias("agree"),
    )
    padded_key = when(length(key) < KEY_LENGTH, lpad(key, KEY_LENGTH, "0")).otherwise(
        key
    )
    outcome = (
        when(key.isNull(), "no_key")
        .when(col("matches").isNull(), "unknown_merchant")
        .when(col("matches") == 0, "no_category")
        .when(col("matches") == 1, "single")
        .when(col("agree"), "repeated")
        .otherwise("conflicting")
    )
    is_recoverable = col("matches").isNull() & col("full_key").isNotNull()
    return (
        profile_counts.join(match_counts, "reg_no", "left")
        .join(
            match_counts.select(key.alias("full_key")),
            padded_key == col("full_key"),
            "left",
        )
        .groupBy("dataset", outcome.alias("outcome"))
        .agg(
            F.sum("n").alias("profile_rows"),
            F.sum(col("n") * or_zero("matches")).alias("joined_rows"),
            F.sum(when(is_recoverable, col("n")).otherwise(0)).alias("recoverable"),
        )
    )


def reconcile_measures(
    delivered: DataFrame, derived: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile delivered rows with their merchant's single derived row, per numeric measure.

    The gap is the absolute difference divided by the larger magnitude. ``compared`` counts the rows
    where both values are finite, ``agreeing`` those within the tolerance, and ``one_sided`` those
    where only one is finite. Two counts repeat on every output row: ``only_delivered`` (delivered
    rows with no derived match) and ``only_derived`` (merchants with sales but no delivered row).
    """
    measures = get_profile_columns(WHOLE, REAL)
    values = array(*measures).cast("array<double>")
    derived = checkpoint(derived.select("reg_no", values.alias("ours")))
    derived_only = derived.join(delivered.select("reg_no").distinct(), "reg_no", "anti")
    # Use a left join plus an anti join, because skewed keys cannot be split in a full outer join.
    joined = delivered.select("reg_no", values.alias("theirs")).join(
        derived, "reg_no", "left"
    )
    value_arrays = [coalesce(name, array()).alias(name) for name in ("theirs", "ours")]
    value_pairs = joined.unionByName(derived_only, allowMissingColumns=True).select(
        isnull("ours").alias("only_delivered"),
        isnull("theirs").alias("only_derived"),
        inline(arrays_zip(lit(measures).alias("measure"), *value_arrays)),
    )

    actual = finite_or_null(col("theirs"))
    expected = col("ours")
    max_abs = greatest(F.abs(actual), F.abs(expected))
    rel_diff = when(actual == expected, 0.0).otherwise(
        try_divide(F.abs(actual - expected), max_abs)
    )
    return value_pairs.groupBy("measure").agg(
        count(rel_diff).alias("compared"),
        count_if(rel_diff <= tolerance).alias("agreeing"),
        count_if(actual.isNull() != expected.isNull()).alias("one_sided"),
        avg(rel_diff).alias("mean_gap"),
        *(count_if(name).alias(name) for name in ("only_delivered", "only_derived")),
    )


def _has_total_mismatch(unit: str) -> Column:
    # Sum as decimals so that extreme amounts fail the rule instead of overflowing.
    monthly_sum = row_sum(
        or_zero(name).cast("decimal(20)") for name in month_total_columns(unit)
    )
    return ~col(f"sum_{unit}").eqNullSafe(monthly_sum)
