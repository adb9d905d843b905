"""Build the 56 churn model features from six-month merchant profiles.

Training, batch scoring and stream scoring all use :func:`build_churn_features`, which keeps feature
definitions consistent. Month 0 of a profile is its latest month and month 5 its oldest.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, lit

from tillwatch.functions.dates import days_between_inclusive, parse_date
from tillwatch.functions.numbers import growth_rate, safe_divide
from tillwatch.functions.risk import churn_label
from tillwatch.operators.columns import fill_missing, select_columns, nonfinite_to_null
from tillwatch.sources.schemas import PROFILE_SCHEMA, REAL, WHOLE, get_profile_columns

PROFILE_MONTHS = 6
UNITS = ("cnt", "amt")
CATEGORY = "cd_lv2_nm"

# Numeric profile measures that are not used directly as features.
_UNUSED_MEASURES = ("amt_day_cnt", "min_mm_amt", "min_mm_cnt", "mx_mm_amt", "mx_mm_cnt")


def month_total_column(lag: int, unit: str) -> str:
    """Return the profile column name for one month's approval count (``cnt``) or amount (``amt``)."""
    return f"m_{lag:02d}_app_{unit}"


def month_total_columns(unit: str) -> list[str]:
    """Return the six monthly column names for ``unit``, latest first."""
    return [month_total_column(lag, unit) for lag in range(PROFILE_MONTHS)]


# Map each ratio feature to the two profile columns it is computed from.
_SHARE_OPERANDS = {
    f"m{lag + 1}_{unit}_rto": (month_total_column(lag, unit), f"sum_{unit}")
    for lag in range(PROFILE_MONTHS)
    for unit in UNITS
}
_GROWTH_OPERANDS = {
    f"m{lag:02d}_{unit}_updn_rto": (
        month_total_column(lag, unit),
        month_total_column(lag + 1, unit),
    )
    for lag in range(PROFILE_MONTHS - 1)
    for unit in UNITS
}

MEASURES = tuple(
    name for name in get_profile_columns(WHOLE, REAL) if name not in _UNUSED_MEASURES
)
SHARE_FEATURES = tuple(_SHARE_OPERANDS)
GROWTH_FEATURES = tuple(_GROWTH_OPERANDS)
MEAN_GROWTH_FEATURES = tuple(f"avg_{unit}_updn_rto" for unit in UNITS)
FEATURES = (
    *MEASURES,
    *SHARE_FEATURES,
    *GROWTH_FEATURES,
    *MEAN_GROWTH_FEATURES,
    CATEGORY,
    "amt_day_rto",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name != CATEGORY)


def with_monthly_shares(profiles: DataFrame) -> DataFrame:
    """Add each month's share of the six-month totals stored in the profile."""
    return profiles.withColumns(
        {name: safe_divide(*operands) for name, operands in _SHARE_OPERANDS.items()}
    )


def with_monthly_growth(profiles: DataFrame) -> DataFrame:
    """Add the month-over-month growth rates."""
    return profiles.withColumns(
        {name: growth_rate(*operands) for name, operands in _GROWTH_OPERANDS.items()}
    )


def with_mean_growth(profiles: DataFrame) -> DataFrame:
    """Add the mean of the five growth rates; undefined rates count as 0 and are not skipped."""
    mean_exprs = {}
    for feature, unit in zip(MEAN_GROWTH_FEATURES, UNITS):
        rates = [
            growth_rate(*month_pair)
            for month_pair in pairwise(month_total_columns(unit))
        ]
        # `aggregate` also makes Spark compile the wide feature projection separately, in small methods.
        # Fused with the scan, it becomes one method too large for the JIT and runs three times slower.
        mean_exprs[feature] = aggregate(
            array(*rates), lit(0.0), lambda acc, x: acc + x
        ) / len(rates)
    return profiles.withColumns(mean_exprs)


def operating_days() -> Column:
    """Return the inclusive day count from first to last sale, or null if either date is invalid."""
    return days_between_inclusive(
        parse_date(col("min_xmit_date")), parse_date(col("mx_xmit_date"))
    )


def with_sales_day_ratio(profiles: DataFrame) -> DataFrame:
    """Add the fraction of operating days that had sales."""
    return profiles.withColumn(
        "amt_day_rto", safe_divide("amt_day_cnt", operating_days())
    )


def with_known_category(profiles: DataFrame, entries: DataFrame) -> DataFrame:
    """Inner-join profiles to register entries with a non-null category, one row per match."""
    categories = entries.where(col(CATEGORY).isNotNull()).select("reg_no", CATEGORY)
    return profiles.join(categories, "reg_no")


def with_label(profiles: DataFrame) -> DataFrame:
    """Add ``label`` from ``churn_yn``; it is null where the flag is invalid."""
    return profiles.withColumn("label", churn_label(col("churn_yn")))


def filter_labelled(profiles: DataFrame) -> DataFrame:
    """Return the profiles with a valid churn flag, adding their ``label``."""
    return with_label(profiles).where(col("label").isNotNull())


def filter_unlabelled(profiles: DataFrame) -> DataFrame:
    """Return the profiles excluded from training because their churn flag is invalid."""
    return profiles.where(churn_label(col("churn_yn")).isNull())


def build_churn_features(
    profiles: DataFrame,
    entries: DataFrame,
    carry: Sequence[str] = (),
    fill_measures: bool = True,
) -> DataFrame:
    """Return ``reg_no``, the ``carry`` columns and the features for merchants with a category.

    Ratios are computed before nulls are filled, so a drop to a month of 0 gives a growth of -1,
    while a drop to a missing month gives 0. Ratios are never null. Null, NaN or infinite raw
    measures become 0, or null if ``fill_measures`` is false. Also supports streaming DataFrames.
    """
    features = (
        select_columns(profiles, [*PROFILE_SCHEMA.names, *carry])
        .withColumns({name: col(name).cast("double") for name in MEASURES})
        .transform(nonfinite_to_null)
        .transform(with_known_category, entries)
        .transform(with_monthly_shares)
        .transform(with_monthly_growth)
        .transform(with_mean_growth)
        .transform(with_sales_day_ratio)
        .select("reg_no", *carry, *FEATURES)
    )
    return fill_missing(features) if fill_measures else features


def training_features(profiles: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``reg_no``, ``label`` and zero-filled features for profiles with a valid churn flag."""
    return build_churn_features(filter_labelled(profiles), entries, carry=["label"])
