"""Intermediate tables that the batch jobs compute but do not persist.

Use them to trace lineage: which sales rows make up a total, which code determined a merchant's
category, or why a profile was not scored. Unlike the feature tables, they keep every input profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.dates import parse_date
from tillwatch.operators import columns, features, merchants, sales
from tillwatch.operators.skew import fan_out_join
from tillwatch.periods import BATCH_MONTH
from tillwatch.plans.inputs import Inputs, Source


def counted_sales(
    spark: SparkSession, source: Source, month: str = BATCH_MONTH
) -> DataFrame:
    """Return a month's valid card and cash sales rows, with terminal, agency and load time."""
    return Inputs(spark, source).sales_in(month)


def monthly_sales(
    spark: SparkSession, source: Source, month: str = BATCH_MONTH
) -> DataFrame:
    """Sum a month's approvals and amount per merchant, before the registry join fans out rows."""
    return sales.aggregate_monthly_totals(counted_sales(spark, source, month))


def listed_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Join each registry entry to its matching category codes, before names are recoded."""
    inputs = Inputs(spark, source)
    entries_df = inputs.table("merchants").select(
        "change_id", "reg_no", "dbr_new_svr_code"
    )
    return merchants.with_listed_category(entries_df, inputs.business_codes())


def profiles_with_category(spark: SparkSession, source: Source) -> DataFrame:
    """Left join each scoring profile to all its registry entries, including uncategorised ones."""
    inputs = Inputs(spark, source)
    entries_df = inputs.categorised_entries().select(
        "reg_no", "change_id", "dbr_cflag", "cd_lv2_nm"
    )
    return fan_out_join(inputs.table("profile_score"), entries_df, ["reg_no"])


def filled_profiles(
    spark: SparkSession, source: Source, pattern: str = ""
) -> DataFrame:
    """Replace null, NaN and infinity with 0 in scoring profile measures matching ``pattern``."""
    profiles_df = Inputs(spark, source).table("profile_score")
    return columns.fill_missing(columns.nonfinite_to_null(profiles_df), pattern)


def profile_ratios(
    spark: SparkSession, source: Source, pattern: str = "_rto"
) -> DataFrame:
    """Return each scoring profile's monthly shares and growth rates that match ``pattern``."""
    ratios_df = (
        Inputs(spark, source)
        .table("profile_score")
        .transform(features.with_monthly_shares)
        .transform(features.with_monthly_growth)
        .transform(features.with_mean_growth)
    )
    return ratios_df.select(
        "reg_no", *columns.find_matching_columns(ratios_df.drop("reg_no"), pattern)
    )


def operating_days(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return each scoring profile's first and last sale dates, operating days and sales-day ratio.

    If ``strict`` is true, a malformed date raises an error instead of being parsed as null.
    """
    profiles_df = features.with_sales_day_ratio(
        Inputs(spark, source).table("profile_score")
    )
    return profiles_df.select(
        "reg_no",
        parse_date(col("min_xmit_date"), strict).alias("first_sale_date"),
        parse_date(col("mx_xmit_date"), strict).alias("last_sale_date"),
        features.operating_days().alias("norm_wrk_day"),
        "amt_day_cnt",
        "amt_day_rto",
    )
