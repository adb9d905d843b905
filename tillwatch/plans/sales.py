"""Daily sales reports: trends, gaps, cohorts, record linkage and approximate aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillwatch.operators import linkage, merchants, sales, sketches, trends
from tillwatch.periods import (
    BATCH_MONTH,
    FIRST_SALES_MONTH,
    FIRST_WEEK_END,
    LAST_WEEK_END,
    last_day,
    month_range,
    parse_day,
)
from tillwatch.plans.inputs import Inputs, Source


def monthly_sales_growth(
    spark: SparkSession,
    source: Source,
    first_month: str = FIRST_SALES_MONTH,
    last_month: str = BATCH_MONTH,
) -> DataFrame:
    """Return monthly sales per merchant, with growth and share of the trailing six-month total.

    Each merchant has rows from its first month with sales through ``last_month``. Months without
    sales are filled with 0.
    """
    months = month_range(first_month, last_month)
    sales_df = sales.drop_null_merchants(
        Inputs(spark, source).sales_in(first_month, last_month)
    )
    return trends.compute_monthly_growth(
        sales.aggregate_monthly_totals(sales_df), months
    )


def two_week_sales_change(
    spark: SparkSession,
    source: Source,
    first_week_end: str = FIRST_WEEK_END,
    last_week_end: str = LAST_WEEK_END,
) -> DataFrame:
    """Compare each merchant's last 14 days of sales with the previous 14, for each week.

    The change is an early churn indicator. A merchant that stops selling stays in the report until
    its last sale is four weeks old.
    """
    start = parse_day(first_week_end)
    end = parse_day(last_week_end)
    in_range = col("xmit_date").between(
        f"{start - timedelta(days=27):%Y%m%d}", last_week_end
    )
    return trends.compute_two_week_change(
        Inputs(spark, source).dated_sales().where(in_range), start, end
    )


def sales_gaps(
    spark: SparkSession, source: Source, month: str = BATCH_MONTH, min_days: int = 30
) -> DataFrame:
    """Find sales gaps of at least ``min_days`` through ``month``, and the date sales resumed."""
    sales_df = Inputs(spark, source).dated_sales(last_month=month)
    return trends.find_sales_gaps(sales_df, last_day(month), min_days)


def cohort_retention(
    spark: SparkSession,
    source: Source,
    first_month: str = FIRST_SALES_MONTH,
    last_month: str = BATCH_MONTH,
) -> DataFrame:
    """Compute monthly retention for merchant cohorts defined by their first month with sales."""
    months = month_range(first_month, last_month)
    sales_df = sales.drop_null_merchants(
        Inputs(spark, source).sales_in(first_month, last_month)
    )
    return trends.compute_cohort_retention(sales_df, months)


def district_category_sales(
    spark: SparkSession,
    source: Source,
    first_month: str = FIRST_SALES_MONTH,
    last_month: str = BATCH_MONTH,
) -> DataFrame:
    """Roll up monthly sales and active merchants by category, district, province and grand total.

    Sales are attributed to the merchant's latest registry entry, so every level has the same total.
    """
    inputs = Inputs(spark, source)
    monthly_df = sales.aggregate_monthly_totals(
        inputs.sales_in(first_month, last_month)
    )
    return trends.compute_regional_rollup(monthly_df, inputs.current_merchants())


def sales_arrival_completeness(
    spark: SparkSession,
    source: Source,
    first_month: str = FIRST_SALES_MONTH,
    last_month: str = BATCH_MONTH,
) -> DataFrame:
    """Compute the cumulative share of each month's sales loaded, by days after month end.

    This shows how much late-arriving data the batch misses by running on the first of the month,
    and how much a later run would include.
    """
    return trends.compute_arrival_curve(
        Inputs(spark, source).sales_in(first_month, last_month)
    )


def linked_merchants(spark: SparkSession, source: Source) -> DataFrame:
    """Group merchant keys into connected components based on shared terminals.

    ``continued`` flags a key whose group has sales after the key's own last sale. This most likely
    indicates a merchant that re-registered rather than churned.
    """
    return linkage.link_by_terminal(Inputs(spark, source).dated_sales())


def approx_active_merchants(
    spark: SparkSession,
    source: Source,
    first_month: str = FIRST_SALES_MONTH,
    last_month: str = BATCH_MONTH,
) -> DataFrame:
    """Estimate distinct active merchants per province, monthly and over the trailing six months."""
    inputs = Inputs(spark, source)
    provinces_df = (
        merchants.get_current_districts(inputs.table("merchants"))
        .join(inputs.table("districts"), "district_code")
        .select("reg_no", "sido_nm")
    )
    activity_df = (
        sales.drop_null_merchants(inputs.sales_in(first_month, last_month))
        .groupBy("xmit_month", "reg_no")
        .agg(count("*").alias("n"))
        .join(provinces_df, "reg_no", "left")
    )
    return sketches.estimate_trading_merchants(activity_df, "sido_nm")


def approx_sales_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate daily amount quantiles per channel and category, for benchmarking merchants."""
    inputs = Inputs(spark, source)
    entries_df = inputs.table("merchants").select(
        "reg_no", "change_id", "dbr_new_svr_code"
    )
    current_df = inputs.with_current_category(merchants.latest_entries(entries_df))
    sketches_df = sketches.build_amount_sketches(
        inputs.valid_sales(), ["channel", "reg_no"]
    )
    enriched_df = sketches_df.join(
        current_df.select("reg_no", "cd_lv2_nm"), "reg_no", "left"
    )
    return sketches.estimate_amount_quantiles(
        enriched_df, ["channel", "cd_lv2_nm"], percents
    )


def approx_frequent_amounts(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find unusually frequent amounts per channel, to help identify new dummy values.

    No exclusion rules are applied; ``known_dummy`` flags the amounts that are already excluded.
    """
    frequent_df = sketches.find_frequent_amounts(
        Inputs(spark, source).all_sales(), min_share
    )
    return frequent_df.withColumn("known_dummy", sales.is_dummy_amount())
