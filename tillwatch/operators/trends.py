"""Merchant sales trends: growth, weekly change, gaps, cohort retention and regional rollups.

Each operator pre-aggregates by period, so a window partition holds one row per period regardless
of how many terminals a chain has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    grouping,
    lag,
    last_day,
    lead,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from tillwatch.functions.dates import month_start
from tillwatch.functions.numbers import growth_rate, or_zero, safe_divide, row_sum
from tillwatch.operators.features import PROFILE_MONTHS
from tillwatch.operators.sales import sales_sum_exprs


def compute_monthly_growth(
    monthly_totals: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Compute each merchant's month-over-month growth and share of the trailing six-month amount.

    Rows run from the merchant's first month to the last of ``months``, with gaps zero-filled.
    """
    merchant_window = Window.partitionBy("reg_no").orderBy("step")
    # Fill gaps by exploding each month with sales into itself and the inactive months after it.
    fill_steps = sequence("step", col("next_step") - 1)
    filled_cols = [
        or_zero(when(col("later") == 0, col(n))).alias(n)
        for n in ("app_cnt", "app_amt")
    ]
    gap_filled = (
        monthly_totals.withColumn("step", _month_index(months))
        .withColumn(
            "next_step", lead("step", default=len(months)).over(merchant_window)
        )
        .select(
            "reg_no",
            "app_cnt",
            "app_amt",
            posexplode(fill_steps).alias("later", "step"),
        )
        .select("reg_no", "step", *filled_cols)
    )
    trailing_window = merchant_window.rowsBetween(1 - PROFILE_MONTHS, Window.currentRow)
    return gap_filled.select(
        "reg_no",
        lit(list(months))[col("step")].alias("xmit_month"),
        "app_cnt",
        "app_amt",
        growth_rate("app_cnt", lag("app_cnt").over(merchant_window)).alias(
            "cnt_updn_rto"
        ),
        growth_rate("app_amt", lag("app_amt").over(merchant_window)).alias(
            "amt_updn_rto"
        ),
        safe_divide("app_amt", F.sum("app_amt").over(trailing_window)).alias("amt_rto"),
    )


def compute_two_week_change(
    dated_sales: DataFrame, first_week_end: date, last_week_end: date
) -> DataFrame:
    """Compare the totals of the last 14 days with the previous 14 days, per merchant and week.

    Weeks end on ``first_week_end`` and on every seventh day after it, up to ``last_week_end``.
    """
    days_to_week_end = pmod(datediff(lit(first_week_end), "sale_date"), lit(7))
    sales_week = date_add("sale_date", days_to_week_end).alias("sales_week")
    weekly_totals = dated_sales.groupBy("reg_no", sales_week).agg(
        *sales_sum_exprs(missing_as_zero=True)
    )

    # Each output row depends on at most the merchant's four latest weeks with sales.
    merchant_window = Window.partitionBy("reg_no").orderBy("sales_week")
    lag_cols = {
        f"{name}_{offset}": (
            lag(name, offset).over(merchant_window) if offset else col(name)
        )
        for name in ("sales_week", "app_cnt", "app_amt")
        for offset in range(4)
    }

    def two_week_sum(name: str, days_ago: int) -> Column:
        ages = (datediff("week_end", f"sales_week_{offset}") for offset in range(4))
        return row_sum(
            when(age.isin(days_ago, days_ago + 7), col(f"{name}_{offset}")).otherwise(0)
            for offset, age in enumerate(ages)
        )

    # Each week with sales emits the output rows up to the next such week, so no groupBy is needed.
    week_end = col("week_end")
    next_week = col("next_week")
    return (
        weekly_totals.withColumns(
            {**lag_cols, "next_week": lead("sales_week").over(merchant_window)}
        )
        .withColumn("weeks_ago", explode(lit([0, 1, 2, 3])))
        .withColumn("week_end", date_add("sales_week", col("weeks_ago") * 7))
        .where(week_end.between(first_week_end, last_week_end))
        .where(next_week.isNull() | (week_end < next_week))
        .select(
            "week_end",
            "reg_no",
            two_week_sum("app_amt", 0).alias("recent_amt"),
            two_week_sum("app_amt", 14).alias("prior_amt"),
            (two_week_sum("app_amt", 0) - two_week_sum("app_amt", 14)).alias(
                "wk2_amt_diff"
            ),
            (two_week_sum("app_cnt", 0) - two_week_sum("app_cnt", 14)).alias(
                "wk2_cnt_diff"
            ),
        )
    )


def find_sales_gaps(dated_sales: DataFrame, as_of: date, min_days: int) -> DataFrame:
    """Find every gap of at least ``min_days`` inactive days after a sale, up to ``as_of``."""
    # Such a gap cannot fit inside one date bucket, so only its first and last sale dates are needed.
    date_bucket = floor(unix_date("sale_date") / (min_days + 1))
    merchant_window = Window.partitionBy("reg_no").orderBy("block")
    gap_end = coalesce("next_sale_date", lit(as_of + timedelta(days=1)))
    return (
        dated_sales.where(col("sale_date") <= as_of)
        .groupBy("reg_no", date_bucket.alias("block"))
        .agg(
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_sale_date"),
        )
        .withColumn("next_sale_date", lead("first_day").over(merchant_window))
        .withColumn("silent_days", datediff(gap_end, "last_sale_date") - 1)
        .where(col("silent_days") >= min_days)
        .select("reg_no", "last_sale_date", "next_sale_date", "silent_days")
    )


def compute_cohort_retention(sales: DataFrame, months: Sequence[str]) -> DataFrame:
    """Compute monthly retention for the cohort of merchants first seen in each of ``months``."""
    counts = (
        sales.select("reg_no", "xmit_month")
        .distinct()
        .select("reg_no", _month_index(months).alias("step"))
        .withColumn("cohort", F.min("step").over(Window.partitionBy("reg_no")))
        .groupBy("cohort", (col("step") - col("cohort")).alias("months_since"))
        .count()
    )
    cohort_size, active_count = (
        or_zero(try_element_at("counts", key)) for key in (lit(0), col("months_since"))
    )
    return (
        counts.groupBy("cohort")
        .agg(
            map_from_entries(collect_list(struct("months_since", "count"))).alias(
                "counts"
            )
        )
        .withColumn(
            "months_since", explode(sequence(lit(0), len(months) - 1 - col("cohort")))
        )
        .select(
            lit(list(months))[col("cohort")].alias("cohort_month"),
            "months_since",
            cohort_size.alias("cohort_size"),
            active_count.alias("trading"),
            (active_count / cohort_size).alias("retention"),
        )
    )


def compute_regional_rollup(
    monthly_totals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Roll up monthly totals and active merchant counts by category, district, province and overall.

    ``merchants`` must have one row per key. Each merchant then belongs to one group per level,
    so the merchant counts are additive and no distinct count is needed.
    """
    month_col, *dimension_cols = group_cols = (
        "xmit_month",
        "sido_nm",
        "district_code",
        "cd_lv2_nm",
    )
    category_totals = (
        monthly_totals.join(
            merchants.select("reg_no", *dimension_cols), "reg_no", "left"
        )
        .groupBy(*group_cols)
        .agg(count("reg_no").alias("merchants"), *sales_sum_exprs(missing_as_zero=True))
    )
    level = (
        when(grouping("sido_nm") == 1, "total")
        .when(grouping("district_code") == 1, "province")
        .when(grouping("cd_lv2_nm") == 1, "district")
        .otherwise("category")
    )
    return (
        category_totals.groupingSets(
            [group_cols[:depth] for depth in range(1, len(group_cols) + 1)], *group_cols
        )
        .agg(
            level.alias("level"),
            F.sum("merchants").alias("merchants"),
            *sales_sum_exprs(),
        )
        .select(month_col, "level", *dimension_cols, "merchants", "app_cnt", "app_amt")
    )


def compute_arrival_curve(sales: DataFrame) -> DataFrame:
    """Aggregate sales per channel and month by the number of days after month end they were loaded.

    Day 0 covers the month itself. The shares are the cumulative fractions of the total row count
    and amount loaded by that day.
    """
    group_cols = ("channel", "xmit_month")
    load_day_totals = sales.groupBy(
        *group_cols, col("load_dtm").cast("date").alias("load_day")
    ).agg(count("*").alias("n"), F.sum("app_amt").alias("app_amt"))
    days_after = datediff("load_day", last_day(month_start(col("xmit_month"))))
    month_window = Window.partitionBy(*group_cols)

    def cumulative_share(name: str) -> Column:
        return try_divide(
            F.sum(name).over(month_window.orderBy("days_after")),
            F.sum(name).over(month_window),
        )

    return (
        load_day_totals.groupBy(
            *group_cols, greatest(days_after, lit(0)).alias("days_after")
        )
        .agg(F.sum("n").alias("n"), or_zero(F.sum("app_amt")).alias("app_amt"))
        .withColumns(
            {
                "row_share": cumulative_share("n"),
                "amt_share": cumulative_share("app_amt"),
            }
        )
    )


def _month_index(months: Sequence[str]) -> Column:
    """Return the zero-based index of ``xmit_month`` in ``months``."""
    return (array_position(lit(list(months)), col("xmit_month")) - 1).cast("int")
