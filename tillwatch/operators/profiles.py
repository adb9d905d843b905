"""Six-month merchant profiles and churn labels, derived from daily sales.

The input has ``reg_no``, ``sale_date``, ``app_cnt`` and ``app_amt``, per terminal or pre-aggregated
by day. Null counts and amounts are treated as 0. ``month`` is the last month of the window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    element_at,
    greatest,
    inline,
    least,
    lit,
    stddev_samp,
    struct,
    when,
)

from tillwatch import periods
from tillwatch.functions.dates import format_date, month_index
from tillwatch.functions.numbers import (
    or_zero,
    row_non_null_count,
    row_mean,
    row_stddev,
    row_sum,
)
from tillwatch.operators.features import (
    PROFILE_MONTHS,
    UNITS,
    month_total_column,
    month_total_columns,
)
from tillwatch.operators.sales import sales_sum_exprs
from tillwatch.operators.skew import lookup_join
from tillwatch.session import checkpoint
from tillwatch.sources.schemas import PROFILE_SCHEMA

CHURN_HORIZON_MONTHS = 3

# Inputs with at most this many partitions are profiled month by month. This is cheap at that size
# and preserves the summation order of ``sd_amt``, whose low-order bits affect the training set layout.
FEW_PARTITIONS = 8


def window_start(month: str) -> str:
    """Return the first month of the six-month window ending in ``month``."""
    return periods.add_months(month, 1 - PROFILE_MONTHS)


def aggregate_daily_totals(dated_sales: DataFrame) -> DataFrame:
    """Sum approval counts and amounts by merchant and day."""
    return dated_sales.groupBy("reg_no", "sale_date").agg(
        *sales_sum_exprs(missing_as_zero=True)
    )


def compute_monthly_measures(dated_sales: DataFrame, month: str) -> DataFrame:
    """Compute the 30 monthly measures for each merchant with sales in the window, in one shuffle."""
    window_sales = dated_sales.where(_sold_between(window_start(month), month))
    measures = _with_month_statistics(
        window_sales.groupBy("reg_no").agg(*_month_sums(month)), month
    )
    return measures.select(
        *(name for name in PROFILE_SCHEMA.names if name in measures.columns)
    )


def compute_daily_measures(dated_sales: DataFrame, month: str) -> DataFrame:
    """Compute the 10 daily measures for each merchant with sales in the window."""
    return _aggregate_by_merchant(dated_sales, month, _day_statistics(month))


def build_profiles(dated_sales: DataFrame, month: str) -> DataFrame:
    """Build full profiles for training or scoring, with the same columns as delivered profiles."""
    summary = _aggregate_by_merchant(
        dated_sales, month, [*_day_statistics(month), *_month_sums(month)]
    )
    return _with_month_statistics(summary, month).select(*PROFILE_SCHEMA.names)


def label_churn(dated_sales: DataFrame, months: Sequence[str]) -> DataFrame:
    """Label each merchant in a month's window as churned if it has no sales in the next three months."""
    return (
        _find_last_and_next_sales(dated_sales, months)
        .where(col("last_sale_date").isNotNull())
        .withColumn("churn_yn", _churn_flag("next_sale_date"))
    )


def label_group_churn(
    dated_sales: DataFrame, merchant_groups: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Return ``churn_yn`` alongside ``group_churn_yn``, which also considers sales of linked keys.

    ``merchant_groups`` has one row per ``reg_no`` with its ``group_key``.
    """
    sale_dates = _find_last_and_next_sales(dated_sales, months).join(
        merchant_groups.select("reg_no", "group_key"), "reg_no"
    )
    sale_dates = checkpoint(sale_dates)
    group_cols = ["xmit_month", "group_key"]
    group_next_sales = sale_dates.groupBy(*group_cols).agg(
        F.min("next_sale_date").alias("group_next_sale_date")
    )
    return lookup_join(
        sale_dates.where(col("last_sale_date").isNotNull()),
        group_next_sales,
        group_cols,
    ).select(
        "xmit_month",
        "reg_no",
        "group_key",
        _churn_flag("next_sale_date").alias("churn_yn"),
        _churn_flag("group_next_sale_date").alias("group_churn_yn"),
    )


def build_labelled_profiles(dated_sales: DataFrame, months: Sequence[str]) -> DataFrame:
    """Build full profiles with ``churn_yn`` for each of ``months``, identified by ``xmit_month``."""
    if dated_sales.rdd.getNumPartitions() > FEW_PARTITIONS:
        return _build_profiles_single_shuffle(
            aggregate_daily_totals(dated_sales), months
        )
    daily_totals = checkpoint(aggregate_daily_totals(dated_sales))
    profile_dfs = [
        build_profiles(daily_totals, month).withColumn("xmit_month", lit(month))
        for month in months
    ]
    labels = label_churn(daily_totals, months).select(
        "xmit_month", "reg_no", "churn_yn"
    )
    return reduce(DataFrame.unionByName, profile_dfs).join(
        labels, ["xmit_month", "reg_no"]
    )


def _build_profiles_single_shuffle(
    daily_totals: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Build labelled profiles for all months with a single shuffle of the daily totals."""

    def build_month_struct(month: str) -> Column:
        agg_exprs = [
            *_day_statistics(month),
            *_month_sums(month),
            _next_sale_date(month),
        ]
        return struct(*agg_exprs).alias(month)

    # A merchant's rows span many partitions, each of which would emit a wide partial aggregate.
    # Repartition by merchant first to avoid that; with one row per day, there are no hot keys.
    summary = checkpoint(
        daily_totals.where(col("reg_no").isNotNull())
        .repartition("reg_no")
        .withColumn("earliest", col("sale_date"))
        .groupBy("reg_no")
        .agg(*map(build_month_struct, months))
    )

    def extract_profiles(month: str) -> DataFrame:
        month_summary = summary.select("reg_no", f"{month}.*").where(
            col("amt_day_cnt") > 0
        )
        churn_flag = _churn_flag("next_sale_date").alias("churn_yn")
        profiles = _with_month_statistics(month_summary, month)
        return profiles.select(
            lit(month).alias("xmit_month"), *PROFILE_SCHEMA.names, churn_flag
        )

    return reduce(DataFrame.unionByName, map(extract_profiles, months))


def _find_last_and_next_sales(
    dated_sales: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Find the last sale in the window and the first in the churn horizon, per merchant and month."""
    sale_date = col("sale_date")

    def build_sale_dates_struct(month: str) -> Column:
        return struct(
            lit(month).alias("xmit_month"),
            F.max(when(_sold_between(window_start(month), month), sale_date)).alias(
                "last_sale_date"
            ),
            _next_sale_date(month),
        )

    return (
        dated_sales.groupBy("reg_no")
        .agg(array(*map(build_sale_dates_struct, months)).alias("months"))
        .select("reg_no", inline("months"))
        .select("xmit_month", "reg_no", "last_sale_date", "next_sale_date")
    )


def _next_sale_date(month: str) -> Column:
    horizon_bounds = (
        periods.add_months(month, offset) for offset in (1, CHURN_HORIZON_MONTHS)
    )
    return F.min(when(_sold_between(*horizon_bounds), col("sale_date"))).alias(
        "next_sale_date"
    )


def _churn_flag(next_sale_col: str) -> Column:
    return when(col(next_sale_col).isNull(), "Y").otherwise("N")


def _sold_between(start_month: str, end_month: str) -> Column:
    return col("sale_date").between(
        periods.first_day(start_month), periods.last_day(end_month)
    )


def _window_months(month: str) -> list[str]:
    """Return the months in the window, latest first."""
    return [periods.add_months(month, -lag) for lag in range(PROFILE_MONTHS)]


def _aggregate_by_merchant(
    dated_sales: DataFrame, month: str, agg_exprs: list[Column]
) -> DataFrame:
    """Aggregate daily totals by merchant. Days before the window collapse into one null-dated row."""
    date_in_window = when(_sold_between(window_start(month), month), col("sale_date"))
    return (
        dated_sales.where(col("sale_date") <= periods.last_day(month))
        .groupBy("reg_no", date_in_window.alias("day"))
        .agg(
            F.min("sale_date").alias("earliest"), *sales_sum_exprs(missing_as_zero=True)
        )
        .withColumnRenamed("day", "sale_date")
        .groupBy("reg_no")
        .agg(*agg_exprs)
        .where(col("amt_day_cnt") > 0)
    )


def _day_statistics(month: str) -> list[Column]:
    date_in_window = when(_sold_between(window_start(month), month), col("sale_date"))
    window_end = periods.last_day(month)
    amount, count = (
        when(date_in_window.isNotNull(), col(name)) for name in ("app_amt", "app_cnt")
    )

    def two_week_sum(value: Column, end_date: date) -> Column:
        return F.sum(
            when(
                date_in_window.between(end_date - timedelta(days=13), end_date), value
            ).otherwise(0)
        )

    def two_week_diff(value: Column) -> Column:
        return two_week_sum(value, window_end) - two_week_sum(
            value, window_end - timedelta(days=14)
        )

    tenure_months = periods.month_number(month) - month_index(F.min("earliest"))
    return [
        F.count(date_in_window).alias("amt_day_cnt"),
        avg(amount).alias("avg_amt"),
        avg(count).alias("avg_cnt"),
        stddev_samp(amount).alias("sd_amt"),
        format_date(F.min(date_in_window)).alias("min_xmit_date"),
        format_date(F.max(date_in_window)).alias("mx_xmit_date"),
        format_date(F.max(date_in_window)).alias("last_xmit_date"),
        two_week_diff(amount).alias("wk2_amt_diff"),
        two_week_diff(count).alias("wk2_cnt_diff"),
        tenure_months.cast("bigint").alias("join_term"),
    ]


def _month_sums(month: str) -> list[Column]:
    """Return one sum expression per month and unit; the sum is null for a month with no rows."""
    return [
        F.sum(when(_sold_between(m, m), or_zero(f"app_{unit}"))).alias(
            month_total_column(lag, unit)
        )
        for lag, m in enumerate(_window_months(month))
        for unit in UNITS
    ]


def _with_month_statistics(monthly_totals: DataFrame, month: str) -> DataFrame:
    stat_exprs = {}
    for unit in UNITS:
        values = [col(name) for name in month_total_columns(unit)]
        stat_exprs |= {
            f"sum_{unit}": row_sum(map(or_zero, values)),
            f"avg_mm_{unit}": row_mean(values),
            f"min_mm_{unit}": least(*values),
            f"mx_mm_{unit}": greatest(*values),
            f"sd_mm_{unit}": row_stddev(values),
            f"m3_sd_{unit}": row_stddev(values[:3]),
            f"bf_month_diff_{unit}": or_zero(values[0]) - or_zero(values[1]),
        }

    # Amounts are ordered latest first, so taking the first match breaks ties by the later month.
    amounts = [col(name) for name in month_total_columns("amt")]
    max_position = array_position(array(*amounts), col("mx_mm_amt"))
    min_position = array_position(array(*amounts), col("min_mm_amt"))
    month_array = lit(_window_months(month))
    return monthly_totals.withColumns(stat_exprs).withColumns(
        {
            "month_cnt": row_non_null_count(amounts),
            "max_amt_month": element_at(month_array, max_position.cast("int")),
            "min_amt_month": element_at(month_array, min_position.cast("int")),
            "high_lw_term": min_position - max_position,
        }
    )
