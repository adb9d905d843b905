"""Retention campaign analysis against churn scores, and merchant survival analysis.

Calls are pre-aggregated by merchant and month, so a retail chain with thousands of calls
contributes only a few rows to each join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    product,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.dates import (
    days_between_inclusive,
    month_index,
    month_start,
    parse_date,
)
from tillwatch.functions.numbers import or_zero
from tillwatch.operators.columns import with_column_once
from tillwatch.operators.evaluation import SWEEP_PERCENTS, floor_percent
from tillwatch.operators.profiles import CHURN_HORIZON_MONTHS
from tillwatch.operators.scores import with_grade
from tillwatch.session import checkpoint, create_local_dataframe

RETAINED = "retained"

_CAMPAIGN_TOTALS = ("calls", "merchants", "retained", "cost", "retained_amt")


def aggregate_monthly_calls(contacts: DataFrame) -> DataFrame:
    """Aggregate ``calls``, ``cost``, first ``offer`` and ``agreed`` by merchant and ``call_month``."""
    return (
        with_column_once(contacts, "day", parse_date(col("contact_date")))
        .dropna(subset=["reg_no", "day"])
        .groupBy("reg_no", month_index(col("day")).alias("call_month"))
        .agg(
            count("*").alias("calls"),
            or_zero(F.sum("cost")).alias("cost"),
            min_by("offer", struct("day", "contact_id")).alias("offer"),
            (count_if(col("outcome") == RETAINED) > 0).alias("agreed"),
        )
    )


def join_scores_with_calls(current_scores: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left-join each monthly score to the next month's :func:`aggregate_monthly_calls` totals."""
    scores = _with_month_number(current_scores, "call_month", ahead=1)
    return scores.join(
        aggregate_monthly_calls(contacts), ["reg_no", "call_month"], "left"
    )


def compute_value_by_cutoff(
    scores_with_calls: DataFrame,
    monthly_sales: DataFrame,
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute campaign cost and retained sales had only scores at or above each cutoff been called.

    ``scores_with_calls`` comes from :func:`join_scores_with_calls`; ``monthly_sales`` holds monthly
    totals per merchant. Each call, merchant and month of sales is counted once, at the highest
    cutoff that includes it. The totals are then summed cumulatively in descending cutoff order.
    """
    score_pct = floor_percent(col("result"))
    called = checkpoint(
        scores_with_calls.dropna(subset="calls").withColumn("reached", score_pct)
    )
    max_score_pct = F.max("reached").alias("reached")
    agreed = called.where("agreed")
    horizon_months = sequence(
        col("call_month") + 1, col("call_month") + CHURN_HORIZON_MONTHS
    )
    indexed_sales = _with_month_number(monthly_sales, "month")
    retained_sales = (
        agreed.withColumn("month", explode(horizon_months))
        .groupBy("reg_no", "month")
        .agg(max_score_pct)
        .join(indexed_sales, ["reg_no", "month"])
    )
    metric_dfs = [
        called.select("reached", "calls", "cost"),
        called.groupBy("reg_no").agg(max_score_pct, lit(1).alias("merchants")),
        agreed.groupBy("reg_no").agg(max_score_pct, lit(1).alias("retained")),
        retained_sales.select("reached", col("app_amt").alias("retained_amt")),
        create_local_dataframe(
            scores_with_calls.sparkSession, zip(percents), "reached int"
        ),
    ]
    cumulative_window = Window.orderBy(desc("reached"))
    rank_window = Window.orderBy(desc("net_value"), "cutoff_pct")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("reached")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in _CAMPAIGN_TOTALS))
        .select(
            col("reached").cast("int").alias("cutoff_pct"),
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in _CAMPAIGN_TOTALS
            ),
        )
        .where(col("cutoff_pct").isin(*percents))
        .withColumn("net_value", col("retained_amt") - col("cost"))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def compute_offer_effects(scores_with_calls: DataFrame) -> DataFrame:
    """Compare called merchants' churn per offer with uncalled controls of the same month and grade.

    ``scores_with_calls`` comes from :func:`join_scores_with_calls`; unlabelled scores are excluded.
    """
    cohort_totals = (
        with_grade(scores_with_calls.dropna(subset="label"))
        .groupBy("xmit_month", "grade", isnotnull("calls").alias("called"), "offer")
        .agg(
            count("*").alias("n"),
            F.sum("label").alias("left"),
            F.sum("cost").alias("cost"),
        )
    )
    stratum_window = Window.partitionBy("xmit_month", "grade")
    control_rate = F.max(when(~col("called"), col("left") / col("n"))).over(
        stratum_window
    )
    matched_sums = {
        name: or_zero(F.sum(when(isnotnull("control_rate"), col(name))))
        for name in ("n", "left", "cost")
    }
    expected_churners = or_zero(F.sum(col("n") * col("control_rate")))
    return (
        cohort_totals.withColumn("control_rate", control_rate)
        .where("called")
        .groupBy("offer")
        .agg(
            F.sum("n").alias("cases"),
            matched_sums["n"].alias("matched"),
            matched_sums["left"].alias("churners"),
            expected_churners.alias("expected_churners"),
            try_divide(matched_sums["left"], expected_churners).alias("churn_ratio"),
            matched_sums["cost"].alias("cost"),
        )
    )


def compute_lifetimes(dated_sales: DataFrame, censor_date: date) -> DataFrame:
    """Compute each merchant's lifetime in ``days`` and churn flag ``left`` as of ``censor_date``.

    Merchants whose first sale is after ``censor_date`` are excluded.
    """
    first_sale = col("first")
    last_sale = col("last")
    return (
        dated_sales.groupBy("reg_no")
        .agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
        .where(first_sale <= censor_date)
        .select(
            "reg_no",
            days_between_inclusive(
                first_sale, least(last_sale, lit(censor_date))
            ).alias("days"),
            (last_sale <= censor_date).alias("left"),
        )
    )


def estimate_survival_curves(lifetimes: DataFrame, group_col: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate for each group at every observed ``days`` value.

    The windows run over one row per duration, so partition size is bounded by the date range.
    """
    duration_window = Window.partitionBy(group_col).orderBy("days")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    at_risk = F.sum(col("departed") + col("censored")).over(at_risk_window)
    return (
        lifetimes.groupBy(group_col, "days")
        .agg(
            count_if("left").alias("departed"), count_if(~col("left")).alias("censored")
        )
        .select(group_col, "days", at_risk.alias("at_risk"), "departed", "censored")
        .withColumn(
            "survival",
            product(1 - col("departed") / col("at_risk")).over(duration_window),
        )
    )


def _with_month_number(
    monthly_df: DataFrame, output_col: str, ahead: int = 0
) -> DataFrame:
    """Add the month index of ``xmit_month``, offset by ``ahead`` months.

    Uses :func:`with_column_once` so a join on the index cannot push parsing down to the raw rows.
    """
    parsed_df = with_column_once(monthly_df, output_col, month_start(col("xmit_month")))
    return parsed_df.withColumn(output_col, month_index(col(output_col)) + ahead)
