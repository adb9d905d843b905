"""Reports on the churn score log: risk grades, score distributions and sales exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, nanvl

from tillwatch.operators import exposure, merchants, sales, scores
from tillwatch.operators.profiles import CHURN_HORIZON_MONTHS
from tillwatch.periods import (
    BATCH_MONTH,
    FIRST_RESCORED_MONTH,
    FIRST_SALES_MONTH,
    LAST_SCORED_MONTH,
    add_months,
    month_range,
)
from tillwatch.plans.inputs import Inputs, Source


def risk_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Return each score's churn prediction and risk grade, or nulls if the score is null or NaN."""
    result_col = nanvl("result", lit(None).cast("double")).alias("result")
    scores_df = (
        Inputs(spark, source)
        .table("score_log")
        .select("score_id", "reg_no", result_col)
    )
    return scores.with_grade(scores.with_decision(scores_df))


def grade_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Count merchants in each risk grade and their share of scored rows, per model and month."""
    valid_df = scores.filter_valid_scores(Inputs(spark, source).table("score_log"))
    return scores.compute_grade_distribution(valid_df, ["model_id", "xmit_month"]).drop(
        "total_rows"
    )


def score_histogram(spark: SparkSession, source: Source, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of churn probabilities per model and month."""
    valid_df = scores.filter_valid_scores(Inputs(spark, source).table("score_log"))
    return scores.compute_histogram(valid_df, ["model_id", "xmit_month"], bins)


def grade_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Compare predicted and observed churn for production scores, per month and grade."""
    return scores.backtest_grades(
        scores.get_latest_scores(Inputs(spark, source).table("score_log"))
    )


def grade_migration(
    spark: SparkSession,
    source: Source,
    first_month: str = FIRST_RESCORED_MONTH,
    last_month: str = LAST_SCORED_MONTH,
) -> DataFrame:
    """Count month-over-month grade transitions; grade 0 means not scored in that month."""
    months = month_range(first_month, last_month)
    scores_df = _load_scores(
        Inputs(spark, source), add_months(first_month, -1), last_month
    )
    return scores.compute_grade_migration(scores_df, months)


def warning_lead_time(
    spark: SparkSession,
    source: Source,
    first_month: str = FIRST_SALES_MONTH,
    last_month: str = BATCH_MONTH,
) -> DataFrame:
    """Compute how many months in advance the production scores flagged churned merchants.

    A merchant has churned if its final sale falls between ``first_month`` and three months before
    ``last_month``. All churned merchants are counted, whether scored or not. A warning in the month
    of the final sale (``months_ahead`` 0) is too late for a retention call.
    """
    inputs = Inputs(spark, source)
    months = month_range(first_month, last_month)[:-CHURN_HORIZON_MONTHS]
    churned_df = (
        sales.filter_valid_months(sales.drop_null_merchants(inputs.valid_sales()))
        .groupBy("reg_no")
        .agg(F.max(col("xmit_month").cast("int")).alias("latest"))
        .select("reg_no", format_string("%06d", "latest").alias("last_sale_month"))
        .where(col("last_sale_month").isin(months))
    )
    return scores.compute_lead_times(
        _load_scores(inputs, first_month, last_month), churned_df
    )


def sales_at_risk(
    spark: SparkSession, source: Source, month: str = LAST_SCORED_MONTH
) -> DataFrame:
    """Aggregate a month's sales and expected loss by province, category and risk grade."""
    inputs = Inputs(spark, source)
    amounts_df = exposure.sum_amounts_by_merchant(inputs.sales_in(month))
    return exposure.compute_exposure_by_grade(
        amounts_df, _load_scores(inputs, month), inputs.current_merchants()
    )


def retention_watchlist(
    spark: SparkSession, source: Source, month: str = LAST_SCORED_MONTH, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` active, high-risk merchants per district, ranked by expected loss.

    The expected loss is the month's churn probability times the sales of the last three months.
    """
    inputs = Inputs(spark, source)
    amounts_df = exposure.sum_amounts_by_merchant(
        inputs.sales_in(add_months(month, -2), month)
    )
    districts_df = merchants.get_current_districts(inputs.table("merchants"))
    return exposure.get_top_losses_by_district(
        amounts_df, _load_scores(inputs, month), districts_df, top_n
    )


def agency_risk_exposure(
    spark: SparkSession, source: Source, month: str = LAST_SCORED_MONTH
) -> DataFrame:
    """Compute the number of high-risk merchants and their sales for each sales agency."""
    inputs = Inputs(spark, source)
    return exposure.compute_exposure_by_agency(
        inputs.sales_in(month), _load_scores(inputs, month)
    )


def _load_scores(
    inputs: Inputs, first_month: str, last_month: str | None = None
) -> DataFrame:
    months = month_range(first_month, last_month or first_month)
    return scores.get_latest_scores(
        inputs.table("score_log").where(col("xmit_month").isin(months))
    )
