"""Retention reports: campaign value by cutoff, offer effectiveness and merchant survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import campaigns, sales, scores
from tillwatch.operators.profiles import CHURN_HORIZON_MONTHS
from tillwatch.periods import BATCH_MONTH, add_months, last_day
from tillwatch.plans.inputs import Inputs, Source


def campaign_cutoff_value(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the retention campaign at cutoffs 0.30 to 0.89, measuring net value instead of F1.

    A call is included if the merchant's previous-month score is at or above the cutoff. If the
    merchant agreed to stay, its next three months of sales count as retained. ``is_best`` flags the
    lowest cutoff with the highest ``net_value`` (retained sales minus call costs).
    """
    inputs = Inputs(spark, source)
    monthly_df = sales.aggregate_monthly_totals(
        sales.filter_valid_months(inputs.valid_sales())
    )
    return campaigns.compute_value_by_cutoff(
        _load_scores_with_calls(inputs), monthly_df
    )


def retention_offer_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each offer's effect; a ``churn_ratio`` below 1 means less churn than the controls.

    The control group is the uncalled merchants with the same month and risk grade. Each called
    merchant is attributed to the offer from its first call in the month after scoring.
    """
    return campaigns.compute_offer_effects(
        _load_scores_with_calls(Inputs(spark, source))
    )


def merchant_survival(
    spark: SparkSession, source: Source, month: str = BATCH_MONTH
) -> DataFrame:
    """Estimate merchant survival curves per category, by days since the first sale.

    A merchant has churned if it had no sales in the three months ending with ``month``. All other
    merchants are right-censored at the last date they are known not to have churned.
    """
    inputs = Inputs(spark, source)
    censor_date = last_day(add_months(month, -CHURN_HORIZON_MONTHS))
    lifetimes_df = campaigns.compute_lifetimes(
        inputs.dated_sales(last_month=month), censor_date
    )
    categories_df = inputs.current_merchants().select("reg_no", "cd_lv2_nm")
    return campaigns.estimate_survival_curves(
        lifetimes_df.join(categories_df, "reg_no", "left"), "cd_lv2_nm"
    )


def _load_scores_with_calls(inputs: Inputs) -> DataFrame:
    latest_scores_df = scores.get_latest_scores(inputs.table("score_log"))
    return campaigns.join_scores_with_calls(
        latest_scores_df, inputs.table("retention_contacts")
    )
