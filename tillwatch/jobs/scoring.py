"""Batch scoring jobs that use a saved model. They do no training and require no labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwatch.jobs.profiles import profile_export_load
from tillwatch.models.forest import ChurnModel
from tillwatch.operators import sales, scores
from tillwatch.periods import validate_month
from tillwatch.plans.inputs import Inputs, Source
from tillwatch.sources.database import Database
from tillwatch.sources.stored_table import publish

SCORES_TABLE = "merchant_scores"
CHURN_REPORT_TABLE = "monthly_churn_report"


def score_merchants(
    spark: SparkSession, source: Source, model_dir: str, output_dir: str
) -> DataFrame:
    """Write the churn probability, prediction and risk grade of every profile with a category."""
    model = ChurnModel.load(spark, model_dir)
    features_df = Inputs(spark, source).scoring_features()
    return _publish_scores(features_df, model, f"{output_dir}/{SCORES_TABLE}")


def monthly_scoring_job(
    spark: SparkSession,
    source: Source,
    month: str,
    model_dir: str,
    output_dir: str,
    database: Database | None = None,
    table: str = CHURN_REPORT_TABLE,
) -> DataFrame:
    """Score all merchants and publish the monthly sales report with their churn risk.

    Scores are reduced to the highest probability per merchant, so the join never duplicates report
    rows. Merchants with no sales in the month appear only in the scores table. The report
    overwrites ``table`` under ``output_dir``, and also in ``database`` if one is given.
    """
    validate_month(month)
    inputs = Inputs(spark, source)
    model = ChurnModel.load(spark, model_dir)
    totals_df = sales.aggregate_monthly_totals(inputs.sales_in(month))
    directory_df = inputs.directory()

    scored_df = _publish_scores(
        inputs.scoring_features(), model, f"{output_dir}/{SCORES_TABLE}"
    )
    risk_df = scores.with_grade(
        scored_df.groupBy("reg_no").agg(F.max("result").alias("result"))
    )
    report_df = sales.build_sales_report(
        totals_df.join(risk_df, "reg_no", "left"), directory_df
    )
    published_df = publish(report_df, f"{output_dir}/{table}")
    if database:
        database.replace_table(published_df, table)
    return published_df


def grade_distribution_job(
    spark: SparkSession,
    source: Source,
    month: str,
    model_dir: str,
    output_dir: str,
    files: str | None = None,
) -> DataFrame:
    """Score the active merchants in a CSV profile export and report the risk grade distribution.

    The export is loaded with :func:`~tillwatch.jobs.profiles.profile_export_load`. ``month`` is the
    month the export covers; it only labels the ``score_histogram`` output and is not a filter.
    """
    validate_month(month)
    model = ChurnModel.load(spark, model_dir)
    profiles_df = profile_export_load(spark, source, output_dir, files)
    features_df = Inputs(spark, source).active_features(profiles_df)
    scored_df = _publish_scores(features_df, model, f"{output_dir}/export_scores")

    histogram_df = scores.compute_histogram(
        scored_df.withColumn("xmit_month", lit(month)), ["xmit_month"]
    )
    publish(histogram_df, f"{output_dir}/score_histogram")
    columns = ["grade", "merchants", "scored_rows", "total_rows", "share"]
    return publish(
        scores.compute_grade_distribution(scored_df).select(columns),
        f"{output_dir}/grade_distribution",
    )


def _publish_scores(features_df: DataFrame, model: ChurnModel, path: str) -> DataFrame:
    scored_df = model.score(features_df).select("reg_no", "cd_lv2_nm", "result")
    return publish(scores.with_grade(scores.with_decision(scored_df)), path)
