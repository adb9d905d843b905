"""Streaming jobs that score incoming profiles and track each merchant's current risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    flatten,
    get,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import is_month
from tillwatch.functions.numbers import or_zero
from tillwatch.functions.risk import HIGH_RISK_GRADE, risk_grade
from tillwatch.models.forest import ChurnModel
from tillwatch.operators import scores
from tillwatch.operators.features import build_churn_features
from tillwatch.plans.inputs import Inputs, Source
from tillwatch.session import checkpoint
from tillwatch.sources.upsert_table import UpsertTable
from tillwatch.streaming.feeds import Landing, start, start_summary_upsert_stream


def start_profile_scoring(
    spark: SparkSession,
    landing: Landing,
    table_dir: str,
    source: Source,
    model_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming profiles with the saved model, using the same logic as the monthly batch job.

    The model and merchant categories are loaded once at startup; restart the stream to refresh them.
    """
    model = ChurnModel.load(spark, model_dir)
    categories_df = checkpoint(
        Inputs(spark, source).categorised_entries().select("reg_no", "cd_lv2_nm")
    )
    features_df = build_churn_features(
        landing.stream(spark, "profile_score"), categories_df
    )
    scored_df = scores.with_grade(
        model.score(features_df).select("reg_no", "cd_lv2_nm", "result")
    )
    return start(
        scored_df.writeStream.format("parquet").option("path", table_dir),
        table_dir,
        every,
    )


def read_profile_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the scores appended by :func:`start_profile_scoring`."""
    schema = "reg_no string, cd_lv2_nm string, result double, grade int"
    return spark.read.schema(schema).parquet(table_dir)


def start_risk_register(
    spark: SparkSession, landing: Landing, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per merchant with its production scores for the latest two months.

    A new score can only add or overwrite a month, so older months are safe to discard.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        score = struct("xmit_month", "score_id", "result")
        latest_df = scores.get_latest_scores(batch_df)
        return _keep_latest_two_months(
            latest_df.select("reg_no", array(score).alias("scores"))
        )

    score_log_df = landing.stream(spark, "score_log").where(is_month(col("xmit_month")))
    return start_summary_upsert_stream(
        score_log_df,
        UpsertTable(spark, table_dir, _keep_latest_two_months),
        aggregate_batch,
        every,
    )


def read_risk_register(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read each merchant's current and previous grade, setting ``alert`` if it is newly high-risk."""
    latest = get("scores", 0)
    previous = get("scores", 1)
    was_high_risk = or_zero("previous_grade") >= HIGH_RISK_GRADE
    return (
        UpsertTable(spark, table_dir, _keep_latest_two_months)
        .read()
        .select(
            "reg_no",
            latest["xmit_month"].alias("xmit_month"),
            latest["result"].alias("result"),
            risk_grade(latest["result"]).alias("grade"),
            risk_grade(previous["result"]).alias("previous_grade"),
        )
        .withColumn("alert", (col("grade") >= HIGH_RISK_GRADE) & ~was_high_risk)
    )


def _keep_latest_two_months(rows: DataFrame) -> DataFrame:
    """Merge each merchant's scores, keeping the latest score for each of its latest two months.

    Each merchant has one input row per month in a micro-batch, or per directory in the table.
    """
    newest_first = sort_array(flatten(collect_list("scores")), asc=False)
    latest = col("scores")[0]
    earlier_scores = F.filter(
        "scores", lambda score: score["xmit_month"] < latest["xmit_month"]
    )
    return (
        rows.groupBy("reg_no")
        .agg(newest_first.alias("scores"))
        .withColumn("scores", concat(array(latest), F.slice(earlier_scores, 1, 1)))
    )
