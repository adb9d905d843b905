"""Model evaluation reports that compare logged probabilities with observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.risk import CHURN_CUTOFF, predict_most_likely_class
from tillwatch.operators import evaluation, scores
from tillwatch.operators.bootstrap import bootstrap_metric_intervals
from tillwatch.operators.calibration import fit_isotonic_calibration
from tillwatch.plans.inputs import Inputs, Source


def monthly_metrics(
    spark: SparkSession, source: Source, cutoff: float = CHURN_CUTOFF
) -> DataFrame:
    """Compute confusion counts and classification metrics at the cutoff, per model and month."""
    predictions_df = scores.with_decision(_load_outcomes(spark, source), cutoff)
    return evaluation.compute_classification_metrics(
        predictions_df, ["model_id", "xmit_month"]
    )


def confusion_matrix(
    spark: SparkSession, source: Source, cutoff: float = CHURN_CUTOFF
) -> DataFrame:
    """Compute each model's confusion matrix at the cutoff, including zero-count cells."""
    predictions_df = scores.with_decision(_load_outcomes(spark, source), cutoff)
    return evaluation.unpivot_confusion_counts(
        evaluation.compute_confusion_counts(predictions_df, ["model_id"]), ["model_id"]
    )


def cutoff_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's metrics at cutoffs 0.30 to 0.89, for tuning the churn threshold."""
    return evaluation.sweep_cutoffs(_load_outcomes(spark, source), ["model_id"])


def model_leaderboard(spark: SparkSession, source: Source, top_n: int = 5) -> DataFrame:
    """Rank the top models by mean monthly accuracy and by mean F1, using the most likely class."""
    metrics = ["accuracy", "f1_score"]
    predicted_class = predict_most_likely_class(col("result"))
    predictions_df = _load_outcomes(spark, source).withColumn(
        "predicted", predicted_class
    )
    monthly_df = evaluation.compute_classification_metrics(
        predictions_df, ["model_id", "xmit_month"]
    )
    means_df = evaluation.compute_mean_metrics(monthly_df, ["model_id"], metrics)
    top_models_df = evaluation.select_top_by_metric(
        means_df, metrics, "model_id", top_n, decimals=9
    )
    return top_models_df.withColumnRenamed("evaluations", "months")


def ranking_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cutoff-independent ranking metrics per model and month."""
    return evaluation.compute_ranking_metrics(
        _load_outcomes(spark, source), ["model_id", "xmit_month"]
    )


def score_decile_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lift and cumulative share of churners per month and decile, highest risk first."""
    latest_scores_df = scores.get_latest_scores(
        Inputs(spark, source).table("score_log")
    )
    return evaluation.compute_lift_by_decile(
        latest_scores_df.where(col("label").isNotNull()), ["xmit_month"]
    )


def score_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an isotonic mapping from predicted probability to observed churn rate for each model."""
    return fit_isotonic_calibration(_load_outcomes(spark, source), ["model_id"])


def metric_confidence_intervals(
    spark: SparkSession, source: Source, cutoff: float = CHURN_CUTOFF, seed: int = 1
) -> DataFrame:
    """Bootstrap 95% confidence intervals per model, to separate real metric differences from noise.

    Resampling is clustered by merchant because a merchant's monthly scores are not independent.
    """
    outcomes_df = _load_outcomes(spark, source).where(col("reg_no").isNotNull())
    return bootstrap_metric_intervals(
        scores.with_decision(outcomes_df, cutoff), "model_id", seed
    )


def _load_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    return scores.filter_known_outcomes(Inputs(spark, source).table("score_log"))
