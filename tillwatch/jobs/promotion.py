"""Model retraining, promotion and rollback. A candidate must outperform the production model."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tillwatch.functions.metrics import CELLS
from tillwatch.models.forest import PRODUCTION_FOREST, ChurnModel, ForestSettings
from tillwatch.models.training_set import TrainingSet
from tillwatch.operators import evaluation, splits
from tillwatch.operators.scores import with_decision
from tillwatch.periods import parse_day
from tillwatch.plans.inputs import Inputs, Source
from tillwatch.session import checkpoint
from tillwatch.sources.files import CommitLog, Folder
from tillwatch.sources.stored_table import publish, read_published


def model_promotion_job(
    spark: SparkSession,
    source: Source,
    run_date: str,
    model_dir: str,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Train a candidate random forest and promote it if it outperforms the model at ``model_dir``.

    The candidate is fitted on 70% of the merchants, and both models are evaluated on the holdout
    set. If the candidate's F1 is strictly higher, it is refitted on all rows and promoted. The
    comparison and decision are written to ``<model_dir>/comparisons/<run_date>`` before promotion,
    and returned. This makes the job idempotent: an interrupted run resumes with the same decision,
    and rerunning a completed one changes nothing.
    """
    parse_day(run_date)
    inputs = Inputs(spark, source)
    comparison_path = f"{model_dir}/comparisons/{run_date}"
    get_features = cache(lambda: checkpoint(inputs.training_features()))
    if not Folder(spark, comparison_path).exists():
        incumbent = ChurnModel.load(spark, model_dir)
        publish(_compare_models(get_features(), incumbent, forest), comparison_path)
    comparison_df = read_published(spark, comparison_path)

    promoted_dates = [
        record.get("run_date") for record in CommitLog(spark, model_dir).records()
    ]
    if (
        comparison_df.where("in_service").first().model == "candidate"
        and run_date not in promoted_dates
    ):
        forest.fit(TrainingSet.whole(get_features())).save(spark, model_dir, run_date)
    return comparison_df


def restore_previous_model(spark: SparkSession, model_dir: str) -> None:
    """Roll back to the previous production model."""
    commit_log = CommitLog(spark, model_dir)
    records = commit_log.records()
    if len(records) < 2:
        raise FileNotFoundError(f"no model has been replaced at {model_dir}")
    commit_log.add(len(records), records[-2])


def _compare_models(
    features_df: DataFrame, incumbent: ChurnModel, forest: ForestSettings
) -> DataFrame:
    is_test = splits.build_holdout_condition(
        checkpoint(splits.aggregate_merchant_labels(features_df)), forest.seed
    )
    test_df = features_df.where(is_test)
    candidate = forest.fit(TrainingSet.whole(features_df.where(~is_test)))
    scored_df = candidate.score(incumbent.score(test_df, "incumbent"), "candidate")
    model_scores_df = checkpoint(
        scored_df.unpivot("label", ["incumbent", "candidate"], "model", "result")
    )

    test_merchant_count = lit(test_df.select("reg_no").distinct().count()).cast(
        "bigint"
    )
    rank_window = Window.orderBy(desc("f1_score"), col("model") == "candidate")
    return (
        evaluation.compute_classification_metrics(
            with_decision(model_scores_df), ["model"]
        )
        .join(evaluation.compute_ranking_metrics(model_scores_df, ["model"]), "model")
        .select(
            "model",
            test_merchant_count.alias("test_merchants"),
            *CELLS,
            "f1_score",
            "roc_auc",
            (row_number().over(rank_window) == 1).alias("in_service"),
        )
    )
