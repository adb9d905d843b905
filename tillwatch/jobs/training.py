"""Training jobs that evaluate the churn model, export its metrics, then refit and save it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.risk import CHURN_CUTOFF
from tillwatch.models.forest import PRODUCTION_FOREST, ForestSettings
from tillwatch.models.training_set import TrainingSet
from tillwatch.models.validation import Trial, evaluate_on_splits
from tillwatch.operators.features import filter_unlabelled
from tillwatch.operators.splits import STRATIFIED_SPLITS
from tillwatch.periods import RUN_DATE, parse_day
from tillwatch.plans.inputs import Inputs, Source
from tillwatch.session import new_run_folder, run_concurrently
from tillwatch.sources.csv_files import export_metrics
from tillwatch.sources.stored_table import publish


def training_features(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the key, label and 56 features of the labelled profiles, filling missing values with 0.

    A profile produces one row per matching register entry that has a category. Profiles without a
    valid churn flag are quarantined in the ``unlabelled_profiles`` table.
    """
    inputs = Inputs(spark, source)
    features_df = inputs.training_features()
    output_dir = output_dir or new_run_folder(spark, "training_features")
    publish(
        filter_unlabelled(inputs.table("profile_train")),
        f"{output_dir}/unlabelled_profiles",
    )
    return features_df


def training_job(
    spark: SparkSession,
    source: Source,
    run_date: str = RUN_DATE,
    model_dir: str | None = None,
    output_dir: str | None = None,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Evaluate the random forest on five stratified splits and save a model fitted on all rows.

    Returns the per-split metrics exported to ``model_result_<run_date>``. The model at
    ``model_dir`` is replaced only after all other steps have succeeded.
    """
    parse_day(run_date)
    output_dir = output_dir or new_run_folder(spark, "training")
    features_df = training_features(spark, source, output_dir)
    training_set = TrainingSet.with_splits(features_df, forest.seed, STRATIFIED_SPLITS)
    training_set.require_both_labels()

    trial = Trial("production", forest, CHURN_CUTOFF, STRATIFIED_SPLITS)
    metrics_df, model = run_concurrently(
        spark,
        [
            partial(evaluate_on_splits, training_set, [trial]),
            partial(forest.fit, training_set),
        ],
    )
    exported_df = export_metrics(
        metrics_df.drop("setting", "cutoff"), output_dir, run_date
    )
    model.save(spark, model_dir or f"{output_dir}/model")
    return exported_df


def refit_model(
    spark: SparkSession,
    source: Source,
    model_dir: str,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> None:
    """Fit and save the same model as :func:`training_job`, skipping evaluation."""
    training_set = TrainingSet.whole(Inputs(spark, source).training_features())
    training_set.require_both_labels()
    forest.fit(training_set).save(spark, model_dir)
