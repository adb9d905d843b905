"""Recursive feature elimination for the random forest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.models.forest import ForestSettings, with_probability
from tillwatch.models.training_set import TrainingSet
from tillwatch.operators.evaluation import compute_ranking_metrics
from tillwatch.session import checkpoint, create_local_dataframe


def eliminate_features(
    training: TrainingSet, settings: ForestSettings, num_rounds: int
) -> DataFrame:
    """Fit the forest ``num_rounds`` times, keeping the more important half of the features each time.

    Returns one row per round (``round_no``) and feature used in that round. ``roc_auc`` is measured
    on the ``is_test`` rows, which are not used for feature selection.
    """
    is_test = col("is_test")
    features = training.encoder.features
    importances, prediction_dfs = [], []
    for round_no in range(1, num_rounds + 1):
        subset = training.narrowed_to(features)
        model = settings.fit(subset.where(~is_test))
        scored_df = with_probability(subset.rows.where(is_test), model.forest)
        prediction_dfs.append(
            checkpoint(
                scored_df.select(lit(round_no).alias("round_no"), "label", "result")
            )
        )

        ranked = model.ranked_importances()
        selected = dict(
            ranked if round_no == num_rounds else ranked[: max(1, len(ranked) // 2)]
        )
        importances += [
            (round_no, name, importance, name in selected)
            for name, importance in ranked
        ]
        features = [name for name in features if name in selected]

    metrics_df = compute_ranking_metrics(
        reduce(DataFrame.unionByName, prediction_dfs), ["round_no"]
    )
    schema = "round_no int, feature string, importance double, kept boolean"
    return create_local_dataframe(training.rows.sparkSession, importances, schema).join(
        metrics_df.select("round_no", "roc_auc"), "round_no", "left"
    )
