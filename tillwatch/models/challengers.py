"""Challenger models to compare with the forest: gradient-boosted trees and logistic regression."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg

from tillwatch.models.training_set import TrainingSet
from tillwatch.operators.statistics import standardize_columns

INTERCEPT = "intercept"


def fit_boosted_trees(training: TrainingSet, seed: int) -> GBTClassificationModel:
    """Fit a GBT model with typical settings: shallow trees, a low learning rate and subsampling."""
    estimator = GBTClassifier(
        maxIter=40,
        maxDepth=3,
        stepSize=0.1,
        subsamplingRate=0.8,
        minInstancesPerNode=10,
        seed=seed,
    )
    return estimator.fit(training.examples())


def fit_logistic_weights(
    df: DataFrame, columns: Sequence[str], penalty: float
) -> dict[str, float]:
    """Fit an L2-regularized logistic regression and return its intercept and standardized weights.

    The objective is the mean log loss plus ``penalty`` times the sum of the squared column weights.
    Constant columns get weight 0. Returns an empty dict if either class is missing.
    """
    positive_rate = df.agg(avg("label")).first()[0]
    if positive_rate is None or not 0 < positive_rate < 1:
        return {}
    weights = {
        INTERCEPT: math.log(positive_rate / (1 - positive_rate)),
        **dict.fromkeys(columns, 0.0),
    }
    standardized = standardize_columns(df, columns)
    if not standardized:
        return weights

    # MLlib's L2 penalty is regParam / 2 times the sum of squared weights.
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-9
    )
    train_df = df.select(
        "label", array_to_vector(array(*standardized.values())).alias("features")
    )
    model = estimator.fit(train_df)
    coefficients = zip(standardized, model.coefficients.toArray().tolist())
    return weights | {INTERCEPT: model.intercept, **dict(coefficients)}
