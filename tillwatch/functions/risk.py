"""Column expressions that map churn flags to labels and probabilities to predictions and grades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

from tillwatch.functions.numbers import row_sum

# Decision threshold for predicting churn, and the inclusive lower bounds of risk grades 1 to 5.
CHURN_CUTOFF = 0.35
GRADE_THRESHOLDS = (0.0, 0.15, 0.35, 0.5, 1.0)

HIGH_RISK_GRADE = 3
UNSCORED_GRADE = 0


def churn_label(flag: Column, churned: str = "Y", retained: str = "N") -> Column:
    """Encode a churn flag as 1 (churned), 0 (retained) or null (any other value)."""
    return when(flag == churned, 1).when(flag == retained, 0)


def is_probability(value: Column) -> Column:
    """Check whether the value is in [0, 1]. Null and NaN never pass."""
    return value.between(0.0, 1.0)


def predict_at_cutoff(
    probability: Column, cutoff: float | Column = CHURN_CUTOFF
) -> Column:
    """Return 1 if the probability is at least the cutoff, else 0; null for null or NaN."""
    return when(~isnan(probability), (probability >= cutoff).cast("int"))


def predict_most_likely_class(probability: Column) -> Column:
    """Return 1 if the churn probability exceeds 0.5, else 0. A tie counts as retained."""
    return when(~isnan(probability), (probability > 0.5).cast("int"))


def risk_grade(
    probability: Column, thresholds: Sequence[float] = GRADE_THRESHOLDS
) -> Column:
    """Return the number of thresholds the probability meets or exceeds; null for null or NaN."""
    grade = row_sum((probability >= threshold).cast("int") for threshold in thresholds)
    return when(~isnan(probability), grade)
