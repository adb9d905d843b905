"""Per-merchant explanations of churn predictions, based on feature contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillwatch.functions.risk import HIGH_RISK_GRADE
from tillwatch.models.forest import ChurnModel
from tillwatch.models.tree_paths import ForestNodes
from tillwatch.operators.features import CATEGORY
from tillwatch.operators.scores import with_grade
from tillwatch.session import checkpoint


def get_top_reasons(features_df: DataFrame, model: ChurnModel, count: int) -> DataFrame:
    """Return up to ``count`` features that most increase each high-risk merchant's churn risk.

    ``place`` is the feature's rank. For merchants with multiple rows, the highest-risk row is used.
    ``contribution`` is the probability added by the feature's splits along the merchant's decision
    paths. ``value`` is the merchant's feature value, or null for the category feature.
    """
    scored_df = model.score(features_df).select(
        "reg_no", "result", CATEGORY, model.encoder.values().alias("value")
    )
    # Checkpoint before filtering, or the forest would be evaluated twice for each matching row.
    high_risk_df = (
        with_grade(checkpoint(scored_df))
        .where(col("grade") >= HIGH_RISK_GRADE)
        .groupBy("reg_no")
        .agg(F.max(struct("result", "grade", CATEGORY, "value")).alias("row"))
        .select("reg_no", "row.*")
    )
    nodes = ForestNodes.of(features_df.sparkSession, model.forest)
    contributions = nodes.contributions(features_df.sparkSession, col("value"))
    feature_names = lit(list(model.encoder.features))
    reasons = arrays_zip(
        contributions.alias("contribution"), feature_names.alias("feature"), "value"
    )
    top_reasons = F.slice(sort_array(reasons, asc=False), 1, count)
    merchant_cols = ("reg_no", CATEGORY, "result", "grade")
    return (
        high_risk_df.select(
            *merchant_cols, posexplode(top_reasons).alias("index", "reason")
        )
        .where(col("reason.contribution") > 0)
        .select(
            *merchant_cols,
            (col("index") + 1).alias("place"),
            "reason.feature",
            when(col("reason.feature") != CATEGORY, col("reason.value")).alias("value"),
            "reason.contribution",
        )
    )
