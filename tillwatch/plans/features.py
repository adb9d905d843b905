"""Model feature tables and their summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.models.encoding import FeatureEncoder
from tillwatch.operators import merchants, statistics
from tillwatch.operators.features import FEATURES, NUMERIC_FEATURES
from tillwatch.plans.inputs import Inputs, Source


def scoring_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the key and 56 features for monthly batch scoring, with missing values filled with 0.

    The join fans out: a profile appears once per categorised register entry of its merchant.
    """
    return Inputs(spark, source).scoring_features()


def active_scoring_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return scoring features for active merchants, leaving missing raw measures null."""
    inputs = Inputs(spark, source)
    return inputs.active_features(inputs.table("profile_score"))


def feature_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Return training and scoring features as 56-element arrays for external tools.

    Categories are indexed once over the full register, so codes are consistent across both sets.
    """
    inputs = Inputs(spark, source)
    category_index_df = merchants.build_category_index(
        inputs.categorised_entries()
    ).orderBy("category_code")
    encoder = FeatureEncoder(
        FEATURES, tuple(row.cd_lv2_nm for row in category_index_df.collect())
    )
    train_df = inputs.training_features().withColumn("dataset", lit("train"))
    score_df = inputs.scoring_features().withColumn("dataset", lit("score"))
    return train_df.unionByName(score_df, allowMissingColumns=True).select(
        "dataset", "reg_no", "label", encoder.values().alias("features")
    )


def feature_summary_by_label(spark: SparkSession, source: Source) -> DataFrame:
    """Each numeric feature's mean, deviation, extremes and median for churned and retained rows."""
    return statistics.summarize_by_label(
        Inputs(spark, source).numeric_features(), NUMERIC_FEATURES
    )


def feature_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate the numeric features and the label pairwise to detect redundancy and leakage."""
    features_df = Inputs(spark, source).numeric_features()
    return statistics.compute_pairwise_correlation(features_df, features_df.columns)
