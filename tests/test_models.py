"""Test the random forest and other models using synthetic signal data and direct calculations."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, greatest, lit, spark_partition_id

from tests.builders import collect_column
from tillwatch.models import permutation, reasons
from tillwatch.models.forest import ChurnModel, ForestSettings
from tillwatch.models.training_set import TrainingSet, repartition_deterministically
from tillwatch.models.tree_paths import ForestNodes
from tillwatch.operators.features import NUMERIC_FEATURES, month_total_columns
from tillwatch.session import checkpoint, create_local_dataframe

SMALL_FOREST_SETTINGS = ForestSettings(trees=20, max_depth=7)
SIGNAL_FEATURE = "wk2_amt_diff"


@pytest.fixture(scope="module")
def planted(spark):
    """Return random features where a merchant churns exactly when SIGNAL_FEATURE is negative."""
    values = (
        np.random.default_rng(1).normal(0.4, 1, (800, len(NUMERIC_FEATURES))).tolist()
    )
    signal_idx = NUMERIC_FEATURES.index(SIGNAL_FEATURE)
    rows = [
        (str(i), int(row[signal_idx] < 0), "가나다"[i % 3], *row)
        for i, row in enumerate(values)
    ]
    feature_ddl = ", ".join(f"{name} double" for name in NUMERIC_FEATURES)
    return checkpoint(
        create_local_dataframe(
            spark, rows, f"reg_no string, label int, cd_lv2_nm string, {feature_ddl}"
        )
    )


@pytest.fixture(scope="module")
def model(planted):
    return SMALL_FOREST_SETTINGS.fit(TrainingSet.whole(planted))


@pytest.fixture(scope="module")
def with_splits(planted):
    return TrainingSet.with_splits(planted, seed=1, count=2)


def collect_scores(model, df):
    return dict(model.score(df).select("reg_no", "result").collect())


def test_features_per_node_are_rounded_down():
    counts = [
        ForestSettings(max_features=strategy).features_per_node(56)
        for strategy in ("auto", "sqrt", "log2")
    ]
    assert counts == [7, 7, 5]
    with pytest.raises(ValueError, match="max_features"):
        ForestSettings(max_features="half")


def test_signal_feature_has_highest_importance(model):
    ranked = model.ranked_importances()
    assert len(ranked) == 56 and ranked[0][0] == SIGNAL_FEATURE
    assert sum(importance for _, importance in ranked) == pytest.approx(1)


def test_fit_is_independent_of_row_order_partitioning_and_splits(
    planted, model, with_splits
):
    repartitioned = TrainingSet.whole(
        planted.repartition(5).sortWithinPartitions("sd_amt")
    )
    for training_set in (repartitioned, with_splits):
        assert collect_scores(
            SMALL_FOREST_SETTINGS.fit(training_set), planted
        ) == collect_scores(model, planted)


def test_repartition_preserves_duplicates_and_avoids_skew(spark):
    df = spark.range(60_000).select(greatest("id", lit(20_000)).alias("key"))
    repartitioned_df = repartition_deterministically(df, ["key"], size=60_000)
    assert sorted(collect_column(repartitioned_df, "key")) == collect_column(df, "key")
    assert (
        max(
            collect_column(
                repartitioned_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        < 10_000
    )


def test_loaded_model_resolves_columns_by_name_and_handles_unseen_categories(
    spark, planted, model, tmp_path
):
    ForestSettings(trees=2, max_depth=1).fit(TrainingSet.whole(planted)).save(
        spark, str(tmp_path)
    )
    model.save(spark, str(tmp_path))
    df = planted.replace("다", "new", "cd_lv2_nm").withColumn("sd_amt", lit(0.0))
    reordered_df = df.select(df.columns[::-1]).withColumn(
        "sd_amt", lit(None).cast("double")
    )
    assert collect_scores(
        ChurnModel.load(spark, str(tmp_path)), reordered_df
    ) == collect_scores(model, df)


def test_load_rejects_partially_saved_model(spark, model, tmp_path):
    model.forest.save(f"{tmp_path}/forest-000001-unfinished")
    with pytest.raises(FileNotFoundError, match="no complete churn model"):
        ChurnModel.load(spark, str(tmp_path))


def test_single_class_data_fits_without_splits_but_fails_label_validation(planted):
    training_set = TrainingSet.whole(planted.where("label = 0"))
    model = SMALL_FOREST_SETTINGS.fit(training_set)
    assert set(collect_scores(model, planted).values()) == {0.0}
    assert {importance for _, importance in model.ranked_importances()} == {0.0}
    with pytest.raises(ValueError, match="both churned and retained"):
        training_set.require_both_labels()


def test_permute_features_changes_one_feature_at_a_time(spark, as_if_large):
    values = array("id", col("id") + 1000, col("id") + 2000).cast("array<double>")
    df = spark.range(60).select("id", array_to_vector(values)).toDF("label", "features")
    permuted_rows = sorted(permutation.permute_features(df, 3, 2, seed=1).collect())
    source_ids = np.reshape(
        [row.features.toArray() % 1000 for row in permuted_rows], (3, 2, 60, 3)
    )
    assert (np.sort(source_ids, axis=2) == np.arange(60)[:, None]).all()
    assert (
        (source_ids != np.arange(60)[:, None]).any(axis=2) == np.eye(3)[:, None]
    ).all()
    assert (source_ids[0, 0] != source_ids[0, 1]).any()


def test_only_signal_feature_has_high_permutation_importance(planted):
    training_set = TrainingSet.with_holdout(
        planted.withColumn("sd_amt", lit(1.0)), seed=1
    )
    rows = (
        permutation.compute_permutation_importance(
            training_set, SMALL_FOREST_SETTINGS, shuffles=3
        )
        .orderBy("place")
        .collect()
    )
    assert (
        rows == sorted(rows, key=lambda row: (-row.auc_loss, row.feature))
        and len(rows) == 56
    )
    assert (
        rows[0].feature == SIGNAL_FEATURE
        and rows[0].auc_loss > 0.3 > 0.05 > rows[1].auc_loss
    )
    assert {row.feature: row.auc_loss for row in rows}["sd_amt"] == 0
    for row in rows:
        assert row.test_merchants == 240 and len(row.shuffled_aucs) == 3
        assert row.auc_loss == pytest.approx(row.base_auc - np.mean(row.shuffled_aucs))


def test_forest_nodes_rejects_forest_too_large_to_broadcast(spark, model, monkeypatch):
    monkeypatch.setattr("tillwatch.models.tree_paths.MAX_NODES", 10)
    with pytest.raises(ValueError, match="too large"):
        ForestNodes.of(spark, model.forest)


def test_base_rate_plus_contributions_equals_probability(spark, planted, model):
    nodes = ForestNodes.of(spark, model.forest)
    scored_df = model.score(planted).select(
        "result", nodes.contributions(spark, model.encoder.values())
    )
    base_rate = nodes.churn_rate[nodes.roots].mean()
    assert all(
        base_rate + sum(contributions) == pytest.approx(score)
        for score, contributions in scored_df.collect()
    )


def test_signal_feature_is_top_reason_for_high_risk_merchants(planted, model):
    rows = reasons.get_top_reasons(planted.union(planted), model, count=3).collect()
    high_risk_keys = {
        key for key, score in collect_scores(model, planted).items() if score >= 0.35
    }
    assert sorted((r.reg_no, r.place) for r in rows) == sorted(
        (key, rank) for key in high_risk_keys for rank in (1, 2, 3)
    )

    # MLlib splits only at bin boundaries, so the signal cannot separate merchants in the bin around 0.
    negative_signals = dict(
        planted.where(col(SIGNAL_FEATURE) < -0.1)
        .select("reg_no", SIGNAL_FEATURE)
        .collect()
    )
    top_reasons = {
        r.reg_no: (r.feature, r.value)
        for r in rows
        if r.place == 1 and r.reg_no in negative_signals
    }
    assert top_reasons and top_reasons == {
        key: (SIGNAL_FEATURE, negative_signals[key]) for key in top_reasons
    }
