"""Test forest training for large datasets against MLlib and direct calculation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import collect_column
from tillwatch.models.binning import BinnedRows
from tillwatch.models.encoding import FeatureEncoder
from tillwatch.models.forest import ForestSettings, with_probability
from tillwatch.models.forest_growth import grow_forest
from tillwatch.models.lean_forest import LeanForestClassifier
from tillwatch.models.training_set import TrainingSet
from tillwatch.models.tree_splits import ForestSampler
from tillwatch.session import checkpoint, create_local_dataframe


def make_training_set(spark, values, labels):
    labelled_rows = zip(
        np.asarray(labels, int).tolist(), np.asarray(values, float).tolist()
    )
    df = create_local_dataframe(
        spark, labelled_rows, "label int, features array<double>"
    ).coalesce(2)
    vectors_df = checkpoint(df.withColumn("features", array_to_vector("features")))
    return TrainingSet(
        vectors_df, FeatureEncoder(tuple("abcd"), ()), frozenset({0, 1}), len(values)
    )


def times_drawn(training, sampler, tree):
    partition_sizes = np.bincount(
        collect_column(training.rows.select(spark_partition_id().alias("p")), "p")
    )
    return np.concatenate(
        [sampler.times_drawn(tree, *block) for block in enumerate(partition_sizes)]
    )


@pytest.fixture(scope="module")
def noisy(spark):
    """Build a dataset with four low-cardinality features, two of which predict a noisy label."""
    values = np.random.default_rng(1).integers(20, size=(3000, 5))
    labels = values[:, 0] + values[:, 1] + 3 * values[:, 4] > 50
    return values[:, :4], labels, make_training_set(spark, values[:, :4], labels)


def test_large_training_set_is_fitted_without_mllib(spark, monkeypatch):
    monkeypatch.setattr(LeanForestClassifier, "fit", None)
    values = np.random.default_rng(1).normal(size=(25_000, 4))
    model = ForestSettings(trees=8, max_depth=3).fit(
        make_training_set(spark, values, values[:, 2] > 0)
    )
    assert model.ranked_importances()[0][0] == "c"
    root_counts = collect_column(
        model.forest.nodes.where("id = 0"), col("stayed") + col("churned")
    )
    assert root_counts == pytest.approx([len(values)] * 8, rel=0.03)


def test_tree_using_all_features_matches_mllib_on_same_bootstrap_sample(spark, noisy):
    values, labels, training = noisy
    forest = grow_forest(training, trees=1, max_depth=4, tried=4, seed=1)
    sampled_indices = np.repeat(
        np.arange(len(values)), times_drawn(training, ForestSampler(1, 4, 4), 0)
    )
    sample = make_training_set(spark, values[sampled_indices], labels[sampled_indices])
    mllib_tree = DecisionTreeClassifier(maxDepth=4).fit(sample.examples())
    actual, expected = (
        collect_column(with_probability(sample.rows, m), "result")
        for m in (forest, mllib_tree)
    )
    assert actual == pytest.approx(expected, abs=1e-12)
    assert forest.tree_sizes == [mllib_tree.numNodes]
    assert forest.importances == pytest.approx(mllib_tree.featureImportances.toArray())


def test_every_node_has_correct_label_counts_and_best_candidate_split(noisy):
    values, labels, training = noisy
    forest = grow_forest(training, trees=2, max_depth=30, tried=2, seed=5)
    sampler = ForestSampler(5, 4, 2)
    nodes = {(node.tree, node.id): node for node in forest.nodes.collect()}
    assert len(nodes) == sum(forest.tree_sizes) > 1000

    def split_impurity(indices, left_mask):
        child_labels = (
            labels[indices[mask]] for mask in (left_mask, ~left_mask) if mask.any()
        )
        return sum(len(child) * child.var() for child in child_labels)

    def check_subtree(tree, node_id, path, indices):
        node = nodes.pop((tree, node_id))
        assert (node.stayed, node.churned) == (
            (~labels[indices]).sum(),
            labels[indices].sum(),
        )
        if node.feature >= 0:
            (candidates,) = sampler.features(tree, np.array([path]))
            min_impurity = min(
                split_impurity(indices, values[indices, f] <= v)
                for f in candidates
                for v in range(20)
            )
            left_mask = values[indices, node.feature] <= node.threshold
            assert node.feature in candidates and split_impurity(
                indices, left_mask
            ) == pytest.approx(min_impurity)
            check_subtree(tree, node.left, 2 * path, indices[left_mask])
            check_subtree(tree, node.right, 2 * path + 1, indices[~left_mask])

    for tree in range(2):
        check_subtree(
            tree,
            0,
            1,
            np.repeat(np.arange(len(values)), times_drawn(training, sampler, tree)),
        )
    assert not nodes


def test_subtree_and_level_wise_training_produce_same_forest(
    noisy, configure, monkeypatch
):
    by_subtree = grow_forest(noisy[2], trees=3, max_depth=7, tried=2, seed=1)
    monkeypatch.setattr("tillwatch.models.forest_growth.ROWS_PER_BRANCH", 1)
    monkeypatch.setattr("tillwatch.models.forest_growth._NODES_PER_GROUP", 5)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    by_level = grow_forest(noisy[2], trees=3, max_depth=7, tried=2, seed=1)
    assert sorted(by_subtree.nodes.collect()) == sorted(by_level.nodes.collect())
    assert by_subtree.importances == by_level.importances


def test_rows_and_features_are_sampled_uniformly_and_independently():
    sampler = ForestSampler(seed=1, width=56, tried=7)
    weights = np.array(
        [sampler.times_drawn(*key, 100_000) for key in [(0, 0), (0, 1), (1, 0)]]
    )
    assert weights.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert np.cov(weights) == pytest.approx(np.eye(3), abs=0.03)
    features = sampler.features(0, np.arange(1, 40_001))
    assert np.diff(np.sort(features)).all()
    assert np.bincount(features.ravel()) == pytest.approx(5000, rel=0.06)
    assert (features != sampler.features(1, np.arange(1, 40_001))).mean() > 0.97


def test_bins_have_equal_frequency_and_isolate_rare_values(spark):
    values = np.random.default_rng(1).lognormal(size=(6400, 4))
    values[:, 1], values[:, 2], values[:3200, 3] = 7, np.arange(6400) == 9, 0
    binned = BinnedRows.of(make_training_set(spark, values, np.zeros(6400)))
    rows = np.frombuffer(b"".join(collect_column(binned.blocks, "rows")), "u1").reshape(
        -1, 5
    )
    continuous, constant, rare, half_zero = (
        np.bincount(bins).tolist() for bins in rows.T[:4]
    )
    assert continuous == pytest.approx([200] * 32, abs=10)
    assert (constant, rare, half_zero[0], len(half_zero)) == (
        [6400],
        [6399, 1],
        3200,
        32,
    )


def test_zero_depth_or_single_class_yields_root_only_trees(noisy):
    _, labels, training = noisy
    zero_depth = grow_forest(training, trees=2, max_depth=0, tried=2, seed=1)
    single_class = grow_forest(
        training.where(col("label") == 1), trees=2, max_depth=5, tried=2, seed=1
    )
    for forest, rate in [(zero_depth, labels.mean()), (single_class, 1)]:
        assert (forest.tree_sizes, forest.importances) == ([1, 1], [0] * 4)
        (probability,) = set(
            collect_column(with_probability(training.rows, forest), "result")
        )
        assert probability == pytest.approx(rate, abs=0.03)


def test_binning_rejects_empty_input_and_nan_values(spark, noisy):
    with pytest.raises(ValueError, match="no rows"):
        BinnedRows.of(replace(noisy[2], rows=noisy[2].rows.where("label > 1")))
    with pytest.raises(Exception, match="NaN or infinite"):
        BinnedRows.of(make_training_set(spark, [[0, 1, np.nan, 2]], [1]))
