"""Test forests too large to hold in memory or serialize as one object, comparing against MLlib."""

import weakref

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tests.builders import collect_column
from tillwatch.models.encoding import FeatureEncoder
from tillwatch.models.forest import (
    PRODUCTION_FOREST,
    UNTUNED_FOREST,
    ChurnModel,
    ForestSettings,
    with_probability,
)
from tillwatch.models.lean_forest import LeanForestClassifier, LeanForestModel
from tillwatch.models.permutation import permute_features
from tillwatch.models.stored_forest import StoredForest
from tillwatch.models.training_set import TrainingSet
from tillwatch.session import checkpoint, run_concurrently, create_local_dataframe

FOREST_SETTINGS = ForestSettings(trees=6, max_depth=5)
NUM_ROWS = 300


@pytest.fixture(scope="module")
def training(spark):
    """Build a training set with four features, two of which predict a noisy label."""
    values = np.random.default_rng(1).normal(size=(NUM_ROWS, 5)).tolist()
    labelled_rows = [(int(row[0] + row[1] + row[4] > 0), row[:4]) for row in values]
    df = create_local_dataframe(
        spark, labelled_rows, "label int, features array<double>"
    ).coalesce(2)
    vectors_df = checkpoint(df.withColumn("features", array_to_vector("features")))
    return TrainingSet(
        vectors_df, FeatureEncoder(tuple("abcd"), ()), frozenset({0, 1}), NUM_ROWS
    )


def fit_mllib_forest(
    training, num_trees=FOREST_SETTINGS.trees, seed=FOREST_SETTINGS.seed
):
    params = {
        "numTrees": num_trees,
        "maxDepth": 5,
        "featureSubsetStrategy": "2",
        "seed": seed,
    }
    return LeanForestClassifier(**params).fit(training.examples())


@pytest.fixture(scope="module")
def fitted(training):
    return fit_mllib_forest(training)


def predict_probabilities(training, forest):
    return collect_column(with_probability(training.rows, forest), "result")


def test_large_forest_bypasses_mllib_save_load_and_transform(
    spark, training, fitted, tmp_path, monkeypatch
):
    expected = predict_probabilities(training, fitted)
    monkeypatch.setattr("tillwatch.models.stored_forest.NODES_PER_WRITE", 10)
    for method_name in ("save", "load", "transform"):
        monkeypatch.setattr(LeanForestModel, method_name, None)
    model = FOREST_SETTINGS.fit(training)
    model.save(spark, str(tmp_path))
    for forest in (model.forest, ChurnModel.load(spark, str(tmp_path)).forest):
        assert predict_probabilities(training, forest) == expected
        assert forest.importances == fitted.featureImportances.toArray().tolist()


def test_scoring_broadcasts_trees_in_size_limited_groups(
    spark, training, fitted, monkeypatch
):
    monkeypatch.setattr("tillwatch.models.tree_paths.MAX_NODES", 100)
    monkeypatch.setattr("tillwatch.models.tree_paths._ROWS_PER_BLOCK", 64)
    forest = StoredForest.of(spark, fitted)
    assert predict_probabilities(training, forest) == predict_probabilities(
        training, fitted
    )
    group_sizes = [len(broadcast.value[1]) for broadcast in forest._shared.values()]
    assert max(group_sizes) <= 100 < sum(group_sizes) == fitted.totalNumNodes


def test_loads_forest_saved_by_mllib(spark, training, fitted, tmp_path):
    fitted.save(f"{tmp_path}/forest")
    loaded = StoredForest.load(spark, f"{tmp_path}/forest")
    assert predict_probabilities(training, loaded) == predict_probabilities(
        training, fitted
    )


def test_only_forests_that_scale_with_row_count_are_fitted_in_parts():
    assert PRODUCTION_FOREST.parts(10**9) == [PRODUCTION_FOREST]
    assert UNTUNED_FOREST.parts(90_000) == [UNTUNED_FOREST]
    parts = UNTUNED_FOREST.parts(900_000)
    assert (
        sum(part.trees for part in parts) == 100
        and max(part.trees for part in parts) == 10
    )
    assert len({part.seed for part in parts}) == len(parts)
    assert {part.max_depth for part in parts} == {30}


def test_forest_fitted_in_parts_averages_all_trees(training, monkeypatch):
    monkeypatch.setattr("tillwatch.models.forest.NODES_PER_FIT", 3 * 64)
    forest = FOREST_SETTINGS.fit(training).forest
    parts = [
        fit_mllib_forest(training, part.trees, part.seed)
        for part in FOREST_SETTINGS.parts(NUM_ROWS)
    ]
    assert len(parts) == 2 and len(forest.tree_sizes) == FOREST_SETTINGS.trees
    expected = np.mean(
        [predict_probabilities(training, part) for part in parts], axis=0
    )
    assert predict_probabilities(training, forest) == pytest.approx(expected, abs=1e-12)
    expected_importances = np.mean(
        [part.featureImportances.toArray() for part in parts], axis=0
    )
    assert forest.importances == pytest.approx(expected_importances)


def test_memory_heavy_fits_run_sequentially_and_release_driver_memory(
    spark, training, monkeypatch
):
    monkeypatch.setattr("tillwatch.models.forest._BYTES_PER_NODE", 1 << 40)
    events = []
    java_refs = []
    original_fit = LeanForestClassifier.fit

    def spy_fit(estimator, df):
        events.append("start")
        model = original_fit(estimator, df)
        java_refs.append(weakref.ref(model._java_obj))
        events.append("end")
        return model

    monkeypatch.setattr(LeanForestClassifier, "fit", spy_fit)
    models = run_concurrently(spark, [lambda: FOREST_SETTINGS.fit(training)] * 2)
    assert events == ["start", "end"] * len(models)
    assert [ref() is None for ref in java_refs] == [True, True]


def test_batched_permutation_scoring_matches_per_row_scoring(
    spark, training, fitted, monkeypatch
):
    monkeypatch.setattr("tillwatch.models.tree_paths.MAX_NODES", 150)
    batched_df = permute_features(
        training.rows, 4, 2, 1, StoredForest.of(spark, fitted)
    )
    per_row_df = with_probability(permute_features(training.rows, 4, 2, 1), fitted)
    assert sorted(batched_df.collect()) == sorted(per_row_df.drop("features").collect())
