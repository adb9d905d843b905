"""Test rank-based tree traversal against a row-by-row reference implementation."""

import pickle
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest

from tillwatch.models.tree_paths import ForestNodes


def random_forest(num_trees, depth, num_thresholds):
    """Build unbalanced trees in preorder over features 0, 1 and 3. The first is a single leaf."""
    rng = np.random.default_rng(1)
    nodes = []
    roots = []

    def build_subtree(remaining_depth):
        node_idx = len(nodes)
        nodes.append((-1, 0.0, [node_idx, node_idx]))
        if remaining_depth and (remaining_depth > depth - 2 or rng.random() < 0.9):
            split = rng.choice([0, 1, 3]), rng.integers(num_thresholds) / num_thresholds
            nodes[node_idx] = (
                *split,
                [
                    build_subtree(remaining_depth - 1),
                    build_subtree(remaining_depth - 1),
                ],
            )
        return node_idx

    for tree_idx in range(num_trees):
        roots.append(build_subtree(depth if tree_idx else 0))
    return ForestNodes(
        np.array(roots), *map(np.array, zip(*nodes)), rng.random((len(nodes), 2))
    )


def random_rows(num_rows, num_thresholds):
    """Generate feature values on and between the split thresholds, plus some non-finite values."""
    rows = np.random.default_rng(2).integers(2 * num_thresholds, size=(num_rows, 5)) / (
        2 * num_thresholds
    )
    rows[:4] = [[np.nan], [np.inf], [-np.inf], [-0.0]]
    return rows


def path(forest, node, row):
    nodes = [node]
    while (feature := forest.feature[node]) >= 0:
        node = forest.children[node, 0 if row[feature] <= forest.threshold[node] else 1]
        nodes.append(node)
    return nodes


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("depth", "thresholds"), [(0, 1), (3, 1), (8, 31), (8, 32), (10, 900)]
)
def test_votes_match_reference_traversal(depth, thresholds):
    forest = random_forest(6, depth, thresholds)
    rows = random_rows(200, thresholds)
    totals = np.zeros((len(rows), 2))
    pickle.loads(pickle.dumps(forest)).add_votes(rows, totals)
    expected = [
        sum(forest.rates[path(forest, r, row)[-1]] for r in forest.roots)
        for row in rows
    ]
    assert np.array_equal(totals, expected)


def test_subsequent_small_batch_does_not_copy_trees():
    forest = random_forest(2, 15, 31)
    rows = random_rows(10, 31)
    totals = np.zeros((10, 2))
    forest.add_votes(rows, totals)
    assert (
        measure_peak_memory(forest.add_votes, rows, totals)
        < forest.threshold.nbytes / 4
    )


@pytest.mark.parametrize(("depth", "thresholds"), [(0, 1), (8, 31), (10, 900)])
def test_feature_contributions_sum_churn_rate_changes_along_decision_paths(
    depth, thresholds
):
    forest = random_forest(6, depth, thresholds)
    rows = random_rows(200, thresholds)
    totals = np.zeros_like(rows)
    expected = np.zeros_like(rows)
    for row, contributions in zip(rows, expected):
        for parent, child in (
            edge for r in forest.roots for edge in pairwise(path(forest, r, row))
        ):
            contributions[forest.feature[parent]] += (
                forest.churn_rate[child] - forest.churn_rate[parent]
            )
    forest.add_changes(rows, totals)
    assert totals == pytest.approx(expected, abs=1e-12)


def test_contributions_peak_memory_is_under_three_doubles_per_row_per_tree():
    forest = random_forest(100, 5, 31)
    rows = random_rows(2048, 31)
    assert measure_peak_memory(
        forest.add_changes, rows, np.zeros_like(rows)
    ) < 3 * 8 * 100 * len(rows)
