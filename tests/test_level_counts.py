"""Test how much data a task reads and copies when counting rows for one tree level."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tillwatch.models.binning import MAX_BINS
from tillwatch.models.forest_growth import _GrowthState
from tillwatch.models.tree_splits import (
    NODE_DTYPE,
    SPLIT_DTYPE,
    ForestSampler,
    TreeTraversal,
    get_node_depths,
    make_leaves,
    with_splits,
)

DRAWS = ForestSampler(seed=1, width=4, tried=2)
ROWS = (
    np.random.default_rng(1).integers([MAX_BINS] * 4 + [2], size=(2000, 5)).astype("u1")
)
BLOCKS = [pa.record_batch({"block": [0], "rows": [ROWS.tobytes()]})]


def random_partial_tree(depth):
    """Build a tree with random splits, where some branches stop before `depth`."""
    rng = np.random.default_rng(depth)
    tree = make_leaves([1], 0)
    for level in range(depth):
        splits = np.ones(np.count_nonzero(get_node_depths(tree) == level), SPLIT_DTYPE)
        splits["feature"][1:] = rng.integers(-1, 4, len(splits) - 1)
        splits["cut"] = rng.integers(8, 24, len(splits))
        tree = with_splits(tree, get_node_depths(tree) == level, splits)
    return tree


def route_to_node(row, tree):
    node_index = 0
    while tree[node_index]["feature"] >= 0:
        node_index = tree[node_index]["left"] + (
            row[tree[node_index]["feature"]] > tree[node_index]["cut"]
        )
    return node_index


@pytest.fixture
def levels_walked(monkeypatch):
    """Record the number of levels descended by each row-by-row traversal."""
    recorded_levels = []
    original_down = TreeTraversal.down

    def spy_down(traversal, nodes, levels):
        recorded_levels.append(levels)
        return original_down(traversal, nodes, levels)

    monkeypatch.setattr(TreeTraversal, "down", spy_down)
    return recorded_levels


@pytest.mark.parametrize("depth", [0, 1, 2, 5, 6, 11])
def test_traversal_routes_sampled_rows_to_partial_tree_leaves(depth):
    tree = random_partial_tree(depth)
    weights = DRAWS.times_drawn(0, 0, len(ROWS))
    traversal = TreeTraversal.through(tree, np.asfortranarray(ROWS), weights)
    assert traversal.node.tolist() == [
        route_to_node(row, tree) for row in ROWS[weights > 0]
    ]
    assert traversal.weight.tolist() == weights[weights > 0].tolist()


def test_level_count_skips_row_by_row_traversal_of_upper_levels(levels_walked):
    broadcast_stub = SimpleNamespace(value={0: random_partial_tree(8)})
    state = _GrowthState(
        DRAWS,
        14,
        partitions=1,
        branch_rows=1,
        group_nodes=512,
        tops=broadcast_stub,
        depth=8,
    )
    assert len(list(state._count(BLOCKS))) == 1
    assert levels_walked == [3]


def test_subtrees_grow_without_retraversing_partial_tree(levels_walked):
    tree = random_partial_tree(8)
    broadcast_stub = SimpleNamespace(value={0: tree})
    state = _GrowthState(
        DRAWS, 10, partitions=1, branch_rows=20, group_nodes=512, tops=broadcast_stub
    )
    (routed_batch,) = state._deal(BLOCKS)
    levels_walked.clear()
    subtrees = [
        state._branches(pa.table(routed_batch.slice(i, 1)))
        for i in range(len(routed_batch))
    ]
    assert len(subtrees) > 1 and set(levels_walked) == {1}

    expected = np.zeros((len(tree), 2), int)
    for row, weight in zip(ROWS, DRAWS.times_drawn(0, 0, len(ROWS))):
        expected[route_to_node(row, tree), row[-1]] += weight
    nodes = np.frombuffer(
        b"".join(pa.concat_tables(subtrees)["nodes"].to_pylist()), NODE_DTYPE
    )
    subtree_roots = np.sort(nodes[np.isin(nodes["path"], tree["path"])], order="path")
    assert subtree_roots["labels"].tolist() == expected[expected.any(axis=1)].tolist()
