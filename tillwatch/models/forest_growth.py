"""Distributed random forest training for large datasets.

MLlib shuffles a statistics object per node from every partition, even though most nodes in a deep
tree hold few rows. Here, only the large nodes at the top of each tree are split that way, level by
level, using packed histograms. The rows of all small nodes are then shuffled once, and each subtree
is built locally within a task. Both strategies produce the same split for a given node.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwatch.models.binning import MAX_BINS, BinnedRows
from tillwatch.models.stored_forest import StoredForest
from tillwatch.models.training_set import TrainingSet
from tillwatch.models.tree_splits import (
    NODE_DTYPE,
    SPLIT_DTYPE,
    ForestSampler,
    TreeTraversal,
    find_best_splits,
    get_node_depths,
    make_leaves,
    take_unchecked,
    prune_tree,
    with_splits,
)

# Maximum number of rows in a node whose subtree is built within a single task.
ROWS_PER_BRANCH = 65_536

# Shuffling this many rows costs about as much as one partition's histograms per potential node.
_MIN_ROWS_PER_HISTOGRAM = 4

_NODES_PER_GROUP = 512
_BYTES_PER_TASK = 64 << 20


def grow_forest(
    training: TrainingSet, trees: int, max_depth: int, tried: int, seed: int
) -> StoredForest:
    """Train each tree on a bootstrap sample of all rows, evaluating ``tried`` features per node."""
    sc = training.rows.sparkSession.sparkContext
    binned = BinnedRows.of(training)
    num_partitions = binned.blocks.rdd.getNumPartitions()
    max_subtree_rows = min(ROWS_PER_BRANCH, math.ceil(binned.size / num_partitions))
    sampler = ForestSampler(seed, len(binned.edges), tried)
    state = _GrowthState(
        sampler, max_depth, num_partitions, max_subtree_rows, _NODES_PER_GROUP
    )

    partial_trees = [make_leaves([1], 0)] * trees
    # Always run one level, since root label counts are needed even if max_depth is 0.
    for depth in range(max(1, max_depth)):
        active_trees = {
            tree_id: top_nodes
            for tree_id, top_nodes in enumerate(partial_trees)
            if state.large(top_nodes, depth).any()
        }
        if not active_trees:
            break
        level_state = replace(state, tops=sc.broadcast(active_trees), depth=depth)
        for tree_id, splits in level_state.splits_of_large_nodes(binned.blocks).items():
            partial_trees[tree_id] = with_splits(
                partial_trees[tree_id],
                state.large(partial_trees[tree_id], depth),
                splits,
            )
        level_state.tops.destroy()

    subtree_state = replace(
        state, tops=sc.broadcast(dict(enumerate(partial_trees))), edges=binned.edges
    )
    shuffle_bytes = sum(
        top_nodes["labels"][state.small(top_nodes)].sum() for top_nodes in partial_trees
    ) * len(binned.edges)
    num_tasks = max(sc.defaultParallelism, math.ceil(shuffle_bytes / _BYTES_PER_TASK))
    nodes_df = subtree_state.whole_trees(binned.blocks, trees, num_tasks)
    forest = StoredForest.from_nodes(nodes_df, len(binned.edges), max_depth)
    subtree_state.tops.destroy()
    return forest


@dataclass(frozen=True)
class _GrowthState:
    """Training state sent to tasks: settings and the partial trees (``tops``) down to ``depth``."""

    draws: ForestSampler
    max_depth: int
    partitions: int
    branch_rows: int
    group_nodes: int
    tops: Broadcast | None = None
    depth: int = 0
    edges: np.ndarray | None = None

    def small(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of splittable nodes whose rows are cheaper to shuffle than to aggregate."""
        remaining_depth = self.max_depth - get_node_depths(nodes)
        max_rows = np.minimum(
            self.branch_rows,
            _MIN_ROWS_PER_HISTOGRAM * self.partitions * 2.0**remaining_depth,
        )
        within_limit = nodes["labels"][:, 0] + nodes["labels"][:, 1] <= max_rows
        return (
            within_limit
            & _is_impure(nodes)
            & (remaining_depth > 0)
            & (nodes["feature"] < 0)
        )

    def large(self, nodes: np.ndarray, depth: int) -> np.ndarray:
        """Return a mask of nodes at ``depth`` to split using histograms from all partitions."""
        return (
            (get_node_depths(nodes) == depth)
            & (_is_impure(nodes) | (depth == 0))
            & ~self.small(nodes)
        )

    def splits_of_large_nodes(self, blocks_df: DataFrame) -> dict[int, np.ndarray]:
        """Return the best split for each large node at the current depth, keyed by tree id."""
        splits_df = (
            blocks_df.mapInArrow(self._count, "tree long, first long, cells binary")
            .repartition(min(self.partitions, 1 + 2**self.depth // 8), "tree", "first")
            .groupBy("tree", "first")
            .applyInArrow(
                lambda group: self._choose(group),
                "tree long, first long, splits binary",
            )
        )
        splits_by_tree = defaultdict(list)
        for row in sorted(splits_df.collect()):
            splits_by_tree[row.tree].append(np.frombuffer(row.splits, SPLIT_DTYPE))
        return {
            tree_id: np.concatenate(chunks)
            for tree_id, chunks in splits_by_tree.items()
        }

    def whole_trees(
        self, blocks_df: DataFrame, num_trees: int, num_tasks: int
    ) -> DataFrame:
        """Build the subtrees of small nodes and merge them with the partial trees into a node table."""
        bundle_schema = (
            "tree long, bundle long, rows binary, weight binary, node binary"
        )
        subtrees_df = (
            blocks_df.mapInArrow(self._deal, bundle_schema)
            .repartition(num_tasks, "tree", "bundle")
            .groupBy("tree", "bundle")
            .applyInArrow(
                lambda group: self._branches(group), "tree long, nodes binary"
            )
        )
        placeholders_df = blocks_df.sparkSession.range(0, num_trees, 1, 1).select(
            "id", lit(b"")
        )
        node_schema = (
            "tree int, id int, left int, right int, feature int, "
            "threshold double, stayed double, churned double, gain double"
        )
        by_tree = (
            subtrees_df.union(placeholders_df)
            .repartition(min(num_trees, num_tasks), "tree")
            .groupBy("tree")
        )
        return by_tree.applyInArrow(lambda group: self._node_table(group), node_schema)

    def _walks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray, TreeTraversal]]:
        """For each block and tree, route the bootstrap sample to the partial tree's leaves."""
        for block in (row for batch in batches for row in batch.to_pylist()):
            rows = np.frombuffer(block["rows"], "u1").reshape(-1, self.draws.width + 1)
            # Use column-major layout because large nodes read a few features across many rows.
            column_major = np.asfortranarray(rows)
            for tree_id, top_nodes in self.tops.value.items():
                weights = self.draws.times_drawn(tree_id, block["block"], len(rows))
                yield rows, tree_id, top_nodes, TreeTraversal.through(
                    top_nodes, column_major, weights
                )

    def _count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tree_id, top_nodes, traversal in self._walks(batches):
            is_large = self.large(top_nodes, self.depth)
            features = self.draws.features(tree_id, top_nodes["path"][is_large])
            histograms = traversal.within(is_large).histograms(is_large, features)
            group_starts = np.arange(0, len(features), self.group_nodes)
            groups = np.split(histograms, group_starts[1:], axis=-1)
            packed = [_pack_histograms(group) for group in groups]
            yield pa.record_batch(
                {
                    "tree": [tree_id] * len(group_starts),
                    "first": group_starts,
                    "cells": packed,
                }
            )

    def _choose(self, group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        group_start = group["first"][0].as_py()
        top_nodes = self.tops.value[tree_id]
        paths = top_nodes["path"][self.large(top_nodes, self.depth)][
            group_start : group_start + self.group_nodes
        ]
        histograms = np.zeros((self.draws.tried, len(paths), 2, MAX_BINS))
        for buffer in (value.as_buffer() for value in group["cells"]):
            histograms += np.frombuffer(
                buffer, f"u{buffer.size // histograms.size}"
            ).reshape(histograms.shape)
        splits = find_best_splits(
            np.moveaxis(histograms, 1, -1), self.draws.features(tree_id, paths)
        )
        if self.depth == self.max_depth:
            splits["feature"] = -1
        return pa.table(
            {"tree": [tree_id], "first": [group_start], "splits": [splits.tobytes()]}
        )

    def _deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack the rows of small nodes into shuffle bundles of under twice ``branch_rows`` rows.

        A node never spans bundles. Each row carries its ``node`` index; the indices are sorted, so
        they compress very well.
        """
        for rows, tree_id, top_nodes, traversal in self._walks(batches):
            is_small = self.small(top_nodes)
            node_sizes = top_nodes["labels"].sum(axis=1) * is_small
            traversal = traversal.within(is_small)
            bundle_ids = ((node_sizes.cumsum() - node_sizes) // self.branch_rows).take(
                traversal.node
            )
            if not len(bundle_ids):
                continue
            boundaries = np.flatnonzero(np.diff(bundle_ids)) + 1
            selected_rows = rows.take(
                traversal.start // traversal.rows.strides[0], axis=0
            )
            yield pa.record_batch(
                {
                    "tree": [tree_id] * (len(boundaries) + 1),
                    "bundle": bundle_ids[[0, *boundaries]],
                    "rows": _to_binary_array(selected_rows, boundaries),
                    "weight": _to_binary_array(traversal.weight, boundaries),
                    "node": _to_binary_array(traversal.node.astype("i4"), boundaries),
                }
            )

    def _branches(self, group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        top_nodes = self.tops.value[tree_id]
        weights = _from_binary_array(group["weight"], "u1")
        rows = _from_binary_array(group["rows"], "u1").reshape(len(weights), -1)
        row_offsets = np.arange(0, rows.size, rows.shape[1])
        node_indices = _from_binary_array(group["node"], "i4")
        has_rows = np.bincount(node_indices, minlength=len(top_nodes)) > 0
        traversal = TreeTraversal(
            rows,
            row_offsets,
            weights,
            take_unchecked(has_rows.cumsum() - 1, node_indices),
        )
        nodes = make_leaves(top_nodes["path"][has_rows], top_nodes["labels"][has_rows])
        is_active = np.ones(len(nodes), bool)
        while is_active.any():
            features = self.draws.features(tree_id, nodes["path"][is_active])
            num_existing = len(nodes)
            traversal = traversal.within(is_active)
            splits = find_best_splits(
                traversal.histograms(is_active, features), features
            )
            nodes = with_splits(nodes, is_active, splits)
            traversal = traversal.down(nodes, 1)
            is_active = _is_impure(nodes) & (get_node_depths(nodes) < self.max_depth)
            is_active[:num_existing] = False
        return pa.table({"tree": [tree_id], "nodes": [nodes.tobytes()]})

    def _node_table(self, group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        top_nodes = self.tops.value[tree_id]
        nodes = prune_tree(
            np.concatenate(
                [
                    top_nodes[~self.small(top_nodes)],
                    _from_binary_array(group["nodes"], NODE_DTYPE),
                ]
            )
        )
        path = nodes["path"].copy()
        feature = nodes["feature"].copy()
        left, right = (
            np.where(feature < 0, -1, path.searchsorted(2 * path + k)) for k in (0, 1)
        )
        stayed, churned = nodes["labels"].T.astype(float)
        impurity = 2 * stayed * churned / np.maximum(stayed + churned, 1)
        return pa.table(
            {
                "tree": np.full(len(nodes), tree_id, "i4"),
                "id": np.arange(len(nodes), dtype="i4"),
                "left": left.astype("i4"),
                "right": right.astype("i4"),
                "feature": feature,
                "threshold": np.where(
                    feature < 0, 0, self.edges[feature, nodes["cut"]]
                ),
                "stayed": stayed,
                "churned": churned,
                "gain": np.where(
                    feature < 0, 0, impurity - impurity[left] - impurity[right]
                ),
            }
        )


def _pack_histograms(histograms: np.ndarray) -> bytes:
    """Serialize counts using the smallest dtype, in their original layout (grouped by node)."""
    counts = np.moveaxis(histograms, -1, 1)
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def _is_impure(nodes: np.ndarray) -> np.ndarray:
    return (nodes["labels"][:, 0] > 0) & (nodes["labels"][:, 1] > 0)


def _to_binary_array(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``values``, split before each boundary index."""
    offsets = np.array([0, *boundaries, len(values)]) * (values.nbytes // len(values))
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(boundaries) + 1, buffers)


def _from_binary_array(chunks: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(chunks.to_pylist()), dtype)
