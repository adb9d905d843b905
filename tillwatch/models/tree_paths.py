"""Traverse a forest's trees to compute votes and per-feature contributions.

Every node stores the churn rate of the training rows that reached it. A size-checked subset of the
node table is broadcast, and rows traverse it in batches using NumPy.
"""

from __future__ import annotations

from collections import deque
from functools import cached_property
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tillwatch.models.tree_routes import RoutingTable
from tillwatch.models.tree_splits import take_unchecked

if TYPE_CHECKING:
    from tillwatch.models.stored_forest import StoredForest

# About 140 MB of nodes, enough for any 100 trees of depth 14.
MAX_NODES = 4_000_000

# Sized so that one block of rows and one tree fit in the CPU cache.
_ROWS_PER_BLOCK = 2048


class _NodeArrays(NamedTuple):
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    rates: np.ndarray


class ForestNodes(_NodeArrays):
    """The nodes of a group of trees as flat arrays, with each node's stay and churn ``rates``.

    For a leaf, ``feature`` is -1 and both ``children`` point to the leaf itself.
    """

    @classmethod
    def of(cls, spark: SparkSession, forest: StoredForest) -> ForestNodes:
        """Collect all nodes of a forest, raising ``ValueError`` if there are over ``MAX_NODES``."""
        if sum(forest.tree_sizes) > MAX_NODES:
            raise ValueError(
                f"a forest of over {MAX_NODES} nodes is too large to be explained"
            )
        return cls.read(forest.nodes, range(len(forest.tree_sizes)))

    @classmethod
    def read(cls, nodes_df: DataFrame, tree_ids: range) -> ForestNodes:
        """Collect a range of trees from a node table."""
        table = nodes_df.where(col("tree").between(tree_ids[0], tree_ids[-1])).toArrow()
        order = np.lexsort([table[name].to_numpy() for name in ("id", "tree")])

        def get_column(name: str) -> np.ndarray:
            return table[name].to_numpy()[order]

        node_idx = np.arange(len(order), dtype=np.int32)
        feature = get_column("feature")
        root = node_idx - get_column("id")
        children = [
            np.where(feature < 0, node_idx, root + get_column(side))
            for side in ("left", "right")
        ]
        rates = np.column_stack([get_column("stayed"), get_column("churned")])
        sample_counts = rates.sum(axis=1, keepdims=True)
        np.divide(rates, sample_counts, out=rates, where=sample_counts > 0)
        return cls(
            np.unique(root),
            feature,
            get_column("threshold"),
            np.column_stack(children),
            rates,
        )

    @property
    def churn_rate(self) -> np.ndarray:
        """The share of churners among the training rows that reached each node."""
        return self.rates[:, 1]

    @cached_property
    def routes(self) -> RoutingTable:
        """The routing table for traversal, cached per worker for the lifetime of the broadcast."""
        return RoutingTable.of(self)

    def child(self, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Return the child each row moves to, given its value for the node's split feature."""
        goes_right = ~(value <= take_unchecked(self.threshold, node))
        return take_unchecked(self.children, 2 * node + goes_right).astype(np.intp)

    def add_votes(self, rows: np.ndarray, totals: np.ndarray) -> None:
        """Add to each row's ``totals`` the rates of the leaf that it reaches in each tree."""
        routes = self.routes
        ranks = routes.ranks(rows)
        for tree in range(len(self.roots)):
            totals += routes.rates.take(
                _find_leaves(routes, tree, ranks), axis=0, mode="wrap"
            )

    def add_changes(self, rows: np.ndarray, totals: np.ndarray) -> None:
        """Accumulate the churn rate change at each split into ``totals``, per row and feature.

        Trees are processed round-robin, one level at a time, so that each step's arrays stay in cache.
        """
        routes, totals = self.routes, totals.reshape(-1)
        ranks, offsets = routes.ranks(rows), np.arange(0, rows.size, rows.shape[1])
        queue = deque(
            (offsets, np.full_like(offsets, tree)) for tree in range(len(self.roots))
        )
        while queue:
            offsets, parent = queue.popleft()
            feature = take_unchecked(routes.feature, parent)
            active = np.flatnonzero(feature >= 0)
            if len(active) < len(offsets):
                offsets, parent, feature = (
                    take_unchecked(arr, active) for arr in (offsets, parent, feature)
                )
            if len(active):
                flat_idx = offsets + feature
                node = _next_nodes(routes, parent, take_unchecked(ranks, flat_idx))
                parent_rate, child_rate = (
                    take_unchecked(routes.rates, 2 * idx + 1) for idx in (parent, node)
                )
                # Indices are unique within a step, so the much slower ``np.add.at`` is not needed.
                totals[flat_idx] += child_rate - parent_rate
                queue.append((offsets, node))

    def swapped_leaves(
        self, root: int, rows: np.ndarray, given: np.ndarray
    ) -> np.ndarray:
        """Return, per row and feature, the leaf reached when only that feature takes its ``given`` value.

        This is the row's original leaf unless the replacement changes the branch taken at some
        split. Only those diverging paths need a separate traversal.
        """
        node, offsets = np.full(len(rows), root, np.intp), np.arange(
            0, rows.size, rows.shape[1]
        )
        divergences = []
        while (feature := self.feature.take(node)).max() >= 0:
            flat_idx = offsets + feature
            node, alt_node = self.child(node, rows.take(flat_idx)), self.child(
                node, given.take(flat_idx)
            )
            diverged = np.flatnonzero(node != alt_node)
            divergences.append((flat_idx.take(diverged), alt_node.take(diverged)))

        original_leaves = np.repeat(node, rows.shape[1])
        leaves = original_leaves.copy()
        # If a feature diverges at several splits, the one nearest the root takes precedence.
        for flat_idx, alt_node in reversed(divergences):
            leaves[flat_idx] = alt_node
        flat_idx = np.flatnonzero(leaves != original_leaves)
        node, offsets, replacement = (
            leaves.take(flat_idx),
            flat_idx - flat_idx % rows.shape[1],
            given.take(flat_idx),
        )
        while len(flat_idx):
            feature = self.feature.take(node)
            if 2 * np.count_nonzero(is_internal := feature >= 0) <= len(flat_idx):
                leaves[flat_idx] = node
                active = np.flatnonzero(is_internal)
                flat_idx, node, offsets, replacement, feature = (
                    arr.take(active)
                    for arr in (flat_idx, node, offsets, replacement, feature)
                )
            split_idx = offsets + feature
            node = self.child(
                node, np.where(split_idx == flat_idx, replacement, rows.take(split_idx))
            )
        return leaves.reshape(rows.shape)

    def contributions(self, spark: SparkSession, values: Column) -> Column:
        """Return each feature's contribution to a row's probability, averaged over the trees.

        The contributions plus the mean root churn rate sum exactly to the forest's probability.
        """
        broadcast_nodes = spark.sparkContext.broadcast(self)

        @arrow_udf("array<double>")
        def compute_contributions(batch: pa.Array) -> pa.Array:
            nodes = broadcast_nodes.value
            matrix = _to_matrix(batch)
            totals = np.zeros_like(matrix)
            for rows, block_totals in _split_into_blocks(matrix, totals):
                nodes.add_changes(rows, block_totals)
            return _to_list_array(totals / len(nodes.roots))

        return compute_contributions(values)


def votes(values: Column, shared: Broadcast, so_far: Column) -> Column:
    """Add the broadcast trees' stay and churn votes to each row's running totals in ``so_far``."""

    @arrow_udf("array<double>")
    def add_votes(batch: pa.Array, previous_votes: pa.Array) -> pa.Array:
        totals = _to_matrix(previous_votes).copy()
        shared.value.add_votes(_to_matrix(batch), totals)
        return _to_list_array(totals)

    return add_votes(values, so_far)


def swapped_votes(
    values: Column, given: Column, shared: Broadcast, so_far: Column
) -> Column:
    """Accumulate one (stay, churn) vote pair per feature, with that feature set to its ``given`` value."""

    @arrow_udf("array<double>")
    def add_votes(
        batch: pa.Array, replacements: pa.Array, previous_votes: pa.Array
    ) -> pa.Array:
        nodes, matrix = shared.value, _to_matrix(batch)
        totals = np.zeros((*matrix.shape, 2)) + _to_matrix(previous_votes).reshape(
            len(matrix), -1, 2
        )
        for rows, block_replacements, block_totals in _split_into_blocks(
            matrix, _to_matrix(replacements), totals
        ):
            for root in nodes.roots:
                block_totals += nodes.rates.take(
                    nodes.swapped_leaves(root, rows, block_replacements), axis=0
                )
        return _to_list_array(totals)

    return add_votes(values, given, so_far)


def _find_leaves(routes: RoutingTable, tree: int, ranks: np.ndarray) -> np.ndarray:
    """Return each row's leaf in one tree, dropping finished rows from the working set as it goes."""
    row_idx, offsets = np.arange(len(ranks)), np.arange(0, ranks.size, ranks.shape[1])
    node, leaves = np.full_like(row_idx, tree), np.empty_like(row_idx)
    while len(row_idx):
        feature = take_unchecked(routes.feature, node)
        if 2 * np.count_nonzero(is_internal := feature >= 0) <= len(row_idx):
            leaves[row_idx] = node
            active = np.flatnonzero(is_internal)
            row_idx, offsets, node, feature = (
                take_unchecked(arr, active) for arr in (row_idx, offsets, node, feature)
            )
        node = _next_nodes(routes, node, take_unchecked(ranks, offsets + feature))
    return leaves


def _next_nodes(routes: RoutingTable, node: np.ndarray, rank: np.ndarray) -> np.ndarray:
    next_node = take_unchecked(routes.turn, node)
    next_node += rank
    next_node >>= routes.rank_bits
    return next_node


def _split_into_blocks(*arrays: np.ndarray) -> zip:
    boundaries = range(_ROWS_PER_BLOCK, len(arrays[0]), _ROWS_PER_BLOCK)
    return zip(*(np.split(array, boundaries) for array in arrays))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows[0].size, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, rows.ravel())
