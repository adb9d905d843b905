"""A compact forest layout for vectorised traversal.

A forest has few distinct thresholds per feature. A value's rank among them gives the same split
decisions as the value itself and usually fits in one byte, so a whole batch fits in the CPU cache.
"""

from __future__ import annotations

from typing import TYPE_CHECKING, NamedTuple

import numpy as np

if TYPE_CHECKING:
    from tillwatch.models.tree_paths import ForestNodes


class RoutingTable(NamedTuple):
    """Node arrays (roots first, each right child after its sibling) and sorted threshold ``edges``.

    ``turn`` packs a node's left child index above ``rank_bits`` low bits. Adding a rank beyond the
    threshold overflows those bits, and the carry selects the right child. A leaf points to itself.
    """

    edges: list[np.ndarray]
    rank_bits: int
    feature: np.ndarray
    turn: np.ndarray
    rates: np.ndarray

    @classmethod
    def of(cls, nodes: ForestNodes) -> RoutingTable:
        """Reindex the nodes and replace each threshold with its rank within its feature."""
        internal_idx = np.flatnonzero(nodes.feature >= 0)
        order = np.concatenate([nodes.roots, nodes.children[internal_idx].ravel()])
        feature = nodes.feature[internal_idx]
        threshold = nodes.threshold[internal_idx]
        edges = []
        threshold_rank = np.empty_like(internal_idx)
        for feature_idx in range(feature.max(initial=0) + 1):
            split_idx = np.flatnonzero(feature == feature_idx)
            edges.append(np.unique(threshold[split_idx]))
            threshold_rank[split_idx] = edges[-1].searchsorted(threshold[split_idx])

        rank_bits = max(map(len, edges)).bit_length()
        right_child = len(nodes.roots) + 2 * np.arange(len(internal_idx)) + 1
        transitions = np.empty(len(nodes.feature), np.intp)
        transitions[order] = np.arange(len(order)) << rank_bits
        transitions[internal_idx] = (right_child << rank_bits) - (threshold_rank + 1)
        downcast_feature = nodes.feature.astype(np.min_scalar_type(-len(edges)))
        return cls(
            edges,
            rank_bits,
            downcast_feature[order],
            transitions[order],
            nodes.rates[order],
        )

    def ranks(self, rows: np.ndarray) -> np.ndarray:
        """Return how many of its feature's thresholds each value exceeds. NaN exceeds all."""
        ranks = np.zeros(rows.shape, np.min_scalar_type(2**self.rank_bits - 1))
        for feature_idx, edges in enumerate(self.edges):
            ranks[:, feature_idx] = edges.searchsorted(rows[:, feature_idx])
        return ranks
