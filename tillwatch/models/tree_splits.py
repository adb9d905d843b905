"""NumPy routines for growing one level of one tree on a block of binned rows.

A node's ``path`` is its heap index: 1 for the root, 2p and 2p + 1 for the children of p. Sampling
depends only on the seed, the tree and the block or path, so every task gets the same results.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tillwatch.models.binning import MAX_BINS

# Rows with bin <= ``cut`` go to node ``left``, the rest to ``left + 1``. A leaf points to itself.
NODE_DTYPE = np.dtype(
    [
        ("path", "i8"),
        ("labels", "i8", 2),
        ("feature", "i4"),
        ("cut", "u1"),
        ("left", "i4"),
    ]
)
SPLIT_DTYPE = np.dtype([("feature", "i4"), ("cut", "u1"), ("sides", "i8", (2, 2))])

# Sized so that the nodes' histograms fit in the CPU cache while their splits are evaluated.
_NODES_PER_PASS = 200

# The top levels have so few nodes that a full column comparison per node beats per-row lookups.
_COLUMNAR_LEVELS = 5

# Inverse CDF of Poisson(1), which models how often a row occurs in a full-size bootstrap sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype("u1")


class ForestSampler(NamedTuple):
    """Seeded row and feature sampling, with ``tried`` of ``width`` features considered per node."""

    seed: int
    width: int
    tried: int

    def times_drawn(self, tree: int, block: int, num_rows: int) -> np.ndarray:
        """Return how often each row of a block occurs in a tree's bootstrap sample."""
        rng = np.random.default_rng([tree, block, self.seed % 2**64])
        return take_unchecked(
            _POISSON_LOOKUP, rng.integers(1 << 16, size=num_rows, dtype="u2")
        )

    def features(self, tree: int, paths: np.ndarray) -> np.ndarray:
        """Sample each node's candidate split features without replacement."""
        key = np.random.SeedSequence([tree, self.seed % 2**64]).generate_state(1, "u8")
        hashes = _splitmix64(
            _splitmix64(paths.astype("u8") + key)[:, None]
            + np.arange(self.width, dtype="u8")
        )
        return hashes.argsort(axis=1)[:, : self.tried]


class TreeTraversal(NamedTuple):
    """Traversal state: each sampled row's ``start`` offset in ``rows``, weight and current node.

    ``rows`` may be in row-major or column-major order.
    """

    rows: np.ndarray
    start: np.ndarray
    weight: np.ndarray
    node: np.ndarray

    @classmethod
    def through(
        cls, nodes: np.ndarray, rows: np.ndarray, weight: np.ndarray
    ) -> TreeTraversal:
        """Route the sampled rows to the leaves of a tree whose nodes are sorted by depth."""
        sampled_idx = np.flatnonzero(weight > 0)
        levels = get_node_depths(nodes).max()
        top_levels = min(levels, _COLUMNAR_LEVELS)
        node = (
            take_unchecked(_route_rows(nodes, rows, 0, top_levels), sampled_idx)
            if top_levels
            else np.zeros_like(sampled_idx)
        )
        traversal = cls(
            rows,
            sampled_idx * rows.strides[0],
            take_unchecked(weight, sampled_idx),
            np.asarray(node, np.intp),
        )
        return traversal.down(nodes, levels - top_levels)

    def down(self, nodes: np.ndarray, levels: int) -> TreeTraversal:
        """Advance each row by ``levels`` levels, stopping early at a leaf."""
        node = self.node
        column_offsets = nodes["feature"].astype(np.intp) * self.rows.strides[1]
        # Adding a bin above the cut overflows the low byte, and the carry increments ``left``.
        transitions = nodes["left"].astype(np.intp) << 8 | (255 - nodes["cut"])
        for _ in range(levels):
            bins = self._bins(take_unchecked(column_offsets, node))
            node = take_unchecked(transitions, node)
            node += bins
            node >>= 8
        return self._replace(node=node)

    def within(self, node_mask: np.ndarray) -> TreeTraversal:
        """Keep only the rows at the nodes selected by ``node_mask``, sorted by node."""
        num_selected = np.count_nonzero(node_mask)
        node_ranks = np.where(node_mask, node_mask.cumsum() - 1, num_selected).astype(
            np.min_scalar_type(num_selected)
        )
        sort_keys = take_unchecked(node_ranks, self.node)
        row_idx = sort_keys.argsort(kind="stable")[
            : np.count_nonzero(sort_keys < num_selected)
        ]
        return TreeTraversal(
            self.rows, *(take_unchecked(values, row_idx) for values in self[1:])
        )

    def histograms(self, node_mask: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Sum row weights by candidate feature, label, bin and node. Requires ``within(node_mask)``."""
        node_sizes = np.diff(
            self.node.searchsorted(np.flatnonzero(node_mask)), append=len(self.node)
        )
        num_features = self.rows.shape[1] - 1
        stride = self.rows.strides[1]
        counts = np.empty((features.shape[1], len(features) * 2 * MAX_BINS))
        base_idx = np.arange(0, counts.shape[1], 2 * MAX_BINS).repeat(node_sizes)
        base_idx += (
            take_unchecked(self.rows.ravel("K")[num_features * stride :], self.start)
            * MAX_BINS
        )
        weight = self.weight.astype(float)
        for totals, column_offsets in zip(counts, features.T * stride):
            indices = column_offsets.repeat(node_sizes)
            totals[:] = np.bincount(
                np.add(base_idx, self._bins(indices), out=indices), weight, len(totals)
            )
        return counts.reshape(-1, len(features), 2, MAX_BINS).transpose(0, 2, 3, 1)

    def _bins(self, offsets: np.ndarray) -> np.ndarray:
        """Return each row's bin at the given byte offset from its start. Mutates ``offsets``."""
        offsets += self.start
        return take_unchecked(self.rows.ravel("K"), offsets)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be valid, skipping NumPy's slow bounds check."""
    return values.take(indices, mode="wrap")


def make_leaves(
    paths: np.ndarray, label_counts: np.ndarray | int, start_idx: int = 0
) -> np.ndarray:
    """Create leaf nodes with the given counts of the two labels, indexed from ``start_idx``."""
    nodes = np.empty(len(paths), NODE_DTYPE)
    nodes["path"], nodes["labels"], nodes["feature"], nodes["cut"] = (
        paths,
        label_counts,
        -1,
        MAX_BINS - 1,
    )
    nodes["left"] = start_idx + np.arange(len(paths))
    return nodes


def get_node_depths(nodes: np.ndarray) -> np.ndarray:
    """Return the depth of each node, with the root at depth 0."""
    return np.frexp(nodes["path"])[1] - 1


def find_best_splits(histograms: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return each node's split with the highest Gini gain; ``feature`` is -1 if there is no gain."""
    boundaries = range(_NODES_PER_PASS, len(features), _NODES_PER_PASS)
    batches = map(
        _find_best_splits_batch,
        np.split(histograms, boundaries, axis=-1),
        np.split(features, boundaries),
    )
    return np.concatenate(list(batches))


def _find_best_splits_batch(histograms: np.ndarray, features: np.ndarray) -> np.ndarray:
    left_counts = histograms.astype(float, order="C")
    for bin_idx in range(1, MAX_BINS):
        left_counts[:, :, bin_idx] += left_counts[:, :, bin_idx - 1]
    label_totals = left_counts[0, :, -1]
    num_rows = label_totals.sum(axis=0)
    num_left = left_counts[:, 0] + left_counts[:, 1]
    # For binary labels this equals the impurity decrease, up to a constant factor per node.
    gain = (
        left_counts[:, 1] * num_rows - label_totals[1] * num_left
    ) ** 2 / np.maximum(num_left * (num_rows - num_left), 1)
    node = np.arange(len(features))
    best_candidate, cut = np.divmod(
        gain.reshape(-1, len(node)).argmax(axis=0), MAX_BINS
    )

    splits = np.empty(len(node), SPLIT_DTYPE)
    splits["feature"] = np.where(
        gain[best_candidate, cut, node] > 0, features[node, best_candidate], -1
    )
    splits["cut"] = cut
    splits["sides"][:, 0] = left_counts[best_candidate, :, cut, node]
    splits["sides"][:, 1] = label_totals.T - splits["sides"][:, 0]
    return splits


def with_splits(
    nodes: np.ndarray, node_mask: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Split the nodes in ``node_mask`` that have positive gain and append their children."""
    nodes = nodes.copy()
    has_gain = splits["feature"] >= 0
    nodes["labels"][node_mask] = splits["sides"].sum(axis=1)
    parents = np.flatnonzero(node_mask)[has_gain]
    splits = splits[has_gain]
    nodes["feature"][parents], nodes["cut"][parents] = splits["feature"], splits["cut"]
    nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    paths = (2 * nodes["path"][parents, None] + [0, 1]).ravel()
    return np.concatenate(
        [nodes, make_leaves(paths, splits["sides"].reshape(-1, 2), len(nodes))]
    )


def prune_tree(nodes: np.ndarray) -> np.ndarray:
    """Sort a whole tree by path and, like MLlib, collapse subtrees that predict a single label."""
    nodes = nodes[nodes["path"].argsort()]
    path = nodes["path"].copy()
    depth = get_node_depths(nodes)
    is_internal = nodes["feature"] >= 0
    prediction = nodes["labels"].argmax(axis=1)
    for level in reversed(range(depth.max())):
        parents = np.flatnonzero(is_internal & (depth == level))
        left = path.searchsorted(2 * path[parents])
        prediction[parents] = np.where(
            prediction[left] == prediction[left + 1], prediction[left], -1
        )
    nodes["feature"][prediction >= 0] = -1
    return nodes[(depth == 0) | (prediction[path.searchsorted(path // 2)] < 0)]


def _route_rows(
    nodes: np.ndarray, rows: np.ndarray, node: int, levels: int
) -> np.ndarray | np.uint8:
    """Return each row's node index ``levels`` levels below a node near the root, as a ``uint8``."""
    feature, cut, left = (nodes[name][node] for name in ("feature", "cut", "left"))
    if not levels or feature < 0:
        return np.uint8(node)
    left_idx, right_idx = (
        _route_rows(nodes, rows, left + side, levels - 1) for side in (0, 1)
    )
    node_idx = (rows[:, feature] > cut).view("u1")
    if levels > 1:
        node_idx *= right_idx - left_idx
    node_idx += left_idx
    return node_idx


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective hash that maps consecutive integers to uncorrelated values."""
    values = values * 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
