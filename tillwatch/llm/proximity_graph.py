"""Batched construction and search of a single shard's robust-pruned proximity graph.

This is the Vamana graph of Subramanya et al., "DiskANN" (2019). It is built on the vectors inverted
in the unit sphere, whose Euclidean neighbours guide a greedy search to the largest inner products
(Zhou et al., "Möbius Transformation for Fast Inner Product Search on Graph", 2019).

Points and queries are augmented with extra components so that each distance is one dot product.
Adjacency lists are padded with a sentinel value equal to the number of points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.batches import blocks, group_offsets, concat_ranges
from tillwatch.llm.vectors import l2_normalize

_POINT_BATCH_SIZE = 256
# Use the first few points as entry points so a search cannot get stuck in one tight cluster.
_NUM_ENTRY_POINTS = 32

# Each beam slot packs a distance, a point id and an "expanded" flag, from high bits to low.
# Sorting the packed values therefore sorts by distance.
_EMPTY_SLOT = np.iinfo(np.int64).max

# During the build, norms are clipped to within this factor of their median. Any distance multiplied
# by ``_FALLBACK_DISTANCE`` then still fits in float32 and exceeds every unpenalized distance.
_MAX_NORM_RATIO = 1e4
_FALLBACK_DISTANCE = np.float32(1e26)


@dataclass(frozen=True)
class GraphSettings:
    """The graph degree, build and search beam widths, and pruning relaxation factor ``alpha``."""

    degree: int = 32
    build_beam: int = 48
    search_beam: int = 96
    alpha: float = 1.2

    def __post_init__(self) -> None:
        if (
            self.degree < 2
            or self.alpha < 1
            or min(self.build_beam, self.search_beam) < 1
        ):
            raise ValueError(
                f"the degree must be at least 2, alpha and the beams 1: {self}"
            )


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the adjacency lists for ``vectors``, which must be non-zero and in random order.

    Points are inserted in batches of increasing size. A greedy search finds candidate neighbours
    for each point, pruning keeps a diverse subset, and those get a reverse edge. Finally, each
    point is linked to the next one so that every point is reachable.
    """
    points = _invert_and_augment(vectors)
    num_points = len(vectors)
    # Spare capacity beyond the degree lets reverse edges accumulate before a point is pruned again.
    edges = np.full((num_points, settings.degree * 3 // 2), num_points, np.int32)
    num_inserted = 1
    while num_inserted < num_points:
        new_ids = np.arange(
            num_inserted,
            min(num_points, num_inserted + min(num_inserted, _POINT_BATCH_SIZE)),
        )
        beam = beam_search(
            points,
            edges,
            _to_query_vectors(points[new_ids]),
            settings.build_beam,
            num_inserted,
        )
        entry_points = np.tile(
            np.arange(min(num_inserted, _NUM_ENTRY_POINTS)), (len(new_ids), 1)
        )
        neighbours = robust_prune(
            points, new_ids, np.hstack([beam, entry_points]), settings
        )
        edges[new_ids, : settings.degree] = neighbours
        _add_reverse_edges(
            points,
            edges,
            np.repeat(new_ids, settings.degree),
            neighbours.ravel(),
            settings,
        )
        num_inserted += len(new_ids)
    successors = (np.arange(num_points, dtype=np.int32)[:, None] + 1) % num_points
    has_successor_edge = (edges == successors).any(axis=1, keepdims=True)
    return np.hstack([edges, np.where(has_successor_edge, num_points, successors)])


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of each query's approximate top ``width`` vectors by inner product."""
    norms = _relative_norms(vectors)
    points = np.hstack(
        [l2_normalize(vectors) * norms, np.ones_like(norms)], dtype=np.float32
    )
    query_vectors = np.hstack(
        [-l2_normalize(queries), np.ones((len(queries), 1))], dtype=np.float32
    )
    batches = blocks(len(queries), _POINT_BATCH_SIZE)
    return np.vstack(
        [
            beam_search(points, edges, query_vectors[b], width, len(points))
            for b in batches
        ]
    )


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    width: int,
    num_inserted: int,
) -> np.ndarray:
    """Expand each query's nearest unexpanded point until its ``width`` nearest are all expanded."""
    num_points = len(points)
    visited = np.zeros((len(queries), num_points + 1), bool)
    visited[:, num_points] = True
    beam = np.full((len(queries), width), _EMPTY_SLOT)
    active = np.arange(len(queries))
    frontier = np.tile(
        np.arange(min(num_inserted, _NUM_ENTRY_POINTS)), (len(queries), 1)
    )
    while len(active):
        row, slot = np.nonzero(~visited[active[:, None], frontier])
        query_idx = active[row]
        point_ids = frontier[row, slot]
        visited[query_idx, point_ids] = True
        distances = np.einsum(
            "ij,ij->i", queries.take(query_idx, axis=0), points.take(point_ids, axis=0)
        )
        candidates = np.full(frontier.shape, _EMPTY_SLOT)
        candidates[row, slot] = (
            np.abs(distances).view(np.int32).astype(np.int64) << 32 | point_ids << 1
        )
        beam[active] = np.sort(np.hstack([beam[active], candidates]))[:, :width]

        is_unexpanded = beam & 1 == 0
        active = np.flatnonzero(is_unexpanded.any(axis=1))
        nearest = is_unexpanded[active].argmax(axis=1)
        beam[active, nearest] |= 1
        frontier = edges[_unpack_point_id(beam[active, nearest])]
    return np.minimum(_unpack_point_id(beam), num_points)


def robust_prune(
    points: np.ndarray,
    source_ids: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to ``degree`` neighbours in diverse directions from each source's candidates.

    Candidates are selected nearest first. A candidate is pruned if an already selected neighbour is
    ``alpha`` times closer to it than the source is. If that neighbour is closer by a smaller
    factor, the candidate is used only as a fallback.
    """
    num_points = len(points)
    rows = np.arange(len(source_ids))
    candidates = np.sort(candidates)
    vectors = points.take(candidates, axis=0, mode="clip")
    dist_to_source = np.abs(
        np.einsum("ijk,ik->ij", vectors, _to_query_vectors(points[source_ids]))
    )
    dist_to_source[
        (candidates == num_points) | (np.diff(candidates, prepend=-1) == 0)
    ] = np.inf
    pairwise_dist = _to_query_vectors(vectors) @ vectors.transpose(0, 2, 1)

    selected = np.full((len(source_ids), settings.degree), num_points, np.int32)
    dist_to_selected = np.full_like(dist_to_source, np.inf)
    for slot in range(settings.degree):
        cost = np.where(
            dist_to_selected <= dist_to_source,
            dist_to_source * _FALLBACK_DISTANCE,
            dist_to_source,
        )
        cost[settings.alpha**2 * dist_to_selected <= dist_to_source] = np.inf
        best = cost.argmin(axis=1)
        selected[:, slot] = np.where(
            cost[rows, best] < np.inf, candidates[rows, best], num_points
        )
        dist_to_source[rows, best] = np.inf
        dist_to_selected = np.minimum(
            dist_to_selected, np.abs(pairwise_dist[rows, best])
        )
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_ids: np.ndarray,
    neighbour_ids: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add an edge from each neighbour back to its new point, pruning lists that overflow."""
    num_points, capacity = edges.shape
    order = np.argsort(neighbour_ids, kind="stable")[
        : np.count_nonzero(neighbour_ids < num_points)
    ]
    new_ids = new_ids[order]
    neighbour_ids = neighbour_ids[order]
    while len(neighbour_ids):
        offsets = group_offsets(neighbour_ids)
        source_ids = neighbour_ids[offsets[:-1]]
        slot = concat_ranges(
            np.count_nonzero(edges[source_ids] < num_points, axis=1), np.diff(offsets)
        )
        fits = slot < capacity
        edges[neighbour_ids[fits], slot[fits]] = new_ids[fits]
        new_ids = new_ids[~fits]
        neighbour_ids = neighbour_ids[~fits]
        overflow_ids = np.unique(neighbour_ids)
        for batch_ids in (
            overflow_ids[block]
            for block in blocks(len(overflow_ids), _POINT_BATCH_SIZE)
        ):
            edges[batch_ids, : settings.degree] = robust_prune(
                points, batch_ids, edges[batch_ids], settings
            )
            edges[batch_ids, settings.degree :] = num_points


def _relative_norms(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(
        vectors / np.float64(np.abs(vectors).max()), axis=1, keepdims=True
    )
    return np.maximum(norms / norms.max(), np.finfo(np.float64).tiny)


def _invert_and_augment(vectors: np.ndarray) -> np.ndarray:
    """Rescale each vector to its inverse norm, then append the new squared norm and a 1."""
    norms = _relative_norms(vectors)
    inverse_norms = np.clip(
        np.median(norms) / norms, 1 / _MAX_NORM_RATIO, _MAX_NORM_RATIO
    )
    components = [
        l2_normalize(vectors) * inverse_norms,
        inverse_norms**2,
        np.ones_like(inverse_norms),
    ]
    return np.hstack(components, dtype=np.float32)


def _to_query_vectors(points: np.ndarray) -> np.ndarray:
    """Convert inverted points to queries whose dot product with a point is the squared distance."""
    return np.concatenate([-2 * points[..., :-2], points[..., :-3:-1]], axis=-1)


def _unpack_point_id(packed: np.ndarray) -> np.ndarray:
    return (packed & 0xFFFFFFFF) >> 1
