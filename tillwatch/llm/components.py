"""Link counts and connected components, computed without materializing every link.

After verifying a block of pairs, a task emits one row per item: its link count within the block
and the smallest id it is connected to there. These rows form a forest with the same connected
components as the full link graph, however dense that graph is.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tillwatch.llm.frames import materialize
from tillwatch.operators.linkage import connected_components

LINK_SUMMARY_SCHEMA = "id long, root long, links long"
EDGES_PER_TASK = 1_000_000


def summarise_links(
    ids: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarise links between rows ``left`` and ``right`` as a ``LINK_SUMMARY_SCHEMA`` batch.

    Each copy of a linked row counts as one link.
    """
    link_counts = np.bincount(left, copy_counts[right], len(ids)) + np.bincount(
        right, copy_counts[left], len(ids)
    )
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    link_counts = np.bincount(inverse, link_counts).astype(np.int64)
    roots = unique_ids[_find_min_roots(len(unique_ids), inverse[left], inverse[right])]
    return pa.record_batch(
        {"id": unique_ids, "root": roots, "links": link_counts}
    ).filter(link_counts > 0)


def assign_components(
    members: DataFrame, representatives: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return each member's ``id``, ``n_links`` and ``component`` (the component's smallest id).

    ``members`` has an ``id`` and a ``fingerprint``, which is null for rows that cannot be linked.
    ``representatives`` has one row per fingerprint, with the smallest ``id`` and the number of
    ``copies``, which are all linked to each other. ``summaries`` describes the links between
    representatives.
    """
    summaries = materialize(summaries, "links")
    link_counts = summaries.groupBy("id").agg(F.sum("links").alias("links"))
    roots = find_component_roots(summaries.select("id", "root"))
    # Materialize so that AQE can split a skewed group of duplicates in the final join.
    linked = materialize(
        representatives.select("fingerprint", "id", "copies")
        .join(link_counts.join(roots, "id", "left"), "id", "left")
        .select(
            "fingerprint",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "id").alias("component"),
        )
        .where(col("n_links") > 0),
        "linked",
    )
    return members.join(linked, "fingerprint", "left").select(
        "id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component", "id").alias("component"),
    )


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest id in its component.

    ``edges`` is a materialized table of ``id`` and ``root``. Partitions of bounded size are
    contracted to star graphs for as long as each round at least halves the edge count. If the
    remaining edges still need more than one task, fall back to the distributed star algorithm.
    """
    edges = edges.where(col("id") != col("root"))
    edge_count = edges.count()
    previous_count = math.inf
    while edge_count <= previous_count / 2:
        num_tasks = max(1, math.ceil(edge_count / edges_per_task))
        partitioned = edges.repartitionById(
            num_tasks, pmod(xxhash64("id"), num_tasks).cast("int")
        )
        edges = partitioned.mapInArrow(_contract_to_stars, "id long, root long")
        if num_tasks == 1:
            return edges
        edges = materialize(edges, "stars")
        edge_count, previous_count = edges.count(), edge_count
    return (
        connected_components(edges).toDF("id", "root").where(col("id") != col("root"))
    )


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["id"], batch["root"]]) for batch in batches]:
        unique_ids, inverse = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = unique_ids[_find_min_roots(len(unique_ids), *inverse.reshape(2, -1))]
        yield pa.record_batch({"id": unique_ids, "root": roots}).filter(
            unique_ids != roots
        )


def _find_min_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using union-find with path compression."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents
