"""Approximate maximum inner product search (MIPS) over a sharded graph index.

Vectors are hash-partitioned by id into shards of bounded size, which also spreads out large groups
of duplicates. Each shard's graph is built by a single task. Every block of queries then searches
every shard, and the top-k results are merged per query.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tillwatch.llm.batches import blocks, lengths_to_offsets, concat_ranges, splitmix64
from tillwatch.llm.frames import materialize
from tillwatch.llm.proximity_graph import GraphSettings, build_graph, search_graph
from tillwatch.llm.vectors import (
    to_list_array,
    to_matrix,
    deduplicate_vectors_by_id,
    is_valid_vector,
)

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MIN_SHARDS = 4
_MAX_BATCH_ELEMENTS = 1 << 21


class GraphIndex(NamedTuple):
    """Graph nodes (one row per distinct vector in a shard) and shard counts by vector length."""

    nodes: DataFrame
    shards: dict[int, int]
    settings: GraphSettings


def build_index(
    embeddings: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_vectors: int = 8192,
) -> GraphIndex:
    """Build a graph index over all valid vectors and materialize it in the shared directory.

    Each shard holds up to roughly ``shard_vectors`` vectors. Every query searches every shard, so
    for a large corpus make shards as large as task memory allows. Vectors that are null, zero, or
    have a null or non-finite component are excluded. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    vectors = _select_valid_vectors(embeddings)
    shard_counts = _partition_counts_by_length(vectors, shard_vectors, _MIN_SHARDS)

    def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        matrix = to_matrix(shard["vector"])
        distinct, first_idx, node_idx = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        ids_by_node = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(node_idx)),
            ids[np.argsort(node_idx, kind="stable")],
        )
        order = np.argsort(splitmix64(ids[first_idx].astype(np.uint64)))
        return pa.table(
            {
                "shard": shard["shard"][: len(order)],
                "node": np.arange(len(order)),
                "ids": ids_by_node.take(order),
                "vector": to_list_array(distinct[order]),
                "edges": to_list_array(build_graph(distinct[order], settings)),
            }
        )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"shard long, node long, ids array<long>, vector {vector_type}, edges array<int>"
    sharded_df = vectors.withColumn(
        "shard", pmod(xxhash64("id"), _lookup_by_vector_length(shard_counts))
    )
    grouped = _group_one_per_partition(
        sharded_df, col("shard"), max(shard_counts.values(), default=1)
    )
    return GraphIndex(
        materialize(grouped.applyInArrow(build_shard, schema), "graph-index"),
        shard_counts,
        settings,
    )


def search_index(
    index: GraphIndex, queries: DataFrame, k: int = 20, block_queries: int = 8192
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as ``query_id, rank, vec_id, score``.

    The score is the inner product of the original vectors in double precision; ties are broken by
    the smaller id. Results exclude the query's own id and vectors of a different length. If there
    are at most ``k`` eligible vectors, all of them are returned. Queries are filtered and
    deduplicated as in ``build_index``.
    """
    queries = _select_valid_vectors(queries)
    block_counts = _partition_counts_by_length(queries, block_queries, 1)
    beam_width = max(index.settings.search_beam, k + 1)

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return _RESULT_SCHEMA.empty_table()
        nodes = nodes.sort_by("node")
        vectors = to_matrix(nodes["vector"])
        edges = to_matrix(nodes["edges"])
        beams = search_graph(
            vectors, edges, to_matrix(query_block["vector"]), beam_width
        )
        batches = blocks(
            len(query_block),
            max(1, _MAX_BATCH_ELEMENTS // (beam_width * vectors.shape[1])),
        )
        return pa.concat_tables(
            _rerank_top_k(nodes, query_block[batch], beams[batch], k)
            for batch in batches
        )

    num_shards = _lookup_by_vector_length(index.shards)
    num_blocks = _lookup_by_vector_length(block_counts)
    nodes_df = index.nodes.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    queries_df = queries.withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
    queries_df = queries_df.withColumn("block", pmod(xxhash64("id"), num_blocks))
    partition_id = col("block") * num_shards + col("shard")
    num_partitions = max(index.shards.values(), default=1) * max(
        block_counts.values(), default=1
    )
    candidates_df = (
        _group_one_per_partition(nodes_df, partition_id, num_partitions)
        .cogroup(_group_one_per_partition(queries_df, partition_id, num_partitions))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(col("rank") <= k)


def _rerank_top_k(
    nodes: pa.Table, queries: pa.Table, beams: np.ndarray, k: int
) -> pa.Table:
    """Score each query's beam exactly, expand its nodes to vector ids, and keep the top ``k``."""
    query_idx, slot = np.nonzero(beams < len(nodes))
    node_idx = beams[query_idx, slot]
    query_vectors = to_matrix(queries["vector"]).astype(np.float64)
    scores = (query_vectors[query_idx] * to_matrix(nodes["vector"].take(node_idx))).sum(
        axis=1
    )

    ids_by_node = nodes["ids"].combine_chunks()
    id_counts = np.minimum(ids_by_node.value_lengths().to_numpy()[node_idx], k + 1)
    ids = ids_by_node.values.to_numpy()[
        concat_ranges(ids_by_node.offsets.to_numpy()[node_idx], id_counts)
    ]
    query_idx = np.repeat(query_idx, id_counts)
    scores = np.repeat(scores, id_counts)
    query_ids = queries["id"].to_numpy()[query_idx]

    order = np.lexsort([ids, -scores, query_idx])
    order = order[ids[order] != query_ids[order]]
    order = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
    return pa.table(
        [query_ids[order], ids[order], scores[order]], schema=_RESULT_SCHEMA
    )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return deduplicate_vectors_by_id(embeddings).where(is_valid_vector("vector"))


def _partition_counts_by_length(
    vectors: DataFrame, partition_size: int, min_partitions: int
) -> dict[int, int]:
    counts = vectors.groupBy(size("vector")).count().collect()
    return {
        length: max(min_partitions, math.ceil(count / partition_size))
        for length, count in counts
    }


def _lookup_by_vector_length(values_by_length: dict[int, int]) -> Column:
    cases = [
        when(size("vector") == length, value)
        for length, value in values_by_length.items()
    ]
    return coalesce(*cases, lit(None)).cast("long")


def _group_one_per_partition(
    df: DataFrame, partition_id: Column, num_partitions: int
) -> GroupedData:
    """Group by ``partition_id`` and vector length, with one id per partition.

    Hash partitioning would assign several ids to some partitions.
    """
    keyed_df = df.withColumns(
        {"task": partition_id.cast("int"), "length": size("vector")}
    )
    return keyed_df.repartitionById(num_partitions, col("task")).groupBy(
        "task", "length"
    )
