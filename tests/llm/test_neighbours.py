"""Tests for the graph index, using brute-force nearest neighbour search as the reference."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode

from tests.builders import collect_column
from tests.llm.corpora import make_embeddings_df
from tillwatch.llm import queries
from tillwatch.llm.neighbours import build_index, search_index
from tillwatch.llm.proximity_graph import (
    GraphSettings,
    build_graph,
    robust_prune,
    search_graph,
)


def check_and_compute_recall(rows, matrix, k=20):
    """Validate each query's ranks, ordering and scores, and return recall@k."""
    matrix = matrix.astype(float)
    rows_by_query = defaultdict(list)
    for row in sorted(rows):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, len(matrix), 20))

    hits = 0
    for query_id, neighbours in rows_by_query.items():
        scores, ids = (matrix * matrix[query_id]).sum(axis=1), [
            row.vec_id for row in neighbours
        ]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            scores[ids], rel=1e-12
        )
        assert ids == sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        scores[query_id] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(rows_by_query))


def test_recall_on_sample_data(spark, sample):
    embeddings = (
        queries.read_table(spark, sample, "embeddings").orderBy("vec_id").collect()
    )
    matrix = np.array([row.embedding for row in embeddings])
    assert (
        check_and_compute_recall(
            queries.nearest_neighbours(spark, sample).collect(), matrix
        )
        > 0.99
    )


@pytest.mark.parametrize(
    "shape", ["even", "unequal lengths", "near copies", "exact copies"]
)
def test_recall_across_multiple_shards_and_query_blocks(spark, as_if_large, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 48))
    if shape == "unequal lengths":
        matrix *= rng.lognormal(0, 1, (6000, 1))
    elif shape != "even":
        matrix[::3] = matrix[0] + matrix[::3] * (0.05 if shape == "near copies" else 0)
    matrix = matrix.astype(np.float32)

    df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = build_index(df, shard_vectors=1200)
    assert sorted(collect_column(index.nodes, explode("ids"))) == list(range(6000))
    result_df = search_index(index, df.where("vec_id % 20 = 0"), block_queries=200)
    assert check_and_compute_recall(result_df.collect(), matrix) > 0.95


def test_small_index_returns_all_candidates_and_ignores_invalid_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    valid = [
        *[(10, [1, 0])] * 2,
        (12, [2, 5]),
        (11, [2, -5]),
        (13, [-1, 0]),
        (14, [1, 0, 0]),
    ]
    df = make_embeddings_df(
        spark, [*enumerate(invalid), *valid, (None, [9, 9])], "double"
    )
    result_df = search_index(build_index(df), df.where("vec_id NOT IN (11, 12, 13)"))
    assert sorted(result_df.collect()) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, -1.0),
    ]


def test_pruning_drops_occluded_candidate_unless_alpha_is_large():
    coords = np.array([[0.0], [1.0], [2.0], [-3.0]])
    points = np.hstack([coords, coords**2, np.ones_like(coords)], dtype=np.float32)

    def prune_neighbours(alpha):
        settings = GraphSettings(degree=3, alpha=alpha)
        return robust_prune(points, np.array([0]), np.array([[2, 3, 1, 1]]), settings)[
            0
        ].tolist()

    assert prune_neighbours(alpha=1.2) == [1, 3, len(points)]
    assert prune_neighbours(alpha=2.5) == [1, 3, 2]


def test_all_nodes_are_reachable_in_low_degree_graph():
    vectors = np.random.default_rng(1).normal(size=(300, 5))
    edges = build_graph(vectors, GraphSettings(degree=2, build_beam=2))
    assert sorted(search_graph(vectors, edges, vectors[:1], width=300)[0]) == list(
        range(300)
    )
