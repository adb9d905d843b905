"""Tests for text and vector near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, create_map, greatest, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_component_membership,
    replace_random_words,
    prose,
    make_documents_df,
    make_embeddings_df,
)
from tillwatch.llm.batches import rebatch_by_group
from tillwatch.llm.buckets import candidate_pairs, compare_in_tiles
from tillwatch.llm.components import find_component_roots
from tillwatch.llm.shingles import jaccard_similarity, least_matches, minhash_signature
from tillwatch.llm.text_duplicates import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from tillwatch.llm.vector_duplicates import PStableLSH, find_cosine_components
from tillwatch.session import create_local_dataframe


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("tillwatch.llm.frames.BROADCAST_ROWS", -1)


def reference_jaccard_classes(documents):
    def extract_shingles(text):
        words = (text or "").lower().encode().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }

    shingles = {doc_id: extract_shingles(text) for doc_id, text in documents}
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return reference_component_membership(shingles, edges)


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count, dimensions, rng):
    vectors = rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_jaccard_classes_match_brute_force(spark, either_join):
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [
        *(replace_random_words(prose(1, 200), seed, seed % 7) for seed in range(150)),
        *[prose(2)] * 60,
        prose(2).upper().replace(" ", "\t "),
        *(" ".join(numbered_words[start : start + 104]) for start in range(0, 200, 10)),
        *(
            " ".join(numbered_words[330 : 330 + num_words])
            for num_words in (43, 44, 54)
        ),
        *(f"{prose(3, 80)} {prose(seed, 10 + seed % 40)}" for seed in range(100, 180)),
        *(
            replace_random_words(prose(4, 60_000), seed, 300 * seed)
            for seed in range(4)
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    documents = list(
        zip(random.Random(1).sample(range(-500, 10**12), len(texts)), texts)
    )
    small_block_settings = JaccardSettings(block_documents=24, block_bytes=500_000)
    actual = jaccard_classes(
        make_documents_df(spark, documents), small_block_settings
    ).collect()
    assert sorted(actual) == reference_jaccard_classes(documents)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark, either_join):
    documents = [
        (5, prose(1)),
        (2, replace_random_words(prose(1), 1, 1)),
        (7, prose(2)),
        (7, prose(2)),
        (8, "b"),
    ]
    docs_df = make_documents_df(
        spark, [*documents, (8, "a"), (None, prose(3)), (9, None), (10, "")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        *documents[1:3],
        (8, "a"),
        (9, None),
    ]


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, prose(1), lang) for lang in ("en", None, "de", "fr")]
    results = []
    for ordered_rows in (rows, rows[::-1]):
        docs_df = create_local_dataframe(
            spark, ordered_rows, "doc_id long, text string, lang string"
        ).coalesce(1)
        tagged_df = docs_df.withColumn("tags", create_map(lit("lang"), "lang"))
        results.append(drop_near_duplicates(tagged_df).collect())
    assert results[0] == results[1] and len(results[0]) == 1


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="would miss"):
        JaccardSettings(threshold=0.5)


@pytest.mark.parametrize("compared", [8, 32, 160])
def test_prunes_pairs_when_posterior_is_below_tolerance(compared):
    similarity = (np.arange(200_000) + 0.5) / 200_000

    def compute_posterior(matches):
        density = similarity**matches * (1 - similarity) ** (compared - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = least_matches(compared, 0.8, 1e-4)
    assert compute_posterior(min_matches - 1) < 1e-4 <= compute_posterior(min_matches)


def test_minhash_values_match_independently_at_jaccard_rate():
    rng = np.random.default_rng(1)
    multipliers = rng.integers(1 << 32, size=160, dtype="u4") | 1
    match_rates = []
    for shingles in rng.integers(1 << 63, size=(400, 100), dtype="u8"):
        a, b = (
            minhash_signature(subset, multipliers)
            for subset in (shingles[:90], shingles[10:])
        )
        match_rates.append((a == b).mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(match_rates) == pytest.approx(math.sqrt(0.8 * 0.2 / 160), rel=0.15)


@given(st.lists(st.sets(st.integers(0, 200), min_size=1), min_size=2, max_size=6))
def test_bitset_jaccard_similarity_is_exact(sets):
    left, right = np.triu_indices(len(sets), 1)
    actual = jaccard_similarity(
        [np.array(sorted(s), np.uint64) for s in sets], left, right
    )
    assert actual.tolist() == [
        len(a & b) / len(a | b) for a, b in combinations(sets, 2)
    ]


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatching_splits_only_at_group_boundaries(keys, batch_size):
    keys = sorted(keys)
    batches = [
        pa.record_batch({"k": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["k"].to_pylist() for batch in rebatch_by_group(batches, "k")]
    assert sum(rebatched, []) == keys and all(
        a[-1] < b[0] for a, b in pairwise(rebatched)
    )


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(
    spark, as_if_large
):
    keys = array(greatest("id", lit(299)), greatest("id", lit(399)))
    items_df = spark.range(900).withColumns({"keys": keys, "load": lit(1 / 25)})

    def emit_pairs(tiles):
        ids = tiles["id"].to_numpy()
        max_tile_size = np.unique_counts(tiles["tile"]).counts.max()
        for left, right in candidate_pairs(tiles, np.array(tiles["keys"].to_pylist())):
            yield pa.record_batch(
                {"a": ids[left], "b": ids[right], "size": [max_tile_size] * len(left)}
            )

    rows = compare_in_tiles(
        items_df, items_df, emit_pairs, "a long, b long, size long"
    ).collect()
    assert sorted(tuple(sorted(row[:2])) for row in rows) == list(
        combinations(range(400), 2)
    )
    assert max(row.size for row in rows) < 80


@pytest.mark.parametrize("edges_per_task", [10**6, 900, 60])
def test_connected_components_are_independent_of_edges_per_task(spark, edges_per_task):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *combinations(range(200, 260), 2),
        (7, 7),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    roots_df = find_component_roots(
        create_local_dataframe(spark, edges, "id long, root long"), edges_per_task
    )
    membership = reference_component_membership(range(400), edges)
    assert sorted(roots_df.collect()) == [
        (node, root) for node, _, root, is_root in membership if not is_root
    ]


def test_cosine_components_match_brute_force(spark, either_join):
    rng = np.random.default_rng(1)
    unit_vectors = random_unit_vectors(400, 24, rng)
    chain = [unit_vectors[1:2]]
    for _ in range(20):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    dense_cluster = rotate_to_cosine(
        unit_vectors[[0] * 150], rng.uniform(0.96, 1, (150, 1)), rng
    )
    near_threshold = [
        rotate_to_cosine(unit_vectors[10:40], 0.9501, rng),
        rotate_to_cosine(unit_vectors[40:70], 0.9499, rng),
    ]
    matrix = np.vstack([unit_vectors, *chain, dense_cluster, *near_threshold])
    matrix = (matrix * 10.0 ** rng.integers(-30, 30, (len(matrix), 1))).astype(
        np.float32
    )
    matrix = np.vstack([matrix, matrix[[0, 5] * 40]])

    normalized = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    edges = np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1)).tolist()
    embeddings_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    actual = find_cosine_components(
        embeddings_df, miss_rate=1e-7, block_vectors=20
    ).collect()
    assert sorted(actual) == reference_component_membership(range(len(matrix)), edges)


@pytest.mark.parametrize("vectors", [1000, 10**6])
def test_lsh_bounds_miss_rate_and_false_positives_at_any_scale(vectors):
    rng = np.random.default_rng(1)
    lsh = PStableLSH.sized_for(vectors, 0.95, 0.02, seed=1)
    unit_vectors = random_unit_vectors(3000, 64, rng)
    keys, near_keys, far_keys = (
        lsh.keys(rotate_to_cosine(unit_vectors, cosine, rng))
        for cosine in (1.0, 0.95, 0.0)
    )
    assert (keys == near_keys).any(axis=1).mean() > 0.97
    assert (keys == far_keys).mean() < max(0.3 / vectors, 1e-5)


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1, 0]),
        (20, [1, 0]),
        (21, [2, 0.1]),
        (22, [1, 0, 0]),
        (23, [3, 0, 0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1, 0])], "double"
    )
    expected = reference_component_membership(
        [*range(len(invalid_vectors)), 20, 21, 22, 23], [(20, 21), (22, 23)]
    )
    assert sorted(find_cosine_components(embeddings_df).collect()) == expected
