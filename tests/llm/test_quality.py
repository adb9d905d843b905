"""Tests for the quality classifier against a brute-force k-NN vote and on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    prose,
    make_documents_df,
    write_corpus,
)
from tillwatch.llm import queries
from tillwatch.llm.quality import fit_quality_model, score_quality, weighted_knn_vote
from tillwatch.session import create_local_dataframe


def make_corrupted_text(seed):
    """Return prose that is deliberately corrupted in one of three ways, chosen by the seed."""
    words = prose(seed).split()
    variants = [
        " ~~ ".join(words),
        "?? ".join(words).upper(),
        " ".join(sorted(words[:5] * 24)),
    ]
    return variants[seed % 3]


TEXTS = [
    make_corrupted_text(doc_id) if doc_id % 4 == 0 else prose(doc_id)
    for doc_id in range(240)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(240)]


def make_labels_df(spark, labels):
    return create_local_dataframe(spark, labels, "doc_id long, quality int")


def test_blockwise_knn_vote_matches_brute_force():
    rng = np.random.default_rng(1)
    unit_vectors = rng.normal(size=(500, 6))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    vectors = unit_vectors[:300]
    examples = unit_vectors[300:]
    labels = rng.integers(2, size=200)
    expected = []
    for cosines in vectors @ examples.T:
        nearest = np.argsort(-cosines)[:5]
        weights = cosines[nearest] / (1.05 - cosines[nearest])
        expected.append(np.average(labels[nearest], weights=weights))
    assert weighted_knn_vote(vectors, examples, labels, 5) == pytest.approx(
        expected, abs=1e-8
    )


def test_knn_vote_includes_all_tied_neighbours():
    assert weighted_knn_vote(
        np.ones((1, 1)), np.ones((4, 1)), np.array([1, 0, 0, 0]), 2
    ).tolist() == [0.25]


def test_per_class_recall_on_held_out_sample_documents(spark, sample):
    labels_df = queries.read_table(spark, sample, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    recall_df = held_out_df.groupBy("quality").agg(
        avg((col("predicted") == col("quality")).cast("int"))
    )
    assert (
        all(recall > 0.9 for _, recall in recall_df.collect())
        and recall_df.count() == 2
    )


def test_held_out_labels_ids_and_sources_do_not_leak_into_scores(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(240)]
    flipped = [(doc_id, label ^ held_out[doc_id]) for doc_id, label in LABELS]
    copies = [
        (1000 + doc_id, text, "xx", "elsewhere") for doc_id, text in enumerate(TEXTS)
    ]
    baseline = write_corpus(tmp_path / "a", documents=enumerate(TEXTS), labels=LABELS)
    altered = write_corpus(
        tmp_path / "b", documents=[*enumerate(TEXTS), *copies], labels=flipped
    )

    rows, altered_rows = (
        sorted(queries.quality_scores(spark, f).collect()) for f in (baseline, altered)
    )
    assert [row.held_out for row in rows] == held_out
    assert [row.predicted for row in rows] == [label for _, label in LABELS]
    assert [row.score for row in altered_rows] == pytest.approx(
        [row.score for row in rows] * 2
    )


def test_caps_training_examples_and_scores_full_texts_without_shuffle(spark, capsys):
    df = make_documents_df(spark, enumerate(TEXTS))
    model = fit_quality_model(df, make_labels_df(spark, LABELS), max_examples=150)
    assert len(model.examples) == 150

    long_texts = [
        (0, prose(1, 3000) + " " + make_corrupted_text(3) * 2000),
        (1, prose(1, 200_000)),
    ]
    scored_df = score_quality(make_documents_df(spark, long_texts), model)
    assert [round(row.score) for row in scored_df.orderBy("doc_id").collect()] == [0, 1]
    assert "hashpartitioning" not in get_physical_plan(scored_df, capsys)


def test_edge_case_rows_and_labels_produce_well_defined_scores(spark):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(1)),
        (50, prose(2)),
        (None, prose(3)),
        (None, None),
    ]
    df = make_documents_df(spark, texts)
    edge_case_labels = [
        (50, 1),
        (50, 0),
        (50, 1),
        (50, 1),
        (3, None),
        (4, 7),
        (None, 0),
        (99, 0),
        (0, 0),
    ]
    for labels, non_blank_scores in [(edge_case_labels, {0.5, 0.75}), ([], {0.5})]:
        rows = score_quality(
            df, fit_quality_model(df, make_labels_df(spark, labels))
        ).collect()
        assert len(rows) == len(texts)
        assert {row.score for row in rows if not (row.text or "").strip()} == {0.0}
        assert {row.score for row in rows if (row.text or "").strip()} | {
            0.5
        } == non_blank_scores
