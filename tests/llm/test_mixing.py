"""Tests for raking (iterative proportional fitting) and the resulting document sampling."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import collect_column
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    get_physical_plan,
    prose,
    make_documents_df,
    with_conflicting_columns,
)
from tillwatch.llm import mixing
from tillwatch.llm.mixing import TemperedShares, mix_to_targets
from tillwatch.session import create_local_dataframe

SCHEMA = "doc_id long, source string, lang string, topic int, size long, text string"


def run_mixing(spark, rows, targets, **kwargs):
    df = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    return mix_to_targets(df, col("size"), targets, **kwargs)


def expected_tokens_by_margin(rows, margin):
    totals = Counter()
    for row in rows:
        totals[row[margin]] += max(row.size or 0, 0) * row.probability
    return dict(totals)


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(1), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.randrange(2 + (lang == "de")),
                rng.randrange(100),
            )
        )
    return rows


def test_probabilities_match_reference_raking(spark, corpus):
    sources = {"web": 2, "books": 2, None: 1}
    langs = {"en": 0.6, "de": 0.4}
    targets = {
        "source": sources | {"absent": 5},
        "lang": langs,
        "topic": TemperedShares(0.5),
    }
    rows = run_mixing(spark, corpus, targets, token_share=0.2, tolerance=1e-7).collect()

    def cell_index(row):
        return [*sources].index(row.source), [*langs].index(row.lang), row.topic

    tokens = np.zeros((3, 2, 3))
    for row in rows:
        tokens[cell_index(row)] += row.size
    shares = [[*sources.values()], [*langs.values()], np.sqrt(tokens.sum(axis=(0, 1)))]
    fitted = tokens.copy()
    for axis in [0, 1, 2] * 200:
        margin = np.moveaxis(fitted, axis, -1)
        target = 0.2 * tokens.sum() * np.divide(shares[axis], sum(shares[axis]))
        margin *= target / margin.sum(axis=(0, 1))

    expected = [fitted[cell_index(row)] / tokens[cell_index(row)] for row in rows]
    assert [row.probability for row in rows] == pytest.approx(expected, rel=1e-5)
    for source, expected_tokens in expected_tokens_by_margin(rows, "source").items():
        sampled_tokens = sum(
            row.size for row in rows if row.sampled and row.source == source
        )
        assert sampled_tokens == pytest.approx(expected_tokens, rel=0.1)


def test_exhausted_source_is_fully_sampled_and_shortfall_is_redistributed(spark):
    sizes = {"rare": 10, "web": 600, "books": 300, "unwanted": 90}
    rows = [
        (n, source, "en", 0, size) for n, (source, size) in enumerate(sizes.items())
    ]
    result = run_mixing(
        spark, rows, {"source": {"rare": 1, "web": 1, "books": 1}}
    ).collect()
    expected = {"rare": 10, "web": 245, "books": 245, "unwanted": 0}
    assert expected_tokens_by_margin(result, "source") == pytest.approx(expected)


def test_join_based_raking_matches_single_task_raking(spark, corpus, monkeypatch):
    targets = {"source": TemperedShares(0.5), "topic": TemperedShares(0.9)}
    single_task = sorted(run_mixing(spark, corpus[:500], targets).collect())
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 0)
    join_based = sorted(run_mixing(spark, corpus[499::-1], targets).collect())
    assert [row.sampled for row in join_based] == [row.sampled for row in single_task]
    assert [r.probability for r in join_based] == pytest.approx(
        [r.probability for r in single_task]
    )


def test_conflicting_targets_are_logged(spark, caplog):
    rows = [(1, "web", "en", 0, 100), (2, "books", "de", 0, 100)]
    targets = {"source": {"web": 1, "books": 3}, "lang": TemperedShares(0)}
    assert collect_column(
        run_mixing(spark, rows, targets), "probability"
    ) == pytest.approx([0.5, 0.5])
    assert "out of reach" in caplog.text


def test_edge_case_rows_are_preserved_without_python_udfs_or_shuffle(spark, capsys):
    rows = [(1, "a", None, None, 10)] * 2 + [
        (None, "a", None, None, None),
        (2, "b", "en", 0, -5),
    ]
    result_df = run_mixing(
        spark, rows, {"source": TemperedShares(1), "lang": TemperedShares(1)}
    )
    assert not re.search(
        "hashpartitioning|Python|Arrow|Pandas", get_physical_plan(result_df, capsys)
    )
    actual = sorted(
        (row.source, row.probability, row.cell) for row in result_df.collect()
    )
    assert actual == [("a", 0.5, "own")] * 3 + [("b", 0.0, "own")]
    assert run_mixing(spark, [], {"source": TemperedShares(1)}).collect() == []


def test_counts_words_and_assigns_most_near_duplicates_the_same_topic(spark):
    df = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000)])
    ).orderBy("doc_id")
    counts = [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
    assert collect_column(df, mixing.word_count("text")) == [*counts, 100_000]

    texts = [
        replace_random_words(prose(seed, 400), seed, changes)
        for changes in (0, 4)
        for seed in range(60)
    ]
    df = make_documents_df(spark, enumerate(texts)).orderBy("doc_id")
    topics = np.reshape(collect_column(df, mixing.assign_pseudo_topic("text")), (2, -1))
    assert set(topics[0]) == set(range(8)) and (topics[0] == topics[1]).mean() > 0.8
