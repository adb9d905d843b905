"""Tests for the unigram baseline against its formula, and for context mixing on unseen texts."""

import math
import random
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import collect_column
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, make_documents_df, write_corpus
from tillwatch.llm import context_mixing, context_table, queries, vocabulary
from tillwatch.llm.batches import lengths_to_offsets, splitmix64
from tillwatch.llm.language_model import fit_language_model, score_texts

TEXTS = [*EDGE_CASE_TEXTS * 3, *map(prose, range(150)), prose(999, 40_000)]
PHRASE = "one red fox met two old owls at dusk"


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            score
        )


def extract_events(*texts):
    tokens = vocabulary.tokenize(pa.array([text or "" for text in texts]))
    suffix_events, _ = context_mixing.extract_suffix_events(
        tokens.distinct.take(tokens.codes)
    )
    prefix_events = context_mixing.expand_prefix_events(
        context_mixing.extract_prefix_events(tokens)[0]
    )
    return np.concatenate([prefix_events, suffix_events])


def build_counts(texts):
    keys, key_counts = np.unique(
        context_mixing.build_observation_keys(extract_events(*texts)),
        return_counts=True,
    )
    return context_mixing.ContextCounts(keys, lengths_to_offsets(key_counts))


def collect_model_counts(model):
    head = model.table.head.value
    partial_counts = [(head.seen, np.diff(head.sums))]
    for bucket in model.table.rows.toArrow()["parts"]:
        counts = context_table.read_bucket(bucket.values, head)[0]
        not_in_head = ~head.has_context(counts.seen)
        partial_counts.append(
            (counts.seen[not_in_head], np.diff(counts.sums)[not_in_head])
        )
    keys, key_counts = context_mixing.sum_counts_by_value(
        *map(np.concatenate, zip(*partial_counts))
    )
    return context_mixing.ContextCounts(keys, lengths_to_offsets(key_counts))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, enumerate([*TEXTS, *[PHRASE] * 20]))
    )


def bits_per_byte(spark, model, texts):
    scored_df = score_texts(make_documents_df(spark, enumerate(texts)), model)
    return collect_column(scored_df.orderBy("doc_id"), "bits_per_byte")


def test_base_scores_match_reference_and_held_out_texts_do_not_leak(spark, tmp_path):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(TEXTS))
    ]
    train_texts = [
        text for text, is_held_out in zip(TEXTS, held_out) if not is_held_out
    ]
    altered_texts = [
        "other words" if is_held_out else text
        for text, is_held_out in zip(TEXTS, held_out)
    ]
    rows, altered_rows = (
        sorted(queries.language_model_scores(spark, folder).collect())
        for folder in (
            write_corpus(tmp_path / "a", documents=enumerate(TEXTS)),
            write_corpus(tmp_path / "b", documents=enumerate(altered_texts)),
        )
    )
    assert [row.held_out for row in rows] == held_out
    assert [(r.n_tokens, r.n_known, r.base_score) for r in rows] == [
        *reference_unigram_scores(train_texts, TEXTS)
    ]
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    assert all(-math.inf < row.score < 0 for row in rows)
    train_scores, altered_train_scores = (
        [r.score for r in run if not r.held_out] for run in (rows, altered_rows)
    )
    assert train_scores == pytest.approx(altered_train_scores)


@pytest.mark.parametrize("frequent", [0, 40])
def test_rare_words_are_fully_scored_with_null_or_duplicate_ids(
    spark, as_if_large, frequent
):
    texts = [*TEXTS[:60], *TEXTS[25:40]]
    docs_df = make_documents_df(
        spark, [(None if i % 2 else 1, text) for i, text in enumerate(texts)]
    )
    model = fit_language_model(make_documents_df(spark, enumerate(TEXTS[:45])))
    rows = score_texts(
        docs_df.withColumn("copy", docs_df.text), model, frequent=frequent
    ).collect()
    assert Counter((row.copy, row.row) for row in rows) == Counter(
        (text, "own") for text in texts
    )
    expected = reference_unigram_scores(TEXTS[:45], [row.copy for row in rows])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == list(
        expected
    )
    counts = build_counts(TEXTS[:45])
    for row in rows:
        code_lengths = context_mixing.compute_code_lengths(
            counts, model.mixer, extract_events(row.copy)
        )
        assert row.score == pytest.approx(code_lengths.sum() * -math.log10(2))
        assert row.bits_per_byte == pytest.approx(code_lengths.mean())


@pytest.mark.parametrize("frequent, trained", [(0, 60), (2000, 60), (200, 3)])
def test_bucketed_scores_match_single_table_scores(
    spark, as_if_large, frequent, trained
):
    train_texts = TEXTS[60 - trained : 60]
    texts = TEXTS[:90]
    with patch.multiple(context_table, _EVENTS_PER_BUCKET=500, _EVENTS_PER_CHUNK=700):
        model = fit_language_model(
            make_documents_df(spark, enumerate(train_texts)), frequent
        )
        actual = bits_per_byte(spark, model, texts)
    assert model.table.rows.count() > 1 and len(model.table.head.value.seen) <= frequent
    counts = build_counts(train_texts)
    expected = [
        context_mixing.compute_code_lengths(
            counts, model.mixer, extract_events(text)
        ).mean()
        for text in texts
    ]
    assert actual == pytest.approx(expected)


def test_unseen_contexts_do_not_collide_with_seen_contexts(spark):
    # The training and scored texts are random strings over disjoint alphabets.
    choices = random.Random(1).choices
    train_texts = [
        " ".join("".join(choices("abcdefghijklm", k=9)) for _ in range(5000))
    ]
    model = fit_language_model(make_documents_df(spark, enumerate(train_texts)))
    model = model._replace(mixer=context_mixing.Mixer.untrained())
    word = "".join(choices("nopqrstuvwxyz", k=2010))
    scored_df = score_texts(
        make_documents_df(spark, enumerate([word[:10], word])), model
    )
    short_score, long_score = collect_column(scored_df.orderBy("doc_id"), "score")
    assert (short_score - long_score) / math.log10(2) == pytest.approx(8 * 2000)


@given(st.lists(st.text("abÉZ \n\x00"), min_size=1))
def test_each_byte_yields_event_with_preceding_bytes_and_word_prefix(texts):
    expected = []
    for text in texts:
        normalized = b" " + b"".join((token or b"") + b" " for token in tokens_of(text))
        for offset in range(1, len(normalized)):
            word_prefix = enumerate(normalized[:offset].rpartition(b" ")[2], start=1)
            byte_hashes = splitmix64(
                np.array(
                    [position << 8 | byte for position, byte in word_prefix], np.uint64
                )
            )
            recent_bytes = int.from_bytes(normalized[max(0, offset - 4) : offset + 1])
            expected.append((sum(byte_hashes.tolist()) % 2**64, recent_bytes))
    assert sorted(extract_events(*texts).tolist()) == sorted(expected)


@given(st.lists(st.lists(st.integers(0, 9), min_size=1, unique=True)))
def test_combiner_preserves_counts_when_buffer_overflows(key_batches):
    combiner = vocabulary.CountCombiner()
    actual = Counter()
    with patch.object(vocabulary, "_ROWS_AT_A_TIME", 6):
        flushed = [
            batch
            for keys in key_batches
            for batch in combiner.add(pa.array(keys), np.ones(len(keys)))
        ]
    for keys, counts in [*flushed, *combiner.drain()]:
        actual.update(dict(zip(keys.to_pylist(), counts)))
    assert actual == Counter(sum(key_batches, []))


def test_context_table_counts_every_bit_in_every_context(spark, as_if_large):
    texts = TEXTS[20:60]
    counts = collect_model_counts(
        fit_language_model(make_documents_df(spark, enumerate(texts)))
    )
    assert 8 * counts.sums[-1] == 5 * 8 * len(extract_events(*texts))


def test_large_counts_are_not_rounded(spark):
    untrained_mixer = context_mixing.Mixer.untrained()
    with patch("tillwatch.llm.language_model._fit_mixer", return_value=untrained_mixer):
        model = fit_language_model(make_documents_df(spark, enumerate([""] * 1000)))
    expected = 8 * math.log2(1000.5 / 1000.25)
    assert bits_per_byte(spark, model, [""]) == pytest.approx([expected], rel=1e-4)


def test_next_byte_probabilities_sum_to_one(model):
    counts = collect_model_counts(model)
    for event in extract_events("Kalo unseen mine"):
        candidate_events = np.repeat(event, 256)
        candidate_events["recent"] = event["recent"] >> 8 << 8 | np.arange(
            256, dtype=np.uint64
        )
        code_lengths = context_mixing.compute_code_lengths(
            counts, model.mixer, candidate_events
        )
        assert (2.0**-code_lengths).sum() == pytest.approx(1, abs=1e-4)


def test_unseen_prose_and_known_phrase_cost_fewer_bits_than_scrambled_text(
    spark, model
):
    unseen_text = prose(5000, 2000)
    scrambled_text = "".join(random.Random(1).sample(unseen_text, len(unseen_text)))
    reversed_phrase = " ".join(reversed(PHRASE.split()))
    bpb = bits_per_byte(
        spark, model, [unseen_text, scrambled_text, PHRASE, reversed_phrase]
    )
    assert bpb[0] < 2.4 and bpb[1] > 2 * bpb[0] and bpb[3] > 1.5 * bpb[2]

    untrained_mixer = context_mixing.Mixer.untrained()
    assert (
        bpb[0]
        < context_mixing.compute_code_lengths(
            collect_model_counts(model), untrained_mixer, extract_events(unseen_text)
        ).mean()
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert bits_per_byte(spark, empty_model, EDGE_CASE_TEXTS) == pytest.approx(
        [8] * len(EDGE_CASE_TEXTS)
    )
