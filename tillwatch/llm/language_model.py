"""Text scoring with a context-mixing model and an exact unigram baseline.

A single pass aggregates the training texts into counts of tokens and their prefix events. These
counts are sufficient statistics for the model, in far fewer rows. Spark then materializes the
context counts, each task fits a mixer online on its partition of that table, and the fitted
parameters are averaged.

The vocabulary table can be any size. A bounded number of its most frequent rows are broadcast to
the scoring tasks. Only the remaining items are joined against it, so no frequent word becomes a hot
key. Out-of-vocabulary items are scored by a join with the context table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    when,
)

from tillwatch.functions.numbers import or_zero
from tillwatch.llm import context_mixing, context_table
from tillwatch.llm.batches import (
    lengths_to_offsets,
    iter_document_chunks,
    to_byte_buffer,
    iter_text_slices,
)
from tillwatch.llm.context_mixing import Mixer
from tillwatch.llm.context_table import ContextTable
from tillwatch.llm.frames import materialize, text_or_empty, unique_column_name
from tillwatch.llm.vocabulary import (
    CountCombiner,
    collect_frequent_tokens,
    find_count_threshold,
    tokenize,
    lookup_token_values,
)

_PREFIXES_PER_FREQUENT_TOKEN = 2
_LOOKUP_SCHEMA = (
    "tokens long, bytes long, known long, gain double, bits double, "
    "rare array<string>, rare_openings array<long>"
)


class LanguageModel(NamedTuple):
    """A fitted model: the context table, mixer, materialized vocabulary and token counts.

    The vocabulary has one row per training ``token`` and per prefix ``event``, with its count ``n``
    and its code length in ``bits``. A token's code length excludes its prefix events.
    """

    table: ContextTable
    mixer: Mixer
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int


def fit_language_model(
    training_df: DataFrame, frequent: int = 500_000
) -> LanguageModel:
    """Fit a model on each row's full ``text``. Nulls count as empty, and duplicate rows are kept.

    Counts are exact regardless of the number of contexts; at most ``frequent`` counts are
    broadcast. With no training rows, the model assigns every bit a probability of 0.5.
    """
    partial_counts = training_df.select(text_or_empty()).mapInArrow(
        _count, "token string, event long, n long"
    )
    chunks = context_table.build_chunks(
        partial_counts.groupBy("token", "event").agg(F.sum("n").alias("n"))
    )
    table = context_table.build_context_table(chunks, frequent)
    mixer = _fit_mixer(table)
    vocabulary = materialize(
        context_table.score_training_items(chunks, table, mixer), "vocabulary"
    )
    token_stats = (
        vocabulary.dropna(subset="token").agg(or_zero(F.sum("n")), count("*")).first()
    )
    return LanguageModel(table, mixer, vocabulary, *token_stats)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    smoothing: float = 0.1,
    frequent: int = 500_000,
) -> DataFrame:
    """Return the documents with ``text`` replaced by score columns.

    Text is split on ASCII whitespace, A to Z are lowercased, and an empty end-of-text token is
    appended. Each token is followed by a space. ``score`` is the log10 probability of those bytes
    under the context-mixing model, and ``bits_per_byte`` is the corresponding per-byte code length.

    ``base_score`` is the unigram log10 probability of the ``n_tokens`` tokens. With N training
    tokens, V of them distinct, a token seen c times has probability
    ``(c + smoothing) / (N + smoothing * (V + 1))`` and counts toward ``n_known`` if c > 0. Results
    do not depend on ``frequent``, the maximum number of tokens to broadcast.

    All rows are returned, regardless of id. Null or empty text has only the end-of-text token.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    vocabulary = model.vocabulary
    frequent_tokens = broadcast(
        collect_frequent_tokens(
            vocabulary.dropna(subset="token").drop("event"), frequent
        )
    )
    frequent_prefixes = broadcast(
        _collect_frequent_prefixes(vocabulary, frequent * _PREFIXES_PER_FREQUENT_TOKEN)
    )

    @arrow_udf(_LOOKUP_SCHEMA)
    def lookup_frequent(texts: pa.Array) -> pa.Array:
        chunks = (texts[text_slice] for text_slice in iter_text_slices(texts))
        lookup_args = frequent_tokens.value, frequent_prefixes.value, smoothing
        return pa.concat_arrays(
            [_lookup_frequent_items(chunk, *lookup_args) for chunk in chunks]
        )

    row_id_col, lookup_col, rare_col = (
        unique_column_name(documents, name) for name in ("row", "looked_up", "joined")
    )
    temp_columns = {
        row_id_col: monotonically_increasing_id(),
        lookup_col: lookup_frequent(text_or_empty()),
    }
    lookup_df = materialize(
        documents.withColumns(temp_columns).drop("text"), "looked-up"
    )
    rare_scores = _aggregate_rare_scores(
        lookup_df.select(col(row_id_col).alias("row"), f"{lookup_col}.*"),
        model,
        smoothing,
    )
    rare_scores = rare_scores.select(
        col("row").alias(row_id_col), struct("known", "gain", "bits").alias(rare_col)
    )

    def sum_field(name: str) -> Column:
        return col(lookup_col)[name] + or_zero(col(rare_col)[name])

    oov_log_prob = math.log10(
        smoothing / (model.tokens + smoothing * (model.distinct_tokens + 1))
    )
    score_columns = {
        "n_tokens": col(lookup_col)["tokens"],
        "n_known": sum_field("known"),
        "base_score": col(lookup_col)["tokens"] * oov_log_prob + sum_field("gain"),
        "score": sum_field("bits") * -math.log10(2),
        "bits_per_byte": sum_field("bits") / col(lookup_col)["bytes"],
    }
    return (
        lookup_df.join(rare_scores, row_id_col, "left")
        .withColumns(score_columns)
        .drop(row_id_col, lookup_col, rare_col)
    )


def _collect_frequent_prefixes(vocabulary: DataFrame, limit: int) -> pa.Table:
    prefixes = vocabulary.dropna(subset="event").drop("token")
    frequent = prefixes.where(col("n") >= find_count_threshold(prefixes, limit))
    return frequent.toArrow().combine_chunks()


def _aggregate_rare_scores(
    lookup_df: DataFrame, model: LanguageModel, smoothing: float
) -> DataFrame:
    """Aggregate ``known``, ``gain`` and ``bits`` per ``row`` over rare tokens and prefix events."""
    tokens = lookup_df.select("row", explode("rare").alias("token"))
    prefixes = lookup_df.select("row", explode("rare_openings").alias("event"))
    rare_items = tokens.unionByName(prefixes, allowMissingColumns=True)
    token_count = when(isnotnull("token"), col("n"))
    aggregations = (
        count(token_count).alias("known"),
        F.sum(log10(1 + token_count / smoothing)).alias("gain"),
        F.sum("bits").alias("bits"),
        collect_list(when(isnull("n"), struct("token", "event"))).alias("unseen"),
    )
    rare_totals = materialize(
        _join_code_lengths(rare_items, model.vocabulary)
        .groupBy("row")
        .agg(*aggregations),
        "rare-sums",
    )

    oov_items = rare_totals.select("row", inline("unseen"))
    chunks = context_table.build_chunks(
        oov_items.drop("row").distinct().withColumn("n", lit(0))
    )
    code_lengths = materialize(
        context_table.score_items(chunks, model.table, model.mixer), "unseen"
    )
    oov_totals = (
        _join_code_lengths(oov_items, code_lengths)
        .groupBy("row")
        .agg(F.sum("bits").alias("more"))
    )
    total_bits = or_zero(col("bits")) + or_zero(col("more"))
    return rare_totals.join(oov_totals, "row", "left").withColumn("bits", total_bits)


def _join_code_lengths(items: DataFrame, code_lengths: DataFrame) -> DataFrame:
    join_condition = [
        items[name].eqNullSafe(code_lengths[name]) for name in ("token", "event")
    ]
    return items.join(code_lengths, join_condition, "left").select(
        items["*"], "n", "bits"
    )


def _lookup_frequent_items(
    texts: pa.Array,
    frequent_tokens: pa.Table,
    frequent_prefixes: pa.Table,
    smoothing: float,
) -> pa.Array:
    """Return per-text totals for frequent tokens and prefix events, and lists of the rare ones."""
    tokens = tokenize(texts)
    token_counts, suffix_bits = lookup_token_values(
        tokens.distinct, frequent_tokens, ["n", "bits"]
    )
    events, offsets = context_mixing.extract_prefix_events(tokens)
    encoded = pa.array(events.view(np.int64)).dictionary_encode()
    event_counts, event_bits = lookup_token_values(
        encoded.dictionary, frequent_prefixes, ["n", "bits"], key="event"
    )
    codes = encoded.indices.to_numpy()
    rare_event_idx = np.flatnonzero((event_counts == 0)[codes])

    def sum_per_text(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values[tokens.codes], tokens.bounds[:-1])

    known_counts = sum_per_text(np.minimum(token_counts, 1).astype(np.int64))
    rare_tokens = tokens.distinct.take(tokens.codes[(token_counts == 0)[tokens.codes]])
    prefix_bits = np.add.reduceat(event_bits[codes], offsets[:-1])
    fields = {
        "tokens": np.diff(tokens.bounds),
        "bytes": sum_per_text(np.diff(to_byte_buffer(tokens.distinct)[1]) + 1),
        "known": known_counts,
        "gain": sum_per_text(np.log10(1 + token_counts / smoothing)),
        "bits": prefix_bits + sum_per_text(suffix_bits),
        "rare": pa.ListArray.from_arrays(
            lengths_to_offsets(np.diff(tokens.bounds) - known_counts), rare_tokens
        ),
        "rare_openings": pa.ListArray.from_arrays(
            np.searchsorted(rare_event_idx, offsets),
            events[rare_event_idx].view(np.int64),
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts, where each row counts either a token or a prefix event."""
    token_combiner = CountCombiner()
    prefix_combiner = CountCombiner()

    def to_batches(
        token_counts: Iterable, prefix_counts: Iterable
    ) -> Iterator[pa.RecordBatch]:
        for keys, n in token_counts:
            yield pa.record_batch(
                {"token": keys, "event": pa.nulls(len(n), "int64"), "n": n}
            )
        for keys, n in prefix_counts:
            yield pa.record_batch(
                {"token": pa.nulls(len(n), "string"), "event": keys, "n": n}
            )

    for chunk in iter_document_chunks(batches):
        tokens = tokenize(chunk["text"])
        events, event_counts = np.unique_counts(
            context_mixing.extract_prefix_events(tokens)[0]
        )
        yield from to_batches(
            token_combiner.add(
                tokens.distinct,
                np.bincount(tokens.codes, minlength=len(tokens.distinct)),
            ),
            prefix_combiner.add(pa.array(events.view(np.int64)), event_counts),
        )
    yield from to_batches(token_combiner.drain(), prefix_combiner.drain())


def _fit_mixer(table: ContextTable) -> Mixer:
    """Fit one mixer per task, then average each parameter weighted by its training bit count."""
    head = table.head

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = (parts.values for batch in batches for parts in batch["parts"])
        counted_events = (
            context_table.read_bucket(parts, head.value) for parts in buckets
        )
        fitted, support = context_mixing.fit_mixer(counted_events)
        for name, values, bit_counts in zip(Mixer._fields, fitted, support):
            indices = np.flatnonzero(bit_counts)
            columns = [
                pa.repeat(name, len(indices)),
                indices,
                values.flat[indices],
                bit_counts.flat[indices],
            ]
            yield pa.record_batch(columns, ["part", "place", "value", "bits"])

    weighted_means = (
        table.rows.mapInArrow(
            fit_partition, "part string, place long, value float, bits double"
        )
        .groupBy("part", "place")
        .agg(F.sum(col("value") * col("bits")) / F.sum("bits"))
    )
    mixer = Mixer.untrained()
    for field, index, mean in weighted_means.collect():
        getattr(mixer, field).flat[index] = mean
    return mixer
