"""A materialized table of exact context counts, of any size, and scoring by joining against it.

An *item* is a row with either a ``token`` or a prefix ``event``, and a count ``n``. The events of
the training items are hash-partitioned into buckets, whose number scales with the event count.

An event's contexts are nested: events that share a longer context also share the shorter ones. Only
the *head*, a set of frequent contexts, is broadcast, and each event is partitioned by its shortest
context outside the head. Its bucket therefore holds the complete counts for all its non-head
contexts, and no frequent context becomes a hot key. The head size affects how work is distributed,
but not the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
)

from tillwatch.functions.numbers import or_zero
from tillwatch.llm import context_mixing
from tillwatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    group_offsets,
    to_byte_buffer,
    slice_by_size,
)
from tillwatch.llm.context_mixing import EVENT_DTYPE, ContextCounts, Mixer
from tillwatch.llm.frames import materialize
from tillwatch.llm.vocabulary import find_count_threshold

_EVENTS_PER_BUCKET = _EVENTS_PER_CHUNK = 1 << 17
_OBSERVATION_BATCH_SIZE = 1_000_000
_ITEM_SCHEMA = pa.schema({"token": pa.string(), "event": pa.int64(), "n": pa.int64()})


class ContextTable(NamedTuple):
    """The broadcast ``head`` and a materialized table with one row of event counts per bucket."""

    head: Broadcast
    rows: DataFrame
    buckets: int


class ItemChunks(NamedTuple):
    """Materialized items, packed one chunk per row, and their approximate event count."""

    rows: DataFrame
    events: int


def build_chunks(items: DataFrame) -> ItemChunks:
    """Pack distinct items into sorted chunks, so that tokens with a common prefix share events."""
    sorted_items = items.select(_ITEM_SCHEMA.names).orderBy("token", "event")
    packed = sorted_items.mapInArrow(_pack_chunks, "items binary, size long")
    chunks_df = materialize(
        packed.withColumn("chunk", monotonically_increasing_id()), "chunks"
    )
    return ItemChunks(
        chunks_df.drop("size"), chunks_df.agg(or_zero(F.sum("size"))).first()[0]
    )


def build_context_table(chunks: ItemChunks, frequent: int) -> ContextTable:
    """Count all events, broadcasting at most ``frequent`` (context, byte) pairs as the head."""
    head = chunks.rows.sparkSession.sparkContext.broadcast(
        _find_frequent_contexts(chunks, frequent)
    )
    num_buckets = chunks.events // _EVENTS_PER_BUCKET + 1
    parts = collect_list(struct("chunk", "codes", "events", "times")).alias("parts")
    buckets_df = (
        _partition_events(chunks, head, num_buckets)
        .repartition("bucket")
        .groupBy("bucket")
        .agg(parts)
    )
    return ContextTable(
        head,
        materialize(buckets_df.sortWithinPartitions("bucket"), "contexts"),
        num_buckets,
    )


def read_bucket(
    parts: pa.Array, head: ContextCounts
) -> tuple[ContextCounts, np.ndarray, np.ndarray]:
    """Return a bucket's context counts merged with the head, its events, and their counts."""
    events = to_byte_buffer(parts.field("events"))[0].view(EVENT_DTYPE)
    counts = to_byte_buffer(parts.field("times"))[0].view(np.int64)
    return head.with_other_contexts(events, counts), events, counts


def score_training_items(
    chunks: ItemChunks, table: ContextTable, mixer: Mixer
) -> DataFrame:
    """Add ``bits`` to the items ``table`` was built from, whose events are already bucketed."""
    head = table.head

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            parts = row["parts"].values
            yield _score_bucket_events(parts, read_bucket(parts, head.value)[0], mixer)

    return _with_code_lengths(chunks, table.rows, score_partition)


def score_items(chunks: ItemChunks, table: ContextTable, mixer: Mixer) -> DataFrame:
    """Add ``bits`` to arbitrary items, replicating buckets if their events outnumber the table's."""
    head = table.head
    num_replicas = chunks.events // (table.buckets * _EVENTS_PER_BUCKET) + 1

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, context_counts = None, head.value
        for batch in batches:
            offsets = group_offsets(batch["bucket"].to_numpy())
            for rows in map(batch.slice, offsets, np.diff(offsets)):
                if bucket != (bucket := rows["bucket"][0].as_py()):
                    parts = rows["parts"][0].values
                    context_counts = (
                        head.value
                        if parts is None
                        else read_bucket(parts, head.value)[0]
                    )
                if len(queries := rows["asked"].drop_null()):
                    yield _score_bucket_events(queries, context_counts, mixer)

    counts_df = table.rows.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    queries_df = _partition_events(chunks, head, table.buckets).select(
        "bucket",
        pmod(F.hash("chunk"), lit(num_replicas)).alias("copy"),
        struct("chunk", "codes", "events").alias("asked"),
    )
    # Unlike a join, a sorted union sends each bucket's counts once, ahead of all its queries.
    combined_df = (
        counts_df.unionByName(queries_df, allowMissingColumns=True)
        .repartition("bucket", "copy")
        .sortWithinPartitions("bucket", isnull("parts"))
    )
    return _with_code_lengths(chunks, combined_df, score_partition)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, size = [], 0

    def serialize_pending() -> pa.RecordBatch:
        items = pa.concat_batches(pending).cast(_ITEM_SCHEMA).serialize().to_pybytes()
        return pa.record_batch({"items": [items], "size": [size]})

    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch["token"]).fill_null(0).to_numpy(), 1)
        for row_slice in slice_by_size(sizes, _EVENTS_PER_CHUNK):
            pending.append(batch[row_slice])
            if (size := size + int(sizes[row_slice].sum())) >= _EVENTS_PER_CHUNK:
                yield serialize_pending()
                pending, size = [], 0
    if pending:
        yield serialize_pending()


def _unpack_chunk(
    chunk: pa.StructScalar,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return the items, their distinct events, and each occurrence's event code and item index."""
    items = pa.ipc.read_record_batch(pa.py_buffer(chunk["items"].as_py()), _ITEM_SCHEMA)
    suffix_events, item_idx = context_mixing.extract_suffix_events(
        items["token"].fill_null("")
    )
    prefix_events = context_mixing.expand_prefix_events(
        items["event"].drop_null().to_numpy().view(np.uint64)
    )
    item_idx = np.concatenate([item_idx, np.flatnonzero(items["event"].is_valid())])
    return (
        items,
        *context_mixing.deduplicate_events(
            np.concatenate([suffix_events, prefix_events])
        ),
        item_idx,
    )


def _count_chunk_events(chunk: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    items, events, codes, item_idx = _unpack_chunk(chunk)
    counts = np.zeros(len(events), np.int64)
    np.add.at(counts, codes, items["n"].to_numpy()[item_idx])
    return events, counts


def _find_frequent_contexts(chunks: ItemChunks, limit: int) -> ContextCounts:
    """Collect the low-order contexts that meet a count threshold.

    If a context is included, so are all the shorter contexts it extends.
    """

    def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        obs_keys, counts = context_mixing.sum_counts_by_value(
            *map(np.concatenate, zip(*parts))
        )
        return pa.record_batch({"seen": obs_keys.view(np.int64), "n": counts})

    def count_observations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = []
        for chunk in _rows(batches):
            parts.extend(
                context_mixing.count_low_order_observations(*_count_chunk_events(chunk))
            )
            if sum(len(obs_keys) for obs_keys, _ in parts) >= _OBSERVATION_BATCH_SIZE:
                yield merge_counts(parts)
                parts = []
        if parts:
            yield merge_counts(parts)

    totals = (
        chunks.rows.mapInArrow(count_observations, "seen long, n long")
        .withColumn("context", shiftright("seen", 8))
        .repartition("context")
        .groupBy("context", "seen")
        .agg(F.sum("n").alias("times"))
        .select(
            "seen",
            "times",
            F.sum("times").over(Window.partitionBy("context")).alias("n"),
        )
    )
    pair_counts = materialize(totals, "short-contexts")
    head = (
        pair_counts.where(col("n") >= find_count_threshold(pair_counts, limit))
        .drop("n")
        .toArrow()
    )
    obs_keys, counts = (column.to_numpy() for column in head.columns)
    obs_keys, counts = context_mixing.sum_counts_by_value(
        obs_keys.view(np.uint64), counts
    )
    return ContextCounts(obs_keys, lengths_to_offsets(counts))


def _partition_events(
    chunks: ItemChunks, head: Broadcast, num_buckets: int
) -> DataFrame:
    """Group each chunk's distinct events by bucket, keeping their indices within the chunk."""

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rows(batches):
            events, counts = _count_chunk_events(chunk)
            bucket_ids = (
                context_mixing.compute_partition_keys(events, head.value) % num_buckets
            ).astype(np.int64)
            order = np.argsort(bucket_ids, stable=True).astype(np.int32)
            offsets = group_offsets(bucket_ids[order])
            arrays = [
                to_binary_array(a, offsets)
                for a in (order, events.take(order), counts[order])
            ]
            keys = [
                bucket_ids[order[offsets[:-1]]],
                pa.repeat(chunk["chunk"], len(offsets) - 1),
            ]
            yield pa.record_batch(
                keys + arrays, ["bucket", "chunk", "codes", "events", "times"]
            )

    schema = "bucket long, chunk long, codes binary, events binary, times binary"
    return chunks.rows.mapInArrow(assign_buckets, schema)


def _score_bucket_events(
    parts: pa.Array, context_counts: ContextCounts, mixer: Mixer
) -> pa.RecordBatch:
    events, offsets = to_byte_buffer(parts.field("events"))
    code_lengths = context_mixing.compute_code_lengths(
        context_counts, mixer, events.view(EVENT_DTYPE)
    )
    bits = to_binary_array(code_lengths, offsets // EVENT_DTYPE.itemsize)
    columns = {
        "chunk": parts.field("chunk"),
        "codes": parts.field("codes"),
        "bits": bits,
    }
    return pa.record_batch(columns)


def _with_code_lengths(
    chunks: ItemChunks, buckets_df: DataFrame, score_fn
) -> DataFrame:
    """Add ``bits`` to each item: the sum of its events' code lengths from ``score_fn``."""

    def sum_item_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rows(batches):
            items, events, codes, item_idx = _unpack_chunk(chunk)
            code_lengths = np.full(len(events), np.nan)
            bits = np.zeros(len(items))
            if (parts := chunk["parts"].values) is not None:
                event_idx, event_bits = (
                    to_byte_buffer(parts.field(name))[0] for name in ("codes", "bits")
                )
                code_lengths[event_idx.view(np.int32)] = event_bits.view(np.float64)
            np.add.at(bits, item_idx, code_lengths[codes])
            yield items.append_column("bits", pa.array(bits))

    event_scores = (
        buckets_df.mapInArrow(score_fn, "chunk long, codes binary, bits binary")
        .repartition("chunk")
        .groupBy("chunk")
        .agg(collect_list(struct("codes", "bits")).alias("parts"))
    )
    scored_chunks = chunks.rows.join(event_scores, "chunk", "left")
    return scored_chunks.mapInArrow(
        sum_item_bits, "token string, event long, n long, bits double"
    )
