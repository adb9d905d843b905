"""Pack documents into fixed-length training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of bounded size, and each group is packed independently.
Token ids are shuffled once, in the narrowest dtype that fits them. Long pieces are compressed with
zstandard before the shuffle, because the default shuffle codec compresses token ids poorly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tillwatch.functions.numbers import or_zero
from tillwatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    group_offsets,
    to_byte_buffer,
    concat_ranges,
)
from tillwatch.llm.frames import select_id_and_text
from tillwatch.llm.tokens import Encoder

_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens"]
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, compressed binary"
_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_OUTPUT_TOKEN_DTYPE = np.dtype("<u4")
# Added to each row's text size so that groups of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 16
# Maximum text per task, even if the session is configured with few shuffle partitions.
_BYTES_PER_TASK = 1 << 30
# Shorter pieces are better compressed by the shuffle codec, which also finds matches across rows.
_COMPRESSION_THRESHOLD_BYTES = 1 << 10


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    length: int = 2048,
    pad_id: int = 0,
    group_bytes: int = 8 << 20,
    seed: int = 1,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``. ``ids`` holds
    ``length`` little-endian uint32 token ids, padded with ``pad_id`` after the first ``n_tokens``.
    Only documents longer than a sequence are split, every ``length`` tokens. Each piece records its
    ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its
    ``offset`` in the sequence. Sequence ids are not consecutive.

    Each group holds about ``group_bytes`` of text, regardless of document length, duplicate ids or
    duplicate rows. Pieces of equal length are ordered by ``doc_id``. The result is deterministic
    for given rows and ``seed``, unless the duplicates of a single row would overflow a group, in
    which case it also depends on the input partitioning. A null or empty text is encoded as just
    the end-of-document token. Every row is packed, including those with null or duplicate ids.
    Empty input produces no sequences.
    """
    if length < 1:
        raise ValueError(f"a sequence must hold at least one token, not {length}")
    texts = select_id_and_text(documents)
    text_bytes, max_duplicate_bytes = _estimate_input_bytes(texts)
    num_groups = max(1, math.ceil(text_bytes / group_bytes))
    has_duplicate_skew = max_duplicate_bytes > group_bytes

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in encoder.encode(batches):
            pieces = _split_into_pieces(doc_ids, token_ids, doc_offsets, length)
            # Skewed input is sorted by uncompressed ids below; avoid holding both forms in the sort.
            compressed = (
                pa.nulls(len(pieces), pa.binary())
                if has_duplicate_skew
                else _compress_long_pieces(pieces)
            )
            yield pieces.append_column("compressed", compressed)

    def pack(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        return _pack_group(
            pieces, key[0].as_py() << 32, encoder.id_type, length, pad_id
        )

    pieces = texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
    hash_cols = [*_PIECE_FIELDS, "ids"]
    if has_duplicate_skew:
        # Duplicates differ only by row position. Sort first so task retries assign the same ids.
        pieces, hash_cols = pieces.sortWithinPartitions(hash_cols), [
            monotonically_increasing_id()
        ]
    pieces = pieces.withColumn(
        "group", pmod(xxhash64(lit(seed), *hash_cols), num_groups).cast("int")
    )
    pieces = pieces.withColumn("ids", when(col("compressed").isNull(), col("ids")))
    # Assign groups to partitions round-robin; hash partitioning would distribute them unevenly.
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min(num_groups, shuffle_partitions), math.ceil(text_bytes / _BYTES_PER_TASK)
    )
    grouped = pieces.repartitionById(num_partitions, col("group")).groupBy("group")
    return grouped.applyInArrow(pack, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own slice of ``ids``."""
    token_bytes = _OUTPUT_TOKEN_DTYPE.itemsize
    piece_token_ids = substring(
        "ids", col("offset") * token_bytes + 1, col("length") * token_bytes
    )
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", piece_token_ids
    )


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the first bin it fits in and return the bin indices.

    Bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so one top-down pass finds the bin and one bottom-up pass updates the tree.
    """
    num_leaves = 1 << len(sizes).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bins.append(node - num_leaves)
        free_space[node] -= size
        while node := node // 2:
            max_free = max(free_space[2 * node], free_space[2 * node + 1])
            if max_free == free_space[node]:
                break
            free_space[node] = max_free
    return bins


def _estimate_input_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return the total input bytes and an upper bound on the bytes of any one row's duplicates."""
    counts_df = texts.groupBy(
        "doc_id", (octet_length("text") + _ROW_OVERHEAD_BYTES).alias("bytes")
    ).count()
    total_bytes = col("bytes") * col("count")
    return counts_df.agg(
        or_zero(F.sum(total_bytes)), or_zero(F.max(total_bytes - col("bytes")))
    ).first()


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, length: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(doc_offsets)
    piece_counts = -(-doc_tokens // length)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = concat_ranges(0, piece_counts) * length
    lengths = np.minimum(length, doc_tokens[doc_idx] - starts)
    columns = [doc_ids.take(doc_idx), starts, lengths, doc_tokens[doc_idx]]
    return pa.record_batch(
        [*columns, to_binary_array(token_ids, lengths_to_offsets(lengths))],
        [*_PIECE_FIELDS, "ids"],
    )


def _compress_long_pieces(pieces: pa.RecordBatch) -> pa.Array:
    """Return each piece's compressed token ids, or null if it is below the size threshold."""
    compress = zstandard.ZstdCompressor(level=2).compress
    uncompressed = pieces["ids"].to_pylist()
    frames = [
        compress(ids) if len(ids) >= _COMPRESSION_THRESHOLD_BYTES else None
        for ids in uncompressed
    ]
    return pa.array(frames, pa.binary())


def _decompress_pieces(pieces: pa.Table) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed = [
        decompress(frame) if frame else None
        for frame in pieces["compressed"].to_pylist()
    ]
    token_ids = pc.coalesce(pieces["ids"], pa.array(decompressed, pieces["ids"].type))
    return pieces.select(_PIECE_FIELDS).append_column("ids", token_ids)


def _pack_group(
    pieces: pa.Table,
    first_sequence_id: int,
    id_type: np.dtype,
    length: int,
    pad_id: int,
) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = _decompress_pieces(pieces).sort_by(
        [("length", "descending"), *tiebreakers]
    )
    bins = np.array(first_fit(pieces["length"].to_numpy().tolist(), length))
    order = np.argsort(bins, kind="stable")
    pieces, bins = pieces.take(order), bins[order]

    bin_offsets = group_offsets(bins)
    token_offsets = lengths_to_offsets(pieces["length"].to_numpy())
    token_counts = np.diff(token_offsets[bin_offsets])
    sequences = np.full((len(token_counts), length), pad_id, _OUTPUT_TOKEN_DTYPE)
    token_buffer, _ = to_byte_buffer(pieces["ids"].combine_chunks())
    sequences[np.arange(length) < token_counts[:, None]] = token_buffer.view(id_type)

    offsets_in_sequence = token_offsets[:-1] - token_offsets[bin_offsets][bins]
    piece_metadata = pieces.select(_PIECE_FIELDS).append_column(
        "offset", pa.array(offsets_in_sequence)
    )
    return pa.table(
        {
            "sequence_id": first_sequence_id + np.arange(len(token_counts)),
            "n_tokens": token_counts,
            "ids": to_binary_array(
                sequences.ravel(), np.arange(len(token_counts) + 1) * length
            ),
            "pieces": pa.ListArray.from_arrays(
                bin_offsets, piece_metadata.to_struct_array().combine_chunks()
            ),
        }
    )
