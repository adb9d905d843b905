"""Pairwise comparison of items that share a hash bucket, in tiles of bounded size.

A bucket too large for one task is split into blocks by id hash, and each pair of blocks forms a
tile. A pair of items that collides in several hash tables is compared only in the first of them.
Pairs are generated inside each task, in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    xxhash64,
)

from tillwatch.llm.batches import (
    group_offsets,
    concat_ranges,
    slice_by_size,
    rebatch_by_group,
)
from tillwatch.llm.frames import materialize

PAIR_BATCH_SIZE = 1 << 19


def compare_in_tiles(
    keys_df: DataFrame,
    details_df: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to batches of complete tiles, for use with ``candidate_pairs``.

    ``keys_df`` holds each item's ``id``, its bucket ``keys`` (one per hash table) and its ``load``
    (the fraction of a block it fills). ``details_df`` is joined on ``id``, so only items that share
    a bucket have their details shuffled into tiles.
    """
    entries = keys_df.select(
        "id", "load", posexplode("keys").alias("table", "key")
    ).withColumn("key", xxhash64("table", "key"))
    shared_buckets = materialize(
        entries.groupBy("key")
        .agg(count("*").alias("items"), ceil(F.sum("load")).cast("int").alias("blocks"))
        .where(col("items") > 1)
        .drop("items"),
        "buckets",
    )
    block = pmod(xxhash64("id"), "blocks").cast("int")
    other_block = col("other")
    # Use a shuffle hash join: few entries are in a shared bucket, so sorting them all is wasteful.
    tile_assignments = (
        entries.join(shared_buckets.hint("shuffle_hash"), "key")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            "id",
            "table",
            xxhash64(
                "key", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("byte").alias("side"),
        )
    )

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile"):
            yield from compare_fn(tiles)

    return (
        tile_assignments.join(details_df, "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "id")
        .mapInArrow(compare_partition, schema)
    )


def candidate_pairs(
    tiles: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare; ``keys`` has shape (rows, tables).

    Within one block (side 0), each row is paired with all later rows. Across two blocks, rows on
    side -1 are paired with rows on side 1.
    """
    sides = tiles["side"].to_numpy()
    table_ids = tiles["table"].to_numpy()
    offsets = group_offsets(tiles["tile"].to_numpy())
    tile_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    row_idx = np.arange(len(sides))
    tile_ends = offsets[tile_idx + 1]
    right_counts = np.bincount(tile_idx, sides > 0).astype(np.int64)[tile_idx]
    pair_counts = np.select(
        [sides == 0, sides < 0], [tile_ends - row_idx - 1, right_counts]
    )

    keys_by_table = np.ascontiguousarray(keys.T)
    for row_slice in slice_by_size(pair_counts, PAIR_BATCH_SIZE):
        left = np.repeat(row_idx[row_slice], pair_counts[row_slice])
        right = concat_ranges(
            tile_ends[row_slice] - pair_counts[row_slice], pair_counts[row_slice]
        )
        pairs = []
        for table_id, table_keys in enumerate(keys_by_table):
            collides = table_keys[left] == table_keys[right]
            in_table = table_ids[left] == table_id
            pairs.append((left[collides & in_table], right[collides & in_table]))
            remaining = np.flatnonzero(~(collides | in_table))
            left, right = left[remaining], right[remaining]
        yield tuple(map(np.concatenate, zip(*pairs)))
