"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle sets into one representative with a copy count.
2. Generate candidate pairs from representatives that share an LSH band of their MinHash signatures.
3. Compare each pair's signatures incrementally, pruning the pair as soon as the posterior
   probability that it reaches the threshold falls below the tolerance.
4. Join the remaining candidates to their texts and compare their shingle sets exactly.

Candidate pairs in a tile are shuffled as one bitmask per document, never as one row per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    substring,
)

from tillwatch.llm.batches import (
    to_binary_array,
    blocks,
    lengths_to_offsets,
    iter_document_chunks,
    group_offsets,
    to_byte_buffer,
    splitmix64,
    rebatch_by_group,
)
from tillwatch.llm.buckets import PAIR_BATCH_SIZE, candidate_pairs, compare_in_tiles
from tillwatch.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_links,
)
from tillwatch.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    materialize,
)
from tillwatch.llm.shingles import (
    SIGNATURE_DTYPE,
    jaccard_similarity,
    least_matches,
    minhash_signature,
    shingle_sets,
)

_SKETCH_SCHEMA = "id long, fingerprint binary, bytes long, signature binary"
_CANDIDATE_SCHEMA = "tile long, seat long, id long, copies long, partners binary"


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Banding misses a pair of similarity s with probability ``(1 - s ** band_size) ** bands``. With
    the defaults this is 3 in a million at 0.8, and pruning loses even fewer. A lower threshold
    needs more or shorter bands. A block holds about ``block_documents`` texts or ``block_bytes``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-7
    block_documents: int = 1024
    block_bytes: int = 4 << 20
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                f"shingles need a word, and the threshold must be in (0, 1]: {self}"
            )
        if (1 - self.threshold**self.band_size) ** self.bands > 0.01:
            raise ValueError(
                f"these bands would miss over 1% of the weakest links: {self}"
            )


def jaccard_classes(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster documents and return ``doc_id``, ``n_links``, ``class_id`` and ``kept`` for each.

    Two documents are linked if their similarity is at least the threshold. ``n_links`` counts a
    document's links, including exact duplicates. ``class_id`` is the smallest id in its connected
    component, and ``kept`` is true for the document with that id.

    Text is lower-cased and split on ASCII whitespace. A text shorter than one shingle links only to
    texts with exactly the same words, so null and empty texts are duplicates of each other. Rows
    with a null id are dropped. Rows that share an id are deduplicated, keeping the text that sorts
    first.
    """
    return _cluster_texts(
        deduplicate_by_id(select_id_and_text(documents), "doc_id", col("text")),
        settings,
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_classes`` cluster, with all columns.

    Ties between rows with the same id and text are broken by a hash of the whole row.
    """
    documents = deduplicate_by_id(documents, "doc_id", col("text"))
    clusters = _cluster_texts(select_id_and_text(documents), settings)
    duplicate_ids = materialize(
        clusters.where(~col("kept")).select("doc_id"), "surplus"
    )
    return documents.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _cluster_texts(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    texts = texts.withColumnRenamed("doc_id", "id")
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, settings), _SKETCH_SCHEMA),
        "sketches",
    )
    representatives = materialize(
        sketches.groupBy("fingerprint").agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            first("signature").alias("signature"),
        ),
        "originals",
    )

    band_bytes = settings.band_size * SIGNATURE_DTYPE.itemsize
    bands = [
        substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(settings.bands)
    ]
    load = greatest(
        col("bytes") / settings.block_bytes, lit(1 / settings.block_documents)
    )
    keyed = representatives.withColumns(
        {"keys": array(*bands), "load": least(load, lit(1))}
    )
    payload = representatives.select("id", "copies", "signature")
    candidates = compare_in_tiles(
        keyed, payload, partial(_prune_candidates, settings), _CANDIDATE_SCHEMA
    )
    candidates = materialize(candidates, "candidates")

    link_summaries = (
        texts.join(broadcast_if_small(candidates.select("id")), "id", "left_semi")
        .join(candidates, "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "seat")
        .mapInArrow(partial(_verify_candidates, settings), LINK_SUMMARY_SCHEMA)
    )
    return assign_components(sketches, representatives, link_summaries).select(
        col("id").alias("doc_id"),
        "n_links",
        col("component").alias("class_id"),
        (col("id") == col("component")).alias("kept"),
    )


def _compute_sketches(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(settings.seed)
    multipliers = (
        rng.integers(1 << 32, size=settings.bands * settings.band_size, dtype="u4") | 1
    )
    for chunk in iter_document_chunks(batches):
        sets = list(shingle_sets(chunk["text"], settings.shingle_words))
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "bytes": np.diff(to_byte_buffer(chunk["text"])[1]),
                "signature": [
                    minhash_signature(shingles, multipliers).tobytes()
                    for shingles in sets
                ],
            }
        )


def _prune_candidates(
    settings: JaccardSettings, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Prune candidate pairs by signature and yield the rows that are still in a pair.

    ``seat`` is the row's index within its tile, and ``partners`` is a bitmask of the later rows in
    that tile that it is paired with.
    """
    signatures = (
        to_byte_buffer(tiles["signature"])[0]
        .view(SIGNATURE_DTYPE)
        .reshape(len(tiles), -1)
    )
    band_keys = np.zeros((len(tiles), settings.bands), np.uint64)
    for offset in range(settings.band_size):
        band_keys = splitmix64(band_keys + signatures[:, offset :: settings.band_size])
    get_min_matches = partial(
        least_matches, threshold=settings.threshold, tolerance=settings.tolerance
    )
    steps = [
        (signatures[:, step].copy(), get_min_matches(step.stop))
        for step in blocks(signatures.shape[1], settings.values_per_step)
    ]

    tile_offsets = group_offsets(tiles["tile"].to_numpy())
    positions = np.arange(len(tiles)) - np.repeat(
        tile_offsets[:-1], np.diff(tile_offsets)
    )
    mask_offsets = lengths_to_offsets(
        np.repeat(-(-np.diff(tile_offsets) // 8), np.diff(tile_offsets))
    )
    masks = np.zeros(mask_offsets[-1], np.uint8)
    is_candidate = np.zeros(len(tiles), bool)
    for left, right in candidate_pairs(tiles, band_keys):
        matches = np.zeros(len(left), np.int32)
        for values, min_matches in steps:
            matches += (values[left] == values[right]).sum(axis=1, dtype=np.int32)
            keep_idx = np.flatnonzero(matches >= min_matches)
            left = left[keep_idx]
            right = right[keep_idx]
            matches = matches[keep_idx]
        byte, bit = np.divmod(positions[right], 8)
        np.add.at(masks, mask_offsets[left] + byte, 128 >> bit.astype(np.uint8))
        is_candidate[left] = is_candidate[right] = True
    pair_masks = to_binary_array(masks, mask_offsets)
    columns = [tiles["tile"], positions, tiles["id"], tiles["copies"], pair_masks]
    yield pa.record_batch(columns, ["tile", "seat", "id", "copies", "partners"]).filter(
        is_candidate
    )


def _verify_candidates(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, "tile"):
        ids, copy_counts, positions = (
            tiles[name].to_numpy() for name in ("id", "copies", "seat")
        )
        masks, mask_offsets = to_byte_buffer(tiles["partners"])
        all_sets = shingle_sets(tiles["text"], settings.shingle_words)
        link_summaries = []
        for start, stop in pairwise(group_offsets(tiles["tile"].to_numpy())):
            sets = list(islice(all_sets, stop - start))
            pair_masks = masks[mask_offsets[start] : mask_offsets[stop]].reshape(
                len(sets), -1
            )
            pairs = np.flatnonzero(
                np.unpackbits(pair_masks, axis=1)[:, positions[start:stop]]
            )
            for block in blocks(len(pairs), PAIR_BATCH_SIZE):
                left, right = np.divmod(pairs[block], len(sets))
                is_linked = jaccard_similarity(sets, left, right) >= settings.threshold
                members = ids[start:stop], copy_counts[start:stop]
                link_summaries.append(
                    summarise_links(*members, left[is_linked], right[is_linked])
                )
        yield pa.concat_batches(link_summaries)
