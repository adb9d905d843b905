"""Near-duplicate embedding detection using Euclidean p-stable LSH and exact cosine verification.

For unit vectors, a cosine similarity of at least c implies a distance of at most sqrt(2 - 2c). Each
hash value is a quantized, randomly offset Gaussian projection, and each table combines several hash
values into a bucket key (Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions", 2004). Exact duplicates are collapsed before hashing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, size, struct, when, xxhash64

from tillwatch.llm.batches import blocks
from tillwatch.llm.buckets import candidate_pairs, compare_in_tiles
from tillwatch.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_links,
)
from tillwatch.llm.frames import materialize
from tillwatch.llm.vectors import (
    to_list_array,
    to_matrix,
    group_indices_by_dimension,
    deduplicate_vectors_by_id,
    is_valid_vector,
    l2_normalize,
)

# Cell width as a multiple of the distance threshold. This value minimizes the number of tables.
_CELL_WIDTH = 6
# Expected number of unrelated vectors that share a given vector's bucket.
_RANDOM_COLLISIONS_PER_BUCKET = 0.1
_ELEMENTS_PER_CHUNK = 1 << 18
# Quantization steps for vectors and projection directions. They make the products exact, so hash
# values are deterministic across machines and batches.
_VECTOR_GRID, _DIRECTION_GRID = 2.0**-24, 2.0**-12


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables, each keyed by ``projections`` quantized to ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 1

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_rate: float, seed: int
    ) -> PStableLSH:
        """Choose enough projections to separate orthogonal vectors and tables for ``miss_rate``."""
        max_distance = max(math.sqrt(2 - 2 * min_cosine), 0.01)
        width = _CELL_WIDTH * max_distance
        target_buckets = max(num_vectors, 1) / _RANDOM_COLLISIONS_PER_BUCKET
        projections = math.ceil(
            -math.log(target_buckets)
            / math.log(_collision_probability(width / math.sqrt(2)))
        )
        table_recall = _collision_probability(_CELL_WIDTH) ** projections
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-table_recall)),
            projections,
            width,
            seed,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector in each hash table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        num_hashes = self.tables * self.projections
        directions = _quantize(
            rng.standard_normal((unit_vectors.shape[1], num_hashes)), _DIRECTION_GRID
        )
        offsets = rng.uniform(0, self.width, num_hashes)
        *multipliers, key_offset = rng.integers(1 << 63, size=self.projections + 1) | 1
        keys = np.empty((len(unit_vectors), self.tables), np.int64)
        for chunk in blocks(
            len(unit_vectors), max(1, _ELEMENTS_PER_CHUNK // num_hashes)
        ):
            projected = _quantize(unit_vectors[chunk], _VECTOR_GRID) @ directions
            cells = np.floor((projected + offsets) / self.width).astype(np.int64)
            keys[chunk] = (
                cells.reshape(-1, self.tables, self.projections) @ multipliers
                + key_offset
            )
        return keys


def find_cosine_components(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-3,
    block_vectors: int = 1024,
    seed: int = 1,
) -> DataFrame:
    """Group near-duplicate vectors into connected components by cosine similarity.

    Returns one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.
    ``component_id`` is the smallest id in the component, and ``kept`` is true for that vector.

    Pairs below ``min_cosine`` are never linked. A pair exactly at the threshold is missed with
    probability ``miss_rate``, and more similar pairs far less often. The number of hash tables
    scales with the input size to maintain this rate.

    Vectors that are null, zero, or contain a null or non-finite element are never linked, nor are
    vectors of different dimensions. Rows with a null id are dropped and ids are deduplicated.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("the cosine must be in (0, 1] and the miss rate in (0, 1)")
    fingerprint_parts = [
        xxhash64(lit(salt), "vector", size("vector")) for salt in (1, 2)
    ]
    vectors_df = deduplicate_vectors_by_id(embeddings).withColumn(
        "fingerprint", when(is_valid_vector("vector"), struct(*fingerprint_parts))
    )
    distinct_df = materialize(
        vectors_df.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.min("id"), count("*"), first("vector"))
        .toDF("fingerprint", "id", "copies", "vector"),
        "originals",
    )
    lsh = PStableLSH.sized_for(distinct_df.count(), min_cosine, miss_rate, seed)

    def compute_bucket_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in map(batch.take, group_indices_by_dimension(batch["vector"])):
                keys = lsh.keys(l2_normalize(to_matrix(rows["vector"])))
                yield pa.record_batch({"id": rows["id"], "keys": to_list_array(keys)})

    def verify_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for tiles in map(batch.take, group_indices_by_dimension(batch["vector"])):
            ids, first_indices, inverse = np.unique(
                tiles["id"], return_index=True, return_inverse=True
            )
            unit_vectors = l2_normalize(to_matrix(tiles["vector"])[first_indices])
            copy_counts = tiles["copies"].to_numpy()[first_indices]
            for pairs in candidate_pairs(tiles, lsh.keys(unit_vectors)[inverse]):
                left, right = inverse[pairs[0]], inverse[pairs[1]]
                is_match = _cosine_similarities(unit_vectors, left, right) >= min_cosine
                yield summarise_links(ids, copy_counts, left[is_match], right[is_match])

    payload_df = distinct_df.select("id", "copies", "vector")
    keys_df = payload_df.mapInArrow(compute_bucket_keys, "id long, keys array<long>")
    keys_df = keys_df.withColumn("load", lit(1 / block_vectors))
    link_summaries_df = compare_in_tiles(
        keys_df, payload_df, verify_candidates, LINK_SUMMARY_SCHEMA
    )
    return assign_components(vectors_df, distinct_df, link_summaries_df).select(
        col("id").alias("vec_id"),
        "n_links",
        col("component").alias("component_id"),
        (col("id") == col("component")).alias("kept"),
    )


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    similarities = np.empty(len(left))
    for chunk in blocks(
        len(left), max(1, _ELEMENTS_PER_CHUNK // unit_vectors.shape[1])
    ):
        similarities[chunk] = np.einsum(
            "ij,ij->i", unit_vectors[left[chunk]], unit_vectors[right[chunk]]
        )
    return similarities


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide, given ``ratio`` = cell width / distance."""
    boundary_term = math.sqrt(2 / math.pi) / ratio * -math.expm1(-ratio * ratio / 2)
    return math.erf(ratio / math.sqrt(2)) - boundary_term


def _quantize(values: np.ndarray, step: float) -> np.ndarray:
    return np.rint(values / step) * step
