"""Score text quality with a weighted k-nearest-neighbour vote over labelled examples.

Each text is represented as a bag of hashed terms: words, word shapes (``Aa,`` for ``Hello,``), and
shape bigrams with a flag for repeated words. Latent semantic analysis (LSA), fitted on the labelled
examples, reduces the TF-IDF weights to a low-dimensional vector. The example vectors are broadcast,
and each task compares its texts against all of them in blocks, so scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from tillwatch.llm.batches import (
    to_binary_array,
    blocks,
    iter_document_chunks,
    hash_strings,
    splitmix64,
    split_words,
    iter_text_slices,
)
from tillwatch.llm.frames import select_id_and_text, materialize, text_or_empty

WORD_TERMS = SHAPE_TERMS = 1024
TERMS = WORD_TERMS + SHAPE_TERMS

_SHAPE_PATTERNS = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{N}+": "0"}
_TEXTS_PER_BLOCK = 128
# Similarities within this tolerance count as ties, to absorb rounding error in the matrix product.
_TIE_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """The projection from terms to latent space, and the examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    seed: int = 1,
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled by a hash of the id. This bounds the data that is
    collected to the driver (4 KB per example) and broadcast (``dimensions`` values per example).
    Other label values and null ids are ignored. Multiple labels for an id are averaged, and
    documents are deduplicated by id.
    """
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("quality").cast("double"))
        .where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_document_chunks(batches):
            features = term_frequencies(chunk["text"]).astype(np.float16)
            packed = to_binary_array(
                features.ravel(), np.arange(len(features) + 1) * TERMS
            )
            yield chunk.select(["doc_id", "label"]).append_column("terms", packed)

    training_df = (
        select_id_and_text(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .mapInArrow(extract_features, "doc_id long, label double, terms binary")
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
    )
    features, mean_labels = _collect_training_data(materialize(training_df, "examples"))
    idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    features *= idf.astype(np.float32)
    components = _top_singular_vectors(_normalize_rows(features), dimensions, seed)
    examples = _normalize_rows((features @ components).astype(np.float64))
    return QualityModel(idf[:, None] * components, examples, mean_labels)


def score_quality(documents: DataFrame, model: QualityModel, k: int = 9) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, computed from each document's full text alone.

    The score is the weighted mean label of the ``k`` examples with the highest cosine similarity,
    including ties with the k-th. Each is weighted by the odds ``cosine / (1 - cosine)``, smoothed
    near 1, so a few close examples outweigh many distant ones. Null texts and texts without words
    score 0. A text with no similar examples scores 0.5, including when the model has no examples.
    No rows are dropped.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        projection, examples, labels = broadcast_model.value
        scores = np.zeros(len(texts))
        for chunk in iter_text_slices(texts):
            features = term_frequencies(texts[chunk])
            votes = weighted_knn_vote(
                _normalize_rows(features @ projection), examples, labels, k
            )
            scores[chunk] = np.where(features.any(axis=1), votes, 0.0)
        return pa.array(scores)

    return documents.withColumn("score", score(text_or_empty()))


def weighted_knn_vote(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each unit vector's ``k`` nearest examples."""
    scores = np.full(len(vectors), 0.5)
    kth = max(0, len(examples) - k)
    for block in blocks(len(vectors) if len(examples) else 0, _TEXTS_PER_BLOCK):
        cosines = vectors[block] @ examples.T
        threshold = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        query_idx, example_idx = np.divmod(
            np.flatnonzero(cosines >= threshold), len(examples)
        )
        weights = cosines[query_idx, example_idx] / (
            1.05 - cosines[query_idx, example_idx]
        )
        total_weight = np.bincount(query_idx, weights, len(cosines))
        weighted_label_sum = np.bincount(
            query_idx, weights * labels[example_idx], len(cosines)
        )
        np.divide(
            weighted_label_sum, total_weight, out=scores[block], where=total_weight > 0
        )
    return scores.round(9)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each hashed term's relative frequency, with one row per text."""
    words = split_words(texts)
    word_shapes = words.distinct
    for pattern, replacement in _SHAPE_PATTERNS.items():
        word_shapes = pc.replace_substring_regex(word_shapes, pattern, replacement)
    word_shapes = word_shapes.dictionary_encode()
    shape_hashes = hash_strings(word_shapes.dictionary)[word_shapes.indices.to_numpy()][
        words.codes
    ]
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]

    text_idx = words.text_numbers()
    is_same_text = text_idx[1:] == text_idx[:-1]
    bigram_hashes = splitmix64(
        3 * shape_hashes[:-1] + shape_hashes[1:] + (word_hashes[1:] == word_hashes[:-1])
    )
    counts = np.zeros(len(texts) * TERMS)
    for row_idx, term_idx in (
        (text_idx, word_hashes % WORD_TERMS),
        (text_idx, WORD_TERMS + shape_hashes % SHAPE_TERMS),
        (
            text_idx[1:][is_same_text],
            WORD_TERMS + bigram_hashes[is_same_text] % SHAPE_TERMS,
        ),
    ):
        counts += np.bincount(
            row_idx * TERMS + term_idx.view(np.int64), minlength=len(counts)
        )
    return _normalize_rows(np.sqrt(counts).reshape(-1, TERMS))


def _collect_training_data(training_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of a materialized sample, ordered by ``doc_id``.

    Rows are streamed into a preallocated matrix to avoid holding a second copy of the features.
    """
    labels = dict(sorted(training_df.select("doc_id", "label").collect()))
    features = np.zeros((len(labels), TERMS), np.float32)
    features_by_id = dict(zip(labels, features))
    for example in training_df.toLocalIterator():
        features_by_id[example.doc_id][:] = np.frombuffer(example.terms, np.float16)
    return features, np.array([*labels.values()])


def _top_singular_vectors(tfidf: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Compute the top right singular vectors by subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(seed).standard_normal(
        (TERMS, 2 * dimensions), np.float32
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(tfidf.T @ (tfidf @ basis))
    _, singular_values, vt = np.linalg.svd(tfidf @ basis, full_matrices=False)
    return basis @ vt[singular_values > 1e-4][:dimensions].T


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
