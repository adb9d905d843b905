"""Word shingling, MinHash signatures, Bayesian pruning bounds and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import (
    blocks,
    hash_strings,
    splitmix64,
    split_words,
    iter_text_slices,
)

SIGNATURE_DTYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 1024
_BITSET_BATCH_BITS = 1 << 15
_WORD_BATCH_SIZE = 1 << 17


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's lower-cased word shingles.

    A text with fewer than ``shingle_size`` words, or none, yields one shingle for the whole text.
    """
    for chunk in iter_text_slices(texts):
        words = split_words(texts[chunk])
        hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
        # Zero-pad each text so that short texts still produce a full shingle.
        padded = np.insert(hashes, np.repeat(words.bounds[1:], shingle_size), 0)
        shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            shingles = shingles * 0x9E3779B97F4A7C15 + padded[offset:][: len(shingles)]
        shingles = splitmix64(shingles)
        for i, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
            doc_shingles = np.sort(
                shingles[start + i * shingle_size :][
                    : max(1, stop - start - shingle_size + 1)
                ]
            )
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature, keeping 16 bits of the minimum hash per permutation.

    Each odd 32-bit multiplier defines one permutation.
    """
    hashes = shingles.astype(np.uint32) | 1
    block_minima = [
        (multipliers[:, None] * hashes[block]).min(axis=1)
        for block in blocks(len(hashes), _SHINGLE_BATCH_SIZE)
    ]
    return (np.min(block_minima, axis=0) >> 1).astype(SIGNATURE_DTYPE)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches among ``compared`` values that a pair needs to avoid pruning.

    Each value matches with probability equal to the pair's Jaccard similarity. Under a uniform
    prior, m matches give the posterior Beta(m + 1, compared - m + 1). A pair is kept while the
    posterior probability of a similarity >= ``threshold`` is at least ``tolerance`` (Satuluri and
    Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012). A pair
    with no mismatches is always kept.
    """
    # The upper tail of this Beta distribution equals the CDF of a binomial with one more trial.
    binomial_pmf = np.ones(1)
    for _ in range(compared + 1):
        binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
    return min(compared, int(np.searchsorted(np.cumsum(binomial_pmf), tolerance)))


def jaccard_similarity(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarity for the given pairs, using bitsets of shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    column_idx = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersection_sizes = np.zeros(len(left), np.int64)
    for column_slice in blocks(column_idx.max(initial=-1) + 1, _BITSET_BATCH_BITS):
        entries = slice(
            *np.searchsorted(column_idx, [column_slice.start, column_slice.stop])
        )
        word, bit = np.divmod(column_idx[entries] - column_slice.start, 64)
        bitsets = np.zeros((len(sets), word[-1] + 1), np.uint64)
        np.add.at(
            bitsets.ravel(),
            set_idx[entries] * bitsets.shape[1] + word,
            1 << bit.astype(np.uint64),
        )
        for pair_slice in blocks(len(left), _WORD_BATCH_SIZE // bitsets.shape[1]):
            intersection = bitsets[left[pair_slice]] & bitsets[right[pair_slice]]
            intersection_sizes[pair_slice] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
