"""Tokenization and token frequency helpers for language models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length

from tillwatch.llm.batches import EncodedWords, split_words

# End-of-text marker. Words are never empty, so it cannot collide with a real token.
END_TOKEN = ""

_MAX_FREQUENT_TOKEN_LENGTH = 32
_ROWS_AT_A_TIME = 400_000


def tokenize(texts: pa.Array) -> EncodedWords:
    """Split each text into ASCII-lowercased words and append ``END_TOKEN``, which has code 0."""
    words = split_words(pc.ascii_lower(texts))
    return EncodedWords(
        pa.concat_arrays([pa.array([END_TOKEN]), words.distinct]),
        np.insert(words.codes + 1, words.bounds[1:], 0),
        words.bounds + np.arange(len(words.bounds)),
    )


def find_count_threshold(counts_df: DataFrame, limit: int) -> int:
    """Return a threshold that ``n`` reaches in at most ``limit`` rows of a materialized table."""
    histogram_df = counts_df.groupBy(length(F.bin("n")).alias("digits")).count()
    for bit_length, num_rows in sorted(histogram_df.collect(), reverse=True):
        if (limit := limit - num_rows) < 0:
            return 1 << bit_length
    return 1


def collect_frequent_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent tokens, excluding long ones.

    ``vocabulary`` should be a materialized table with a ``token`` column and its count ``n``.
    """
    min_count = find_count_threshold(vocabulary, limit)
    is_short = octet_length("token") <= _MAX_FREQUENT_TOKEN_LENGTH
    return (
        vocabulary.where(is_short & (col("n") >= min_count)).toArrow().combine_chunks()
    )


def lookup_token_values(
    tokens: pa.Array, frequent: pa.Table, columns: list[str], key: str = "token"
) -> np.ndarray:
    """Look up numeric ``columns`` of ``frequent`` for distinct ``tokens``, using 0 if missing."""
    indices = pc.index_in(frequent[key], tokens)
    values = np.zeros((len(columns), len(tokens)))
    matched = frequent.select(columns).filter(indices.is_valid())
    values[:, indices.drop_null().to_numpy()] = [
        column.to_numpy() for column in matched.columns
    ]
    return values


class CountCombiner:
    """Map-side combiner that sums counts by key within a task, using a bounded buffer."""

    def __init__(self) -> None:
        self._parts: list[tuple[pa.Array, np.ndarray]] = []

    def add(
        self, keys: pa.Array, counts: np.ndarray
    ) -> Iterable[tuple[pa.Array, np.ndarray]]:
        """Buffer keys and counts. Return the flushed buffer if it is too large after combining."""
        self._parts.append((keys, counts))
        if sum(len(keys) for keys, _ in self._parts) < _ROWS_AT_A_TIME:
            return []
        self._parts = list(self.drain())
        return self.drain() if len(self._parts[0][0]) > 0.7 * _ROWS_AT_A_TIME else []

    def drain(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Flush the buffer, yielding the distinct keys and their summed counts."""
        parts, self._parts = self._parts, []
        if parts:
            keys = pa.concat_arrays([keys for keys, _ in parts]).dictionary_encode()
            counts = np.bincount(
                keys.indices, np.concatenate([counts for _, counts in parts])
            )
            yield keys.dictionary, counts.astype(np.int64)
