"""Helpers for embeddings stored as Spark columns, Arrow arrays and NumPy matrices."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit

from tillwatch.llm.frames import deduplicate_by_id


def deduplicate_vectors_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per non-null ``id``, keeping the ``vector`` that sorts first."""
    vectors_df = embeddings.select(col("vec_id").cast("long"), "embedding").toDF(
        "id", "vector"
    )
    return deduplicate_by_id(vectors_df, "id", col("vector"))


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite elements."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def group_indices_by_dimension(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array of vector indices for each distinct vector dimension."""
    lengths = vectors.value_lengths().to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
