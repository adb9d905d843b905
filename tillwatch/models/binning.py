"""Quantile binning of training data, storing each feature value as a one-byte bin index.

Bin edges follow MLlib's rule, but are computed from summaries of all rows rather than a sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, spark_partition_id

from tillwatch.models.training_set import TrainingSet
from tillwatch.session import checkpoint

MAX_BINS = 32

# Maximum number of points in a quantile summary, per feature and partition.
_SUMMARY_POINTS = 1024


class BinnedRows(NamedTuple):
    """Binned training data, with the upper bin ``edges`` of each feature.

    ``blocks`` has one row per training partition. Its ``rows`` column holds a byte matrix with one
    column per feature, followed by the label.
    """

    blocks: DataFrame
    edges: np.ndarray
    size: int

    @classmethod
    def of(cls, training: TrainingSet) -> BinnedRows:
        """Bin all rows of the training set. Its partitioning bounds the size of each block."""
        values = array_append(vector_to_array("features"), col("label").cast("double"))
        values_df = training.rows.select(
            spark_partition_id().alias("block"), values.alias("values")
        )
        edge_rows = (
            values_df.mapInArrow(
                _summarize_partition, "feature long, value double, rows long"
            )
            .groupBy("feature")
            .applyInArrow(
                _compute_bin_edges, "feature long, edges array<double>, rows long"
            )
            .collect()
        )
        if not edge_rows:
            raise ValueError("there are no rows to train on")
        edges = np.array([row.edges for row in sorted(edge_rows)])
        blocks_df = values_df.mapInArrow(
            partial(_bin_partition, edges), "block long, rows binary"
        )
        return cls(checkpoint(blocks_df), edges, edge_rows[0].rows)


def _read_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the partition id and its values by column, or nothing if the partition is empty."""
    chunks = []
    for batch in filter(len, batches):
        partition_id = batch["block"][0].as_py()
        chunks.append(
            batch["values"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        )
    if chunks:
        columns = np.hstack(chunks)
        chunks.clear()
        yield partition_id, columns


def _summarize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, columns in _read_partition(batches):
        if not np.isfinite(columns).all():
            raise ValueError("features must not be NaN or infinite")
        for feature, column in enumerate(columns[:-1]):
            values, counts = np.unique(column, return_counts=True)
            if len(values) > _SUMMARY_POINTS:
                cum_counts = counts.cumsum()
                quantile_indices = np.unique(
                    cum_counts.searchsorted(
                        np.linspace(1, len(column), _SUMMARY_POINTS)
                    )
                )
                values = values[quantile_indices]
                counts = np.diff(cum_counts[quantile_indices], prepend=0)
            features = np.full(len(values), feature)
            yield pa.record_batch(
                {"feature": features, "value": values, "rows": counts}
            )


def _compute_bin_edges(summaries: pa.Table) -> pa.Table:
    """Compute a feature's approximately equal-frequency bin edges as midpoints between values."""
    values, inverse = np.unique(summaries["value"].to_numpy(), return_inverse=True)
    cum_counts = np.bincount(inverse, summaries["rows"].to_numpy()).cumsum()
    split_indices = bin_indices = np.arange(MAX_BINS - 1)
    if len(values) > MAX_BINS:
        target_counts = (bin_indices + 1) * cum_counts[-1] / MAX_BINS
        nearest = ((cum_counts[:-1] + cum_counts[1:]) / 2).searchsorted(
            target_counts, side="right"
        )
        split_indices = np.maximum.accumulate(nearest - bin_indices) + bin_indices
    split_indices = split_indices[split_indices < len(values) - 1]
    edges = np.full(MAX_BINS, np.inf)
    edges[: len(split_indices)] = (
        values[split_indices] / 2 + values[split_indices + 1] / 2
    )
    feature = summaries["feature"][:1]
    return pa.table(
        {"feature": feature, "edges": [edges], "rows": [int(cum_counts[-1])]}
    )


def _bin_partition(
    edges: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id, columns in _read_partition(batches):
        bins = [
            bounds.searchsorted(column).astype("u1")
            for bounds, column in zip(edges, columns)
        ]
        rows = np.column_stack([*bins, columns[-1].astype("u1")])
        yield pa.record_batch({"block": [partition_id], "rows": [rows.tobytes()]})
