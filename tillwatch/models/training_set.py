"""Encode and partition labelled rows for reproducible training.

MLlib generates random numbers per partition and row position. The same seed gives the same model
only if partitioning and row order are identical, so the layout here depends only on the data, not
on input files, input order or cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

from tillwatch.models.encoding import FeatureEncoder
from tillwatch.operators import splits
from tillwatch.operators.columns import drop_columns
from tillwatch.operators.features import CATEGORY, FEATURES
from tillwatch.session import checkpoint

# Every partition sends its own statistics for every tree node, so partitions are kept large. Small
# inputs still get a few partitions, to use the cores of a single machine.
_ROWS_PER_PARTITION = 250_000
_ROWS_PER_SMALL_PARTITION = 2_500
_SMALL_PARTITIONS = 8
_COPIES_PER_BUNDLE = 256

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """``reg_no``, ``label``, any split columns and a ``features`` vector, checkpointed for reuse."""

    rows: DataFrame
    encoder: FeatureEncoder
    labels: frozenset[int]
    size: int

    @classmethod
    def whole(cls, features_df: DataFrame) -> TrainingSet:
        """Build a training set from all labelled rows, without split columns."""
        checkpointed_df = checkpoint(features_df)
        return cls._encode(checkpointed_df, checkpointed_df)

    @classmethod
    def with_holdout(cls, features_df: DataFrame, seed: int) -> TrainingSet:
        """Build a training set with ``is_test`` set for 30% of the merchants."""
        checkpointed_df = checkpoint(features_df)
        return cls._encode(checkpointed_df, splits.with_holdout(checkpointed_df, seed))

    @classmethod
    def with_splits(cls, features_df: DataFrame, seed: int, count: int) -> TrainingSet:
        """Build a training set with a ``held_out`` flag for each of ``count`` stratified splits."""
        checkpointed_df = checkpoint(features_df)
        return cls._encode(
            checkpointed_df, splits.with_stratified_splits(checkpointed_df, seed, count)
        )

    @classmethod
    def with_splits_and_holdout(
        cls, features_df: DataFrame, seed: int, count: int
    ) -> TrainingSet:
        """Build a training set with ``held_out`` and ``is_test``, for studies that need both."""
        checkpointed_df = checkpoint(features_df)
        is_test = splits.build_holdout_condition(
            checkpoint(splits.aggregate_merchant_labels(checkpointed_df)), seed
        )
        split_df = splits.with_stratified_splits(
            checkpointed_df, seed, count
        ).withColumn("is_test", is_test)
        return cls._encode(checkpointed_df, split_df)

    def where(self, condition: Column) -> TrainingSet:
        """Filter the rows by ``condition``, keeping the same encoding."""
        return replace(self, rows=self.rows.where(condition))

    def narrowed_to(self, feature_names: Sequence[str]) -> TrainingSet:
        """Return the same rows with only the given features."""
        indices = [self.encoder.features.index(name) for name in feature_names]
        slicer = VectorSlicer(
            inputCol="all_features", outputCol="features", indices=indices
        )
        sliced_df = slicer.transform(
            self.rows.withColumnRenamed("features", "all_features")
        )
        encoder = replace(self.encoder, features=tuple(feature_names))
        return replace(self, rows=sliced_df.drop("all_features"), encoder=encoder)

    def examples(self) -> DataFrame:
        """Return classifier input. Label metadata declares two classes even if one is absent."""
        label = (
            col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        return self.rows.select(label, "features")

    def require_both_labels(self) -> None:
        """Raise unless there are both churned and retained merchants."""
        if self.labels != {0, 1}:
            raise ValueError("training needs both churned and retained merchants")

    @classmethod
    def _encode(cls, features_df: DataFrame, split_df: DataFrame) -> TrainingSet:
        # Safe to collect: the code table bounds the number of categories.
        counts = features_df.groupBy(CATEGORY, "label").count().collect()
        if not counts:
            raise ValueError(
                "there are no labelled profiles with a category to train on"
            )
        encoder = FeatureEncoder(
            FEATURES, tuple(sorted({row[CATEGORY] for row in counts}))
        )
        encoded_df = drop_columns(
            split_df.withColumn("features", encoder.values()), FEATURES
        )
        size = sum(row["count"] for row in counts)
        partitioned_df = repartition_deterministically(
            encoded_df, ["reg_no", "label", "features"], size
        )
        vectors_df = partitioned_df.withColumn("features", array_to_vector("features"))
        return cls(
            checkpoint(vectors_df),
            encoder,
            frozenset(row.label for row in counts),
            size,
        )


def choose_partition_count(num_rows: int) -> int:
    """Return the number of partitions to use when training on ``num_rows`` rows."""
    min_partitions = min(
        math.ceil(num_rows / _ROWS_PER_SMALL_PARTITION), _SMALL_PARTITIONS
    )
    return max(1, min_partitions, math.ceil(num_rows / _ROWS_PER_PARTITION))


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], size: int
) -> DataFrame:
    """Partition and sort about ``size`` rows by ``key_cols``, which must determine all other columns.

    Exact duplicates are shuffled in salted batches, so that a heavily repeated row causes no skew.
    """
    batch_offsets = sequence(lit(0), col("count") - 1, lit(_COPIES_PER_BUNDLE))
    batch_size = least(col("count") - col("_first_copy"), lit(_COPIES_PER_BUNDLE))
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("_first_copy", explode(batch_offsets))
        .withColumn("_place", xxhash64(*key_cols, "_first_copy"))
        .repartition(choose_partition_count(size), "_place")
        .sortWithinPartitions("_place", *key_cols)
        .withColumn("_copy", explode(sequence(lit(1), batch_size)))
        .select(*df.columns)
    )
