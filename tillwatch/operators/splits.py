"""Deterministic, exact-size train/test splits grouped by merchant.

Each merchant is ranked by a hash of the seed, the split index and its key, and those with the
lowest hashes are held out. The result is therefore independent of row order, duplicates and
partitioning. A split is a condition on the key, so it can be applied to any table without a join.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from tillwatch.operators.skew import lookup_join
from tillwatch.session import checkpoint, create_local_dataframe

HOLDOUT_SHARE = 0.3
STRATIFIED_SHARE = 0.1
STRATIFIED_SPLITS = 5

# Hashes are bucketed by their leading bits. Only the bucket containing a split boundary is sorted.
_BUCKET_BITS = 11


def aggregate_merchant_labels(labelled_df: DataFrame) -> DataFrame:
    """Return one row per merchant with its ``profile_rows`` count, labelled churn if any row is."""
    return (
        labelled_df.where(col("reg_no").isNotNull())
        .groupBy("reg_no")
        .agg(F.max("label").alias("label"), F.count("*").alias("profile_rows"))
    )


def build_holdout_condition(
    merchants: DataFrame, seed: int, test_share: float = HOLDOUT_SHARE
) -> Column:
    """Build a condition on ``reg_no`` that selects ``test_share`` of the merchants, rounded up."""
    return _build_split_conditions(merchants, lit(0), seed, 1, test_share)[0]


def build_stratified_conditions(
    merchants: DataFrame,
    label: Column,
    seed: int,
    num_splits: int = STRATIFIED_SPLITS,
    test_share: float = STRATIFIED_SHARE,
) -> list[Column]:
    """Build one holdout condition per split, stratified by label.

    The splits are sampled independently, so unlike k-fold splits their test sets may overlap.
    """
    return _build_split_conditions(merchants, label, seed, num_splits, test_share)


def with_holdout(
    df: DataFrame, seed: int, test_share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Add an ``is_test`` flag that is the same for all rows of a merchant."""
    merchants = checkpoint(aggregate_merchant_labels(df))
    return df.withColumn(
        "is_test", build_holdout_condition(merchants, seed, test_share)
    )


def with_stratified_splits(
    df: DataFrame, seed: int, num_splits: int = STRATIFIED_SPLITS
) -> DataFrame:
    """Add ``held_out``, an array of one flag per split that is the same for all rows of a merchant."""
    merchants = checkpoint(
        aggregate_merchant_labels(df).withColumnRenamed("label", "merchant_label")
    )
    conditions = build_stratified_conditions(
        merchants, col("merchant_label"), seed, num_splits
    )
    # A row's label can differ from its merchant's label only for churners with multiple rows.
    multi_row_churners = merchants.where(
        (col("merchant_label") == 1) & (col("profile_rows") > 1)
    )
    return (
        lookup_join(df, multi_row_churners.drop("profile_rows"), ["reg_no"])
        .withColumn("merchant_label", coalesce("merchant_label", "label"))
        .select(*df.columns, array(*conditions).alias("held_out"))
    )


def allocate_test_counts(
    label_counts: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate the test set across labels by largest remainder; ties go to the lower label."""
    total = sum(label_counts.values())
    test_size = math.ceil(total * Fraction(str(test_share)))
    test_counts = {
        label: test_size * count // total for label, count in label_counts.items()
    }
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(test_size * label_counts[label] % total), label),
    )
    for label in by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def _split_hash(seed: int, split: Column) -> Column:
    return xxhash64(lit(seed).cast("bigint"), split, "reg_no")


def _build_split_conditions(
    merchants: DataFrame, stratum: Column, seed: int, num_splits: int, test_share: float
) -> list[Column]:
    if num_splits < 1 or not 0 < test_share < 1:
        raise ValueError("need at least one split and a test share between 0 and 1")
    hashed_merchants = (
        merchants.select("reg_no", stratum.alias("stratum"))
        .withColumn("split", explode(sequence(lit(0), lit(num_splits - 1))))
        .withColumn("lot", _split_hash(seed, col("split")))
        .withColumn("bucket", shiftright("lot", 64 - _BUCKET_BITS))
    )
    conditions = [lit(False)] * num_splits
    for boundary in _find_split_boundaries(hashed_merchants, test_share):
        key_hash = _split_hash(seed, lit(boundary.split))
        is_test = (key_hash < boundary.lot) | (
            (key_hash == boundary.lot) & (col("reg_no") <= boundary.reg_no)
        )
        conditions[boundary.split] |= (stratum == boundary.stratum) & is_test
    return conditions


def _find_split_boundaries(hashed_merchants: DataFrame, test_share: float) -> list[Row]:
    """Return the last test merchant in hash order for each split and stratum that has one."""
    bucket_counts: dict[tuple[int, int], Counter] = defaultdict(Counter)
    histogram = hashed_merchants.groupBy("split", "stratum", "bucket").count()
    for split, stratum, bucket, count in histogram.collect():
        bucket_counts[split, stratum][bucket] = count
    test_counts = allocate_test_counts(
        {key[1]: counts.total() for key, counts in bucket_counts.items()}, test_share
    )

    boundary_ranks = []
    for (split, stratum), counts in bucket_counts.items():
        remaining = test_counts[stratum]
        for bucket, count in sorted(counts.items()):
            if 0 < remaining <= count:
                boundary_ranks.append((split, stratum, bucket, remaining))
            remaining -= count

    # One row per split and label, so this is small enough to broadcast.
    boundary_ranks_df = create_local_dataframe(
        hashed_merchants.sparkSession,
        boundary_ranks,
        "split int, stratum int, bucket bigint, place bigint",
    )
    rank_window = Window.partitionBy("split", "stratum").orderBy("lot", "reg_no")
    return (
        hashed_merchants.join(
            broadcast(boundary_ranks_df), ["split", "stratum", "bucket"]
        )
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") == col("place"))
        .collect()
    )
