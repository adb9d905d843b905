"""Test that train/test splits are exactly sized, unbiased, deterministic and grouped by merchant."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from tests.builders import collect_column
from tillwatch.operators import splits
from tillwatch.session import create_local_dataframe


def merchants(spark, count):
    id_col = col("id")
    label = (id_col % 6 == 0).cast("int")
    return spark.range(count).select(
        id_col.cast("string").alias("reg_no"), label.alias("label")
    )


def held_out(df, seed=1):
    return set(collect_column(splits.with_holdout(df, seed).where("is_test"), "reg_no"))


@given(st.integers(1, 10**12), st.integers(1, 10**12))
def test_allocation_is_proportional_to_class_size(retained, churned):
    total = retained + churned
    quotas = splits.allocate_test_counts({0: retained, 1: churned}, 0.1)
    assert sum(quotas.values()) == -(-total // 10)
    assert abs(quotas[1] * total - sum(quotas.values()) * churned) * 2 <= total


def test_allocation_breaks_ties_by_lower_label():
    assert splits.allocate_test_counts({1: 5, 0: 5}, 0.1) == {0: 1, 1: 0}


@pytest.mark.parametrize("count", [0, 1, 10, 11, 30_001])
def test_holdout_has_exact_size(spark, count):
    assert len(held_out(merchants(spark, count))) == (3 * count + 9) // 10


def test_holdout_is_independent_of_order_duplicates_and_partitioning(spark):
    df = merchants(spark, 500)
    repartitioned_df = (
        df.union(df.limit(99)).repartition(7).sortWithinPartitions(desc("reg_no"))
    )
    assert held_out(repartitioned_df) == held_out(df)


def test_different_seeds_sample_independently_and_uniformly(spark):
    first, second = (held_out(merchants(spark, 10_000), seed) for seed in (1, 2))
    assert len(first & second) == pytest.approx(900, abs=90)
    assert sum(int(key) < 5000 for key in first) == pytest.approx(1500, abs=100)


def test_stratified_splits_preserve_class_proportions_and_can_overlap(spark):
    rows = splits.with_stratified_splits(merchants(spark, 6000), seed=1).collect()
    for idx in range(5):
        assert Counter(row.label for row in rows if row.held_out[idx]) == {
            0: 500,
            1: 100,
        }
    assert sum(row.held_out[0] and row.held_out[1] for row in rows) == pytest.approx(
        60, abs=30
    )


def test_merchant_rows_with_conflicting_labels_stay_in_same_split(spark, as_if_large):
    pairs = [(str(key), label) for key in range(200) for label in (0, key % 2)]
    split_df = splits.with_stratified_splits(
        create_local_dataframe(spark, pairs, "reg_no string, label int"), 1
    )
    assignments = split_df.select("reg_no", "held_out").distinct().collect()
    assert split_df.count() == 400 and len(assignments) == 200
    assert Counter(int(key) % 2 for key, is_test in assignments if is_test[0]) == {
        0: 10,
        1: 10,
    }
