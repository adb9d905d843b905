"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    xxhash64,
)

from tillwatch.functions.dates import month_index, month_start
from tillwatch.operators.features import PROFILE_MONTHS

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_BITS = 14
# The standard error of a quantile's rank is under 0.08%, so 0.5% is six standard deviations.
_QUANTILE_SKETCH_SIZE = 1500
# Frequency sketches are merged in two stages, first within this many buckets of input partitions.
_SKETCH_MERGE_BUCKETS = 256


def estimate_trading_merchants(activity: DataFrame, area_col: str) -> DataFrame:
    """Count rows and estimate monthly and trailing six-month distinct merchants per area.

    ``activity`` must have ``xmit_month``, ``reg_no``, ``area_col`` and a row count ``n``. The
    trailing estimate merges the monthly HyperLogLog sketches, which avoids rescanning the input.
    """
    trailing_window = (
        Window.partitionBy(area_col)
        .orderBy(month_index(month_start(col("xmit_month"))))
        .rangeBetween(1 - PROFILE_MONTHS, Window.currentRow)
    )
    return (
        activity.groupBy("xmit_month", area_col)
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_agg(xxhash64("reg_no"), _HLL_BITS).alias("keys"),
        )
        .select(
            "xmit_month",
            area_col,
            "n",
            hll_sketch_estimate("keys").alias("merchants"),
            hll_sketch_estimate(hll_union_agg("keys").over(trailing_window)).alias(
                "merchants_6m"
            ),
        )
    )


def build_amount_sketches(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` and a mergeable KLL ``sketch`` for each group with non-null amounts."""
    sketch = kll_sketch_agg_bigint("app_amt", _QUANTILE_SKETCH_SIZE)
    amounts = sales.dropna(subset="app_amt")
    return amounts.groupBy(*group_cols).agg(
        count("*").alias("n"), sketch.alias("sketch")
    )


def estimate_amount_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Roll up :func:`build_amount_sketches` output into ``n`` and ``p<percentile>`` estimates."""
    merged_sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    estimates = [
        kll_sketch_get_quantile_bigint(merged_sketch, lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    ]
    return sketches.groupBy(*group_cols).agg(F.sum("n").alias("n"), *estimates)


def find_frequent_amounts(sales: DataFrame, min_share: float) -> DataFrame:
    """Find the amounts that make up at least ``min_share`` of each channel's rows, in one pass.

    There are no false negatives, and no amount below half that share is returned. ``n``
    overestimates an amount's row count by at most ``min_share * channel_rows / 4``.
    """
    # A sketch with m counters overestimates by at most 3.5 / m of the rows.
    num_counters = math.ceil(16 / min_share)
    num_candidates = math.ceil(2 / min_share)
    merge_bucket = spark_partition_id() % _SKETCH_MERGE_BUCKETS
    return (
        sales.where(col("app_amt").isNotNull())
        .select("channel", "app_amt", merge_bucket.alias("bundle"))
        .groupBy("channel", "bundle")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(app_amt, {num_counters})").alias("sketch"),
        )
        .groupBy("channel")
        .agg(
            F.sum("rows").alias("channel_rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select("*", inline(expr(f"approx_top_k_estimate(sketch, {num_candidates})")))
        .where(col("count") >= 0.75 * min_share * col("channel_rows"))
        .select(
            "channel",
            col("item").alias("app_amt"),
            col("count").alias("n"),
            "channel_rows",
        )
    )
