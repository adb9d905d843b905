"""Test skew-handling joins and connected components against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.comparison import assert_same_rows
from tillwatch.operators.linkage import connected_components
from tillwatch.operators.skew import fan_out_join, lookup_join
from tillwatch.session import create_local_dataframe


def max_partition_size(df):
    rows = df.withColumn("task", spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot_key", [5, None])
def test_lookup_join_distributes_hot_key_and_matches_plain_join(
    spark, as_if_large, configure, how, hot_key
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    facts_df = spark.range(0, 9600, numPartitions=16).select(
        join_key.alias("key"), xxhash64("id")
    )
    lookup_df = spark.range(18_000).groupBy((col("id") % 9000).alias("key")).sum("id")

    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "key", how).collect()
    )
    assert max_partition_size(joined_df) < 9600 / 8


@pytest.mark.parametrize("hot_key", [5, None])
def test_fan_out_join_distributes_right_side_hot_key(
    spark, as_if_large, configure, hot_key
):
    configure({"spark.sql.shuffle.partitions": "32"})
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    right_df = spark.range(0, 9600, numPartitions=24).withColumn("key", join_key)
    left_df = spark.range(9000).select(nullif("id", lit(1)).alias("key"))

    joined_df = fan_out_join(left_df, right_df, ["key"], rows_per_task=100)
    assert_same_rows(
        joined_df.collect(), left_df.join(right_df, "key", "left").collect()
    )
    assert max_partition_size(joined_df) < 9600 / 8


def test_fan_out_join_splits_hot_key_with_under_one_percent_of_rows(spark, as_if_large):
    right_df = spark.range(200_000).withColumn("key", greatest("id", lit(1500)))
    joined_df = fan_out_join(
        spark.range(2000).toDF("key"), right_df, ["key"], rows_per_task=100
    )
    key_partition_counts = Counter(
        joined_df.select("key", spark_partition_id()).collect()
    )
    assert (
        key_partition_counts.total() == 3500
        and max(key_partition_counts.values()) < 600
    )


@pytest.mark.parametrize(("threshold", "broadcast"), [("1mb", True), ("10k", False)])
def test_lookup_is_broadcast_only_below_threshold(
    spark, configure, capsys, threshold, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    lookup_df = spark.range(1000).withColumn("text", repeat(lit("x"), 200))
    lookup_join(spark.range(10**6), lookup_df, ["id"]).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_by_node = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                frontier += neighbours[node]
    return component_by_node


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, as_if_large):
    rng = random.Random(3)
    edges = [*pairwise(range(150)), *pairwise(rng.sample(range(1000, 1200), 200))]
    edges += [(2999, spoke) for spoke in range(2000, 2400)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(220)
    ]
    edges += [(5000, 5000), (5001, 5002), (5002, 5001)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_connected_components(edges).items()
    )
