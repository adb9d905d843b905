"""Join helpers for skewed data.

Adaptive query execution (AQE) handles skew in most joins, so a plain join is usually enough. It
cannot split a join to a table that was just aggregated by the join key (use :func:`lookup_join`)
or the right side of a left join (use :func:`fan_out_join`).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillwatch.functions.numbers import or_zero, row_sum
from tillwatch.session import checkpoint

# A key with more rows than this is treated as hot, regardless of its share of the table.
ROWS_PER_TASK = 500_000

_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one left or inner join from a fact table to a computed lookup table.

    The lookup is checkpointed and its size estimated. It is broadcast if it fits the session's
    ``spark.sql.autoBroadcastJoinThreshold``, which avoids shuffling the facts. Otherwise it is
    reshuffled, which lets AQE split the fact table's skewed partitions.
    """
    lookup = checkpoint(lookup)
    return facts.join(
        broadcast(lookup) if fits_broadcast(lookup) else lookup, list(keys), how
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left join to a table that may have any number of rows per key, salting its hot keys.

    A hot key's ``right`` rows are salted into buckets of about ``rows_per_task``, and its ``left``
    rows are replicated to each bucket. The broadcast holds one row per hot key, so at most one per
    ``rows_per_task`` rows of ``right``. AQE handles skew in ``left``.
    """
    keys = list(keys)
    right = right.dropna(subset=keys)
    num_salts = ceil(count("*") / rows_per_task).cast("int").alias("_parts")
    hot_keys = broadcast(right.groupBy(*keys).agg(num_salts).where(col("_parts") > 1))

    # A hash keeps the salt stable across task retries. The partition ID spreads exact duplicates.
    row_hash = xxhash64(spark_partition_id(), *right.columns)
    salted_right = right.join(hot_keys, keys, "left").select(
        *right.columns,
        or_zero(pmod(row_hash, "_parts")).cast("int").alias("_part"),
        lit(True).alias("_matched"),
    )
    all_salts = sequence(lit(0), or_zero(col("_parts") - 1))
    replicated_left = left.join(hot_keys, keys, "left").withColumn(
        "_part", explode(all_salts)
    )
    # A hot key always matches in at least one bucket, so drop its unmatched replicas.
    return (
        replicated_left.join(salted_right, [*keys, "_part"], "left")
        .where(col("_matched") | col("_parts").isNull())
        .drop("_part", "_parts", "_matched")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialized DataFrame to check if its estimated size fits the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    byte_lengths = [
        or_zero(octet_length(col(name).cast("string")))
        for name, dtype in df.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    row_bytes = row_sum([lit(8 + 8 * len(df.columns)), *byte_lengths])
    return df.agg(or_zero(F.sum(row_bytes))).first()[0] <= threshold


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if auto-broadcast is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
