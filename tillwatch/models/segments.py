"""Segment merchants by their six-month sales distribution, independent of sales volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    least,
    lit,
)

from tillwatch.functions.numbers import or_zero, row_sum
from tillwatch.models.training_set import choose_partition_count
from tillwatch.operators.features import month_total_columns
from tillwatch.session import checkpoint

# Partition sums are merged in a nondeterministic order. Rounding the cluster centres makes the
# results reproducible.
_CENTRE_DECIMALS = 10
_ATTEMPTS = 5
MAX_ITERATIONS = 500

Centres = Sequence[Sequence[float]]


def compute_monthly_sales_shares(profiles: DataFrame) -> DataFrame:
    """Return ``reg_no`` and monthly ``shares`` for merchants with sales and no negative month."""
    amounts = [or_zero(name).cast("double") for name in month_total_columns("amt")]
    return (
        profiles.withColumn("total", row_sum(amounts))
        .where((least(*amounts) >= 0) & (col("total") > 0))
        .select(
            "reg_no",
            array(*(amount / col("total") for amount in amounts)).alias("shares"),
        )
    )


def with_segments(shares_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add each row's k-means ``segment``, numbered by descending size, and its ``centre``."""
    # Deduplicate into weighted points: all merchants with sales only in the same month are identical.
    weighted_df = checkpoint(
        shares_df.groupBy("shares").agg(count("*").alias("weight"))
    )
    centres = _fit_sorted_centres(weighted_df, num_segments, seed)
    centres_col = lit(centres).cast("array<array<double>>")
    return shares_df.withColumn("segment", _nearest_centre_index(centres)).withColumn(
        "centre", centres_col[col("segment")]
    )


def _fit_sorted_centres(
    weighted_df: DataFrame, num_segments: int, seed: int
) -> Centres:
    num_points = weighted_df.count()
    if num_points <= num_segments:
        return [
            row.shares
            for row in weighted_df.orderBy(desc("weight"), "shares").collect()
        ]

    points_df = checkpoint(
        weighted_df.repartition(choose_partition_count(num_points), "shares")
        .sortWithinPartitions("shares")
        .withColumn("features", array_to_vector("shares"))
    )
    # In rare cases k-means fails to converge or leaves a cluster empty, so retry with a new seed.
    estimator = KMeans(
        k=num_segments,
        weightCol="weight",
        initSteps=5,
        maxIter=MAX_ITERATIONS,
        tol=1e-5,
    )
    for attempt in range(_ATTEMPTS):
        model = estimator.setSeed(seed + attempt).fit(points_df)
        centres = [
            centre.round(_CENTRE_DECIMALS).tolist() for centre in model.clusterCenters()
        ]
        sizes = (
            points_df.groupBy(_nearest_centre_index(centres))
            .agg(F.sum("weight"))
            .collect()
        )
        if len(sizes) == num_segments and model.summary.numIter < MAX_ITERATIONS:
            return [
                centres[index]
                for index, _ in sorted(sizes, key=lambda row: (-row[1], row[0]))
            ]
    raise RuntimeError(
        f"k-means did not converge on {num_segments} segments in {_ATTEMPTS} attempts"
    )


def _nearest_centre_index(centres: Centres) -> Column:
    """Return the index of the centre nearest to ``shares`` by Euclidean distance."""
    shares = col("shares")
    squared_distances = [
        row_sum((shares[i] - x) ** 2 for i, x in enumerate(centre))
        for centre in centres
    ]
    distances = array(*squared_distances).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
