"""Summary statistics, correlation and drift metrics over multiple numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lit,
    log,
    posexplode,
    stddev_pop,
    stddev_samp,
    when,
)

from tillwatch.functions.numbers import finite_or_null, row_sum
from tillwatch.operators.ordering import exact_quantiles
from tillwatch.session import create_local_dataframe

DRIFT_BINS = 10


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format, with each column's list ``position`` and ``value``."""
    values = array(*columns).cast("array<double>")
    return df.select(*keep, posexplode(values).alias("position", "value"))


def summarize_by_label(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact median per column and label.

    The columns must be finite and non-null. ``df`` is scanned three times.
    """
    group_cols = ["position", "label"]
    long_df = unpivot_columns(df, columns, keep=["label"])
    stats = long_df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("sd_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return stats.join(exact_quantiles(long_df, group_cols, parts=2), group_cols).select(
        _name_at_position(columns).alias("feature"),
        "label",
        "n",
        "mean_value",
        "sd_value",
        "min_value",
        (col("lower") / 2 + col("upper") / 2).alias("median_value"),
        "max_value",
    )


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a z-score expression for each non-constant column, using the population stddev."""
    stats = (
        unpivot_columns(df, columns)
        .groupBy("position")
        .agg(avg("value"), stddev_pop("value"), F.min("value") < F.max("value"))
        .collect()
    )
    return {
        columns[position]: (col(columns[position]) - mean) / stddev
        for position, mean, stddev, is_nonconstant in sorted(stats)
        if is_nonconstant and stddev > 0
    }


def compute_pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations from one Gram matrix; null for constant columns."""
    # MLlib treats any variance below 1e-12 as zero, so standardize the columns first.
    z_scores = standardize_columns(df, sorted(columns))
    correlations = {}
    if len(z_scores) > 1:
        vectors = df.select(array_to_vector(array(*z_scores.values())).alias("values"))
        matrix = Correlation.corr(vectors, "values").first()[0].toArray().clip(-1, 1)
        correlations = {
            (a, b): matrix[i, j]
            for (i, a), (j, b) in combinations(enumerate(z_scores), 2)
        }
    return create_local_dataframe(
        df.sparkSession,
        ((*pair, correlations.get(pair)) for pair in combinations(sorted(columns), 2)),
        "feature_a string, feature_b string, correlation double",
    )


def compute_population_stability(
    train_df: DataFrame, score_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (PSI) and missing counts for two tables.

    The bins are the exact deciles of ``train_df``, plus one for null, NaN and infinite values.
    Each bin count is smoothed by adding 0.5, so an empty bin does not make the index infinite.
    """
    combined = (
        unpivot_columns(train_df, columns)
        .withColumn("is_train", lit(True))
        .unionByName(
            unpivot_columns(score_df, columns).withColumn("is_train", lit(False))
        )
        .withColumn("value", finite_or_null(col("value")))
    )
    value = col("value")
    is_train = col("is_train")
    # One row of nine edges per column, so this is always small enough to broadcast.
    bin_edges = (
        exact_quantiles(
            combined.where(is_train & value.isNotNull()), ["position"], DRIFT_BINS
        )
        .groupBy("position")
        .agg(collect_list("lower").alias("edges"))
    )
    bin_index = row_sum(
        when(col("edges")[k] < value, 1).otherwise(0) for k in range(DRIFT_BINS - 1)
    )
    counts = (
        combined.join(broadcast(bin_edges), "position", "left")
        .groupBy(
            "position",
            when(value.isNull(), DRIFT_BINS).otherwise(bin_index).alias("bin"),
        )
        .agg(count_if(is_train).alias("train"), count_if(~is_train).alias("score"))
    )
    all_bins = create_local_dataframe(
        train_df.sparkSession,
        product(range(len(columns)), range(DRIFT_BINS + 1)),
        "position int, bin int",
    )
    bin_counts = all_bins.join(counts, ["position", "bin"], "left").fillna(0)
    return _compute_psi(bin_counts).select(
        _name_at_position(columns).alias("measure"),
        "train_missing",
        "score_missing",
        "psi",
    )


def _compute_psi(bin_counts: DataFrame) -> DataFrame:
    def bin_share(count_col: str) -> Column:
        smoothed = col(count_col) + 0.5
        return smoothed / F.sum(smoothed).over(Window.partitionBy("position"))

    def count_missing(count_col: str) -> Column:
        return F.sum(when(col("bin") == DRIFT_BINS, col(count_col))).alias(
            f"{count_col}_missing"
        )

    psi_term = (bin_share("score") - bin_share("train")) * log(
        bin_share("score") / bin_share("train")
    )
    return (
        bin_counts.withColumn("term", psi_term)
        .groupBy("position")
        .agg(count_missing("train"), count_missing("score"), F.sum("term").alias("psi"))
    )


def _name_at_position(columns: Sequence[str]) -> Column:
    return lit(list(columns))[col("position")]
