"""Evaluation metrics for churn predictions.

Inputs have a ground-truth ``label`` (1 for churn) and either a probability ``result`` or a binary
prediction ``predicted``. Groups defined by ``group_cols`` are evaluated independently in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.metrics import CELLS, cell_counts, metrics_from_cells
from tillwatch.operators.ordering import top_rows, with_running_totals

# Default cutoffs for a sweep, as percentages (probabilities 0.30 to 0.89).
SWEEP_PERCENTS = range(30, 90)


def compute_confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group."""
    return predictions.groupBy(*group_cols).agg(
        *cell_counts(col("label"), col("predicted"))
    )


def compute_classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix counts and the five classification metrics per group."""
    return compute_confusion_counts(predictions, group_cols).withColumns(
        metrics_from_cells()
    )


def unpivot_confusion_counts(
    confusion_counts: DataFrame, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row of confusion counts into four rows of ``actual``, ``predicted`` and ``n``."""
    structs = [
        struct(*map(lit, classes), col(cell).alias("n"))
        for cell, classes in CELLS.items()
    ]
    return confusion_counts.select(
        *id_cols, inline(array(*structs)).alias("actual", "predicted", "n")
    )


def floor_percent(probability: Column) -> Column:
    """Return the largest integer ``percent`` such that ``probability >= percent / 100``."""
    rounded_pct = floor(probability * 100 + 0.5)
    return rounded_pct - (probability < rounded_pct / 100).cast("int")


def sweep_cutoffs(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute confusion counts and metrics per group at every cutoff ``percent / 100``.

    Rows are pre-aggregated by floored score percentage; only the counts are exploded per cutoff.
    """
    score_pct = floor_percent(col("result"))
    predicted = (col("reached") >= col("cutoff_pct")).cast("int")

    def count_cell(actual_class: int, predicted_class: int) -> Column:
        in_cell = (col("label") == actual_class) & (predicted == predicted_class)
        return F.sum(when(in_cell, col("count")).otherwise(0))

    return (
        predictions.groupBy(*group_cols, "label", score_pct.alias("reached"))
        .count()
        .withColumn("cutoff_pct", explode(lit(list(percents))))
        .groupBy(*group_cols, "cutoff_pct", (col("cutoff_pct") / 100).alias("cutoff"))
        .agg(*(count_cell(*classes).alias(name) for name, classes in CELLS.items()))
        .withColumns(metrics_from_cells())
    )


def compute_mean_metrics(
    evaluations: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Count the ``evaluations`` per key and compute each unweighted ``mean_<metric>``.

    Each key has few values. They are summed in sorted order, so equal candidates tie exactly.
    """

    def deterministic_mean(metric: str) -> Column:
        sorted_values = sort_array(collect_list(metric))
        return aggregate(sorted_values, lit(0.0), lambda acc, x: acc + x) / count(
            metric
        )

    mean_exprs = [
        deterministic_mean(metric).alias(f"mean_{metric}") for metric in metrics
    ]
    return evaluations.groupBy(*keys).agg(count("*").alias("evaluations"), *mean_exprs)


def select_top_by_metric(
    mean_metrics: DataFrame,
    metrics: Sequence[str],
    tie_break_col: str,
    top_n: int,
    decimals: int | None = None,
) -> DataFrame:
    """Return the top rows per metric, with the metric in ``ranked_by`` and the rank in ``place``.

    If ``decimals`` is set, means that are equal when rounded to that precision are treated as tied.
    """

    def rank_by_metric(metric: str) -> DataFrame:
        mean = col(f"mean_{metric}")
        order = [
            desc(mean if decimals is None else F.round(mean, decimals)),
            tie_break_col,
        ]
        return top_rows(mean_metrics, order, top_n, "place").select(
            lit(metric).alias("ranked_by"), "*"
        )

    return reduce(DataFrame.unionByName, map(rank_by_metric, metrics))


def compute_ranking_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC, average precision and Brier score per group, without binning."""
    counts_by_score = predictions.groupBy(*group_cols, "result").agg(
        F.sum("label").alias("pos"), count("*").alias("n")
    )
    score, pos, n, cumulative_pos = map(col, ("result", "pos", "n", "pos_so_far"))
    neg = n - pos
    # Each negative forms a concordant pair with every higher-scored positive; ties count as half.
    concordant_pairs = F.sum(neg * (cumulative_pos - pos / 2))
    precision_sum = F.sum(pos * (cumulative_pos / col("n_so_far")))
    squared_error_sum = F.sum(pos * (1 - score) ** 2 + neg * score**2)
    return (
        with_running_totals(counts_by_score, group_cols, [desc("result")], ["pos", "n"])
        .groupBy(*group_cols)
        .agg(
            F.sum(pos).alias("positives"),
            F.sum(neg).alias("negatives"),
            try_divide(concordant_pairs, F.sum(pos).cast("double") * F.sum(neg)).alias(
                "roc_auc"
            ),
            try_divide(precision_sum, F.sum(pos)).alias("average_precision"),
            try_divide(squared_error_sum, F.sum(n)).alias("brier"),
        )
    )


def compute_lift_by_decile(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute churners, lift and cumulative gain per group and decile, by descending ``result``.

    ``reg_no`` is the tie-breaker and must be unique within each group.
    """
    scores = predictions.select(
        *group_cols, "reg_no", "result", "label", lit(1).alias("n")
    )
    deciles = (
        with_running_totals(scores, group_cols, [desc("result"), "reg_no"], ["n"])
        .groupBy(
            *group_cols,
            expr("int((n_so_far - 1) * 10 div n_total + 1)").alias("decile"),
        )
        .agg(
            count("*").alias("merchants"),
            F.sum("label").alias("churners"),
            F.min("result").alias("min_result"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    total_churners = F.sum("churners").over(group_window)
    base_rate = total_churners / F.sum("merchants").over(group_window)
    cumulative_churners = F.sum("churners").over(group_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": try_divide(col("churners") / col("merchants"), base_rate),
            "captured_share": try_divide(cumulative_churners, total_churners),
        }
    )
