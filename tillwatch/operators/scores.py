"""Filtering, deduplication and distribution analysis of logged churn scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    map_from_entries,
    max_by,
    months_between,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from tillwatch.functions.dates import month_start
from tillwatch.functions.numbers import or_zero, row_sum
from tillwatch.functions.risk import (
    CHURN_CUTOFF,
    UNSCORED_GRADE,
    churn_label,
    is_probability,
    predict_at_cutoff,
    risk_grade,
)
from tillwatch.operators.skew import lookup_join
from tillwatch.periods import add_months

PRODUCTION_MODEL = "prod"


def with_grade(scores: DataFrame) -> DataFrame:
    """Add the risk ``grade`` of the probability in ``result``."""
    return scores.withColumn("grade", risk_grade(col("result")))


def with_decision(scores: DataFrame, cutoff: float = CHURN_CUTOFF) -> DataFrame:
    """Add ``predicted``, which is 1 where ``result`` is at or above the cutoff."""
    return scores.withColumn("predicted", predict_at_cutoff(col("result"), cutoff))


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep log entries with a valid probability and add ``label`` where the outcome is known."""
    valid_scores = score_log.where(is_probability(col("result")))
    return valid_scores.withColumn("label", churn_label(col("churn_yn")))


def filter_known_outcomes(score_log: DataFrame) -> DataFrame:
    """Keep log entries with a valid probability and an observed outcome, added as ``label``."""
    return filter_valid_scores(score_log).where(col("label").isNotNull())


def get_latest_scores(
    score_log: DataFrame, model_id: str = PRODUCTION_MODEL
) -> DataFrame:
    """Return the model's latest valid score for each merchant and month."""
    return (
        filter_valid_scores(score_log)
        .where((col("model_id") == model_id) & col("reg_no").isNotNull())
        .groupBy("xmit_month", "reg_no")
        .agg(
            F.max("score_id").alias("score_id"),
            max_by("result", "score_id").alias("result"),
            max_by("label", "score_id").alias("label"),
        )
    )


def compute_grade_distribution(
    scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows and distinct merchants per group and observed grade.

    ``share`` divides distinct merchants by the group's total row count, so the shares sum to less
    than 1 when there are duplicates.
    """
    counts = (
        with_grade(scores)
        .groupBy(*group_cols, "grade")
        .agg(
            count("*").alias("scored_rows"), count_distinct("reg_no").alias("merchants")
        )
    )
    return counts.withColumn(
        "total_rows", F.sum("scored_rows").over(Window.partitionBy(*group_cols))
    ).withColumn("share", col("merchants") / col("total_rows"))


def compute_histogram(
    scores: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram of ``result`` between each group's minimum and maximum.

    Each bin includes its lower edge, and the last bin also includes its upper edge. Empty bins are
    included. If all results are equal, the range is padded by 0.5 on each side.
    """
    padding = when(F.min("result") == F.max("result"), 0.5).otherwise(0.0)
    ranges = scores.groupBy(*group_cols).agg(
        (F.min("result") - padding).alias("start"),
        (F.max("result") + padding).alias("end"),
    )

    def bin_edge(index: Column | int) -> Column:
        return col("start") + (col("end") - col("start")) / num_bins * index

    # Comparing with the edges, rather than dividing by the width, is exact for values on an edge.
    assigned_bin = 1 + row_sum(
        (col("result") >= bin_edge(index)).cast("int") for index in range(1, num_bins)
    )
    bin_number = col("bin")
    return (
        lookup_join(scores.select(*group_cols, "result"), ranges, group_cols, "inner")
        .groupBy(*group_cols, "start", "end", assigned_bin.alias("bin"))
        .count()
        .groupBy(*group_cols, "start", "end")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1), lit(num_bins))))
        .select(
            *group_cols,
            "bin",
            bin_edge(bin_number - 1).alias("lo"),
            when(bin_number < num_bins, bin_edge(bin_number))
            .otherwise(col("end"))
            .alias("hi"),
            or_zero(try_element_at("counts", bin_number)).alias("n"),
        )
    )


def backtest_grades(latest_scores: DataFrame) -> DataFrame:
    """Compare the mean predicted probability with the observed churn rate per month and grade."""
    return (
        with_grade(latest_scores)
        .groupBy("xmit_month", "grade")
        .agg(
            count("*").alias("merchants"),
            count("label").alias("known"),
            count_if(col("label") == 1).alias("churners"),
            avg(when(col("label").isNotNull(), col("result"))).alias("mean_result"),
            avg("label").alias("churn_rate"),
        )
    )


def compute_grade_migration(
    latest_scores: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Count merchants by previous and current grade for each of ``months``; unscored is grade 0."""
    next_month_map = create_map(
        *(lit(m) for month in months for m in (add_months(month, -1), month))
    )
    # Each score supplies the to_grade of its own month and the from_grade of the next month.
    report_months = array(
        col("xmit_month"), try_element_at(next_month_map, col("xmit_month"))
    )

    def grade_at_lag(months_ago: int) -> Column:
        grade = F.max(when(col("months_ago") == months_ago, col("grade")))
        return coalesce(grade, lit(UNSCORED_GRADE))

    from_grade_window = Window.partitionBy("xmit_month", "from_grade")
    return (
        with_grade(latest_scores)
        .select(
            "reg_no",
            "grade",
            posexplode(report_months).alias("months_ago", "xmit_month"),
        )
        .where(col("xmit_month").isin(list(months)))
        .groupBy("xmit_month", "reg_no")
        .agg(grade_at_lag(1).alias("from_grade"), grade_at_lag(0).alias("to_grade"))
        .groupBy("xmit_month", "from_grade", "to_grade")
        .agg(count("*").alias("merchants"))
        .withColumn(
            "share", col("merchants") / F.sum("merchants").over(from_grade_window)
        )
    )


def compute_lead_times(
    latest_scores: DataFrame, churned_merchants: DataFrame
) -> DataFrame:
    """Count churned merchants by how many months before ``last_sale_month`` they were first flagged.

    ``months_ahead`` is null for merchants never flagged, and ``scored`` indicates whether they had
    any score up to that month. ``share`` is relative to all merchants that churned in the month.
    """
    lead_months = months_between(
        *(month_start(col(m)) for m in ("last_sale_month", "xmit_month"))
    )
    is_timely = lead_months >= 0
    flagged_lead_months = when(
        is_timely & (col("result") >= CHURN_CUTOFF), lead_months.cast("int")
    )
    month_window = Window.partitionBy("last_sale_month")
    return (
        churned_merchants.join(latest_scores, "reg_no", "left")
        .groupBy("reg_no", "last_sale_month")
        .agg(
            (count_if(is_timely) > 0).alias("scored"),
            F.max(flagged_lead_months).alias("months_ahead"),
        )
        .groupBy("last_sale_month", "scored", "months_ahead")
        .agg(count("*").alias("merchants"))
        .withColumn("share", col("merchants") / F.sum("merchants").over(month_window))
    )
