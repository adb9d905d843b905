"""Sales exposure to actual and predicted churn, by risk grade, agency and merchant.

``amounts`` and ``scores`` have one row per merchant, with ``app_amt`` and ``result`` respectively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.numbers import or_zero
from tillwatch.functions.risk import CHURN_CUTOFF, UNSCORED_GRADE, risk_grade
from tillwatch.operators.merchants import is_active
from tillwatch.operators.sales import drop_null_merchants


def sum_amounts_by_merchant(sales: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum ``app_amt`` by merchant and any extra grouping columns, treating null as 0."""
    total_amount = or_zero(F.sum("app_amt")).alias("app_amt")
    return (
        drop_null_merchants(sales)
        .groupBy("reg_no", *extra_group_cols)
        .agg(total_amount)
    )


def compute_exposure_by_grade(
    amounts: DataFrame, scores: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate merchants, sales and expected loss by province, category and grade (0 = unscored)."""
    grade = coalesce(risk_grade(col("result")), lit(UNSCORED_GRADE))
    return (
        amounts.join(scores, "reg_no", "left")
        .join(merchants, "reg_no", "left")
        .groupBy("sido_nm", "cd_lv2_nm", grade.alias("grade"))
        .agg(
            count("*").alias("merchants"),
            F.sum("app_amt").alias("app_amt"),
            F.sum(col("result") * col("app_amt")).alias("expected_loss"),
        )
    )


def get_top_losses_by_district(
    amounts: DataFrame, scores: DataFrame, merchants: DataFrame, top_n: int
) -> DataFrame:
    """Return each district's ``top_n`` active merchants predicted to churn, by expected loss.

    Spark applies the limit in every task before the shuffle, so no task sorts a whole district.
    """
    rank_window = Window.partitionBy("district_code").orderBy(
        desc("expected_loss"), "reg_no"
    )
    return (
        scores.where(col("result") >= CHURN_CUTOFF)
        .join(merchants.where(is_active()), "reg_no")
        .join(amounts, "reg_no", "left")
        .withColumn("app_amt", or_zero("app_amt"))
        .withColumn("expected_loss", col("result") * col("app_amt"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "district_code", "place", "reg_no", "result", "app_amt", "expected_loss"
        )
    )


def compute_exposure_by_agency(sales: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate at-risk merchants and sales by the agency where each merchant has the most sales."""
    # Bitwise NOT reverses the sort order of amounts and, unlike negation, cannot overflow.
    agency_sort_key = struct(bitwise_not("app_amt"), "agency_code")
    merchant_totals = (
        sum_amounts_by_merchant(sales, "agency_code")
        .groupBy("reg_no")
        .agg(
            min_by("agency_code", agency_sort_key).alias("agency_code"),
            F.sum("app_amt").alias("app_amt"),
        )
    )
    is_at_risk = col("result") >= CHURN_CUTOFF
    return (
        merchant_totals.join(scores, "reg_no", "left")
        .groupBy("agency_code")
        .agg(
            count("*").alias("merchants"),
            count("result").alias("scored"),
            count_if(is_at_risk).alias("at_risk"),
            F.sum("app_amt").alias("app_amt"),
            F.sum(when(is_at_risk, col("app_amt")).otherwise(0)).alias("at_risk_amt"),
        )
    )


def compute_churn_by_segment(
    labelled_profiles: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compute observed churn rate and lift over the overall rate by category, province and tenure."""
    segment_map = create_map(
        *(lit("category"), col("cd_lv2_nm")),
        *(lit("province"), col("sido_nm")),
        *(lit("tenure"), floor(col("join_term") / 12).cast("string")),
    )
    segment_counts = (
        drop_null_merchants(labelled_profiles)
        .groupBy("reg_no")
        .agg(F.max("label").alias("label"), F.max("join_term").alias("join_term"))
        .join(merchants, "reg_no", "left")
        .select("label", explode(segment_map).alias("dimension", "segment"))
        .groupBy("dimension", "segment")
        .agg(count("*").alias("merchants"), F.sum("label").alias("churners"))
    )
    dimension_window = Window.partitionBy("dimension")
    churn_rate = col("churners") / col("merchants")
    base_rate = F.sum("churners").over(dimension_window) / F.sum("merchants").over(
        dimension_window
    )
    return segment_counts.withColumns(
        {"churn_rate": churn_rate, "lift": try_divide(churn_rate, base_rate)}
    )
