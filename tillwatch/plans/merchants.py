"""Reports on the merchant register and its business categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import merchants
from tillwatch.plans.inputs import Inputs, Source


def merchant_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all register entries, even historical or inactive ones, with category and district.

    Categories are recoded.
    """
    return Inputs(spark, source).directory()


def distinct_category_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct categories: raw, after recoding, in use, and in use by active merchants."""
    inputs = Inputs(spark, source)
    return merchants.count_categories(
        inputs.table("merchants"),
        inputs.business_codes(),
        inputs.table("category_recodes"),
    )


def category_encoding(spark: SparkSession, source: Source) -> DataFrame:
    """Label-encode each register entry's category, assigning codes in order of first appearance."""
    entries_df = (
        Inputs(spark, source)
        .categorised_entries()
        .select("change_id", "reg_no", "cd_lv2_nm")
    )
    return merchants.with_category_code(entries_df)
