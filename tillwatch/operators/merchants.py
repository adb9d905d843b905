"""Enrich the merchant register with business categories and districts.

The register holds each merchant's full history. :func:`directory` returns all entries, so joining
to it fans out merchants with multiple entries; :func:`current_merchants` has one row per merchant.

The lookup tables have no join hints. They are joined one at a time, so Spark knows the size of each
and broadcasts it if it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    substring,
    when,
)

# The code group for business categories, the status code for active merchants, and the length of
# the area code prefix that identifies a district.
BUSINESS_GROUP = "V"
ACTIVE_STATUS = "1"
DISTRICT_LENGTH = 5

PLACE_COLUMNS = ("district_code", "sido_nm", "gungu_nm")
DIRECTORY_COLUMNS = (
    "change_id",
    "reg_no",
    "dbr_cflag",
    "map_cd",
    "cd_lv2_nm",
    *PLACE_COLUMNS,
)
ENTRY_COLUMNS = ("reg_no", "change_id", "dbr_cflag", "dbr_new_svr_code", "h_code")
MASTER_COLUMNS = ("reg_no", "change_id", "dbr_cflag", "cd_lv2_nm", *PLACE_COLUMNS)
NO_CATEGORY_CODE = -1


def is_active(status: str = ACTIVE_STATUS) -> Column:
    """Return a predicate for register entries that exactly match the active status."""
    return col("dbr_cflag") == status


def business_codes(codes: DataFrame, code_group: str = BUSINESS_GROUP) -> DataFrame:
    """Filter the code table to business categories."""
    return codes.where(col("map_gubun") == code_group).drop("map_gubun")


def recode_categories(df: DataFrame, recodes: DataFrame) -> DataFrame:
    """Remap ``cd_lv2_nm`` using ``recodes``, non-recursively; other names and nulls pass through."""
    return (
        df.join(recodes, col("cd_lv2_nm") == col("from_nm"), "left")
        .withColumn("cd_lv2_nm", coalesce("to_nm", "cd_lv2_nm"))
        .drop("from_nm", "to_nm")
    )


def with_listed_category(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Left-join ``map_cd`` and ``cd_lv2_nm`` from the code table: one row per match, or nulls."""
    category_lookup = codes.select("map_cd", "cd_lv2_nm")
    return entries.join(
        category_lookup, col("dbr_new_svr_code") == col("map_cd"), "left"
    )


def with_category(
    entries: DataFrame, codes: DataFrame, recodes: DataFrame
) -> DataFrame:
    """Add ``map_cd`` and the recoded ``cd_lv2_nm`` used by reports and models."""
    return recode_categories(with_listed_category(entries, codes), recodes)


def with_district_code(entries: DataFrame) -> DataFrame:
    """Add ``district_code``, the area code prefix, without checking that the district is known."""
    return entries.withColumn("district_code", substring("h_code", 1, DISTRICT_LENGTH))


def with_district(entries: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``district_code`` and left-join the province and district names."""
    return with_district_code(entries).join(districts, "district_code", "left")


def directory(
    register: DataFrame, codes: DataFrame, recodes: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return every register entry with its category and district, without deduplicating."""
    enriched_df = with_district(with_category(register, codes, recodes), districts)
    return enriched_df.select(*DIRECTORY_COLUMNS)


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return each merchant's entry with the highest ``change_id``, dropping null merchant keys."""
    entry_struct = struct(*(name for name in entries.columns if name != "reg_no"))
    return (
        entries.where(col("reg_no").isNotNull())
        .groupBy("reg_no")
        .agg(max_by(entry_struct, "change_id").alias("entry"))
        .select("reg_no", "entry.*")
    )


def get_latest_code_names(codes: DataFrame) -> DataFrame:
    """Return the most recently loaded name for each code, breaking ties by ascending name."""
    dedup_window = Window.partitionBy("map_cd").orderBy(desc("load_dtm"), "cd_lv2_nm")
    return (
        codes.dropna(subset=["map_cd", "cd_lv2_nm"])
        .withColumn("place", row_number().over(dedup_window))
        .where(col("place") == 1)
        .select("map_cd", "cd_lv2_nm")
    )


def current_merchants(
    register: DataFrame, codes: DataFrame, recodes: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return one row per merchant, using its latest entry and the latest name for its code."""
    latest_df = latest_entries(register.select(*ENTRY_COLUMNS))
    return directory(
        latest_df, get_latest_code_names(codes), recodes, districts
    ).select(*MASTER_COLUMNS)


def get_current_districts(register: DataFrame) -> DataFrame:
    """Return the status and ``district_code`` from each merchant's latest entry."""
    entries = with_district_code(register)
    return latest_entries(
        entries.select("reg_no", "change_id", "dbr_cflag", "district_code")
    )


def build_category_index(entries: DataFrame) -> DataFrame:
    """Assign each category in use a zero-based ``category_code`` in order of first appearance.

    Ties are broken by ascending name. The global sort covers only the distinct names, whose count
    is bounded by the code table.
    """
    first_seen_window = Window.orderBy("first_seen", "cd_lv2_nm")
    return (
        entries.where(col("cd_lv2_nm").isNotNull())
        .groupBy("cd_lv2_nm")
        .agg(F.min("change_id").alias("first_seen"))
        .select(
            "cd_lv2_nm",
            (row_number().over(first_seen_window) - 1).alias("category_code"),
        )
    )


def with_category_code(entries: DataFrame) -> DataFrame:
    """Add ``category_code`` from :func:`build_category_index`, or -1 if the category is null."""
    category_code = coalesce("category_code", lit(NO_CATEGORY_CODE)).alias(
        "category_code"
    )
    # Safe to broadcast: the number of categories is bounded by the code table.
    indexed_df = entries.join(
        broadcast(build_category_index(entries)), "cd_lv2_nm", "left"
    )
    return indexed_df.select(*entries.columns, category_code)


def count_categories(
    register: DataFrame, codes: DataFrame, recodes: DataFrame
) -> DataFrame:
    """Return one row of distinct category counts: raw, recoded, used, and used by active entries."""
    usage_counts = register.groupBy(col("dbr_new_svr_code").alias("map_cd")).agg(
        count("*").alias("entries"), count_if(is_active()).alias("active_entries")
    )
    recoded_df = recode_categories(
        codes.withColumn("listed_nm", col("cd_lv2_nm")), recodes
    )

    def count_used_categories(entries: str) -> Column:
        return count_distinct(when(col(entries) > 0, col("cd_lv2_nm")))

    return recoded_df.join(usage_counts, "map_cd", "left").agg(
        count_distinct("listed_nm").alias("raw_categories"),
        count_distinct("cd_lv2_nm").alias("categories"),
        count_used_categories("entries").alias("used_categories"),
        count_used_categories("active_entries").alias("active_categories"),
    )
