"""Jobs that process the merchant register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.dates import format_date
from tillwatch.functions.numbers import group_checksum
from tillwatch.operators import merchants
from tillwatch.plans.inputs import Inputs, Source
from tillwatch.session import new_run_folder
from tillwatch.sources.csv_files import read_csv_as_text
from tillwatch.sources.stored_table import publish
from tillwatch.sources.upsert_table import UpsertTable


def active_merchants_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a merchant register CSV and return its active entries, with all columns as strings."""
    columns = ["change_id", "reg_no", "dbr_new_svr_code", "h_code", "shop_nm"]
    register_df = read_csv_as_text(spark, path, columns=[*columns, "dbr_cflag"])
    return register_df.where(merchants.is_active()).select(*columns)


def merchant_master_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert register entries into ``merchant_master`` by load month, keeping one row per merchant.

    The entry with the highest ``change_id`` is kept regardless of arrival order, so merging a month
    is idempotent. Later runs merge only the months whose checksum is new or has changed. The table
    stores codes, which are resolved to their current names at read time. Entries with a null key
    are written to ``keyless_entries``.
    """
    inputs = Inputs(spark, source)
    register_df = inputs.table("merchants")
    output_dir = output_dir or new_run_folder(spark, "merchant_master")
    publish(register_df.where(col("reg_no").isNull()), f"{output_dir}/keyless_entries")

    master_table = UpsertTable(
        spark, f"{output_dir}/merchant_master", merchants.latest_entries
    )
    load_month = format_date(col("load_dtm")).substr(1, 6).alias("load_month")
    entries_df = register_df.dropna(subset="reg_no").select(
        *merchants.ENTRY_COLUMNS, load_month
    )
    master_table.declare(entries_df.drop("load_month").schema)

    merged_checksums = master_table.notes()
    source_checksums = (
        entries_df.groupBy("load_month")
        .agg(group_checksum(*merchants.ENTRY_COLUMNS))
        .collect()
    )
    if pending := {
        month: checksum
        for month, checksum in sorted(source_checksums)
        if merged_checksums.get(month) != checksum
    }:
        # Stage the entries partitioned by month in one pass to avoid a register scan per month.
        pending_df = entries_df.where(col("load_month").isin(*pending))
        staged_df = publish(
            pending_df, new_run_folder(spark, "arrivals"), partition_by="load_month"
        )
        for month, checksum in pending.items():
            updates_df = staged_df.where(col("load_month") == month).drop("load_month")
            merged_checksums[month] = checksum
            master_table.add(merchants.latest_entries(updates_df), merged_checksums)
    return inputs.current_merchants(master_table.changes())
