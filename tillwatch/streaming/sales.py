"""Streaming jobs that aggregate and deduplicate incoming card and cash sales."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from heapq import nlargest
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    datediff,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import days_between_inclusive
from tillwatch.functions.numbers import or_zero
from tillwatch.operators import merchants, sales
from tillwatch.operators.skew import get_broadcast_threshold
from tillwatch.plans.inputs import Inputs, Source
from tillwatch.session import checkpoint
from tillwatch.sources.upsert_table import UpsertTable
from tillwatch.streaming.feeds import (
    Landing,
    start_summary_upsert_stream,
    start_upsert_stream,
)

DORMANT_AFTER_DAYS = 30

_SALE_DEDUP_KEYS = (
    "channel",
    "xmit_date",
    "reg_no",
    "term_id",
    "agency_code",
    "app_cnt",
    "app_amt",
)
_MERCHANT_MONTH_KEYS = ("xmit_month", "reg_no")
_DISTRICT_DAY_KEYS = ("sale_date", *merchants.PLACE_COLUMNS)

# Size of a broadcast row containing a single hash.
_MARK_BYTES = 16
# Bounds the depth of the date filter expression, however scattered a batch's dates are.
_MAX_DATE_GAPS = 15


def start_monthly_totals(
    spark: SparkSession, landing: Landing, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly row count, approval count and amount per merchant, including late data."""
    return start_summary_upsert_stream(
        sales.filter_valid_months(sales.filter_valid_sales(landing.sales(spark))),
        _create_totals_table(spark, table_dir, _MERCHANT_MONTH_KEYS),
        lambda batch_df: batch_df.groupBy(*_MERCHANT_MONTH_KEYS).agg(
            count("*").alias("n"), *sales.sales_sum_exprs()
        ),
        every,
    )


def read_monthly_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the totals maintained by :func:`start_monthly_totals`."""
    return _create_totals_table(spark, table_dir, _MERCHANT_MONTH_KEYS).read()


def start_district_daily_sales(
    spark: SparkSession,
    landing: Landing,
    table_dir: str,
    source: Source,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily card and cash totals per district, using merchant locations as of startup."""
    inputs = Inputs(spark, source)
    merchant_districts_df = checkpoint(
        merchants.get_current_districts(inputs.table("merchants")).select(
            "reg_no", "district_code"
        )
    )
    districts_df = inputs.table("districts")

    def sum_channel_amount(channel: str) -> Column:
        amount = when(col("channel") == channel, col("app_amt"))
        return or_zero(F.sum(amount)).alias(f"{channel}_amt")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by merchant and day so that chains with many terminals do not skew the join.
        merchant_daily_df = batch_df.groupBy("xmit_date", "reg_no").agg(
            or_zero(F.sum("app_cnt")).alias("app_cnt"),
            sum_channel_amount("online"),
            sum_channel_amount("cash"),
        )
        joined_df = merchant_daily_df.join(
            merchant_districts_df, "reg_no", "left"
        ).drop("reg_no")
        district_daily_df = sales.filter_valid_dates(
            _sum_by_keys(joined_df, ["xmit_date", "district_code"])
        )
        return district_daily_df.join(districts_df, "district_code", "left").select(
            *_DISTRICT_DAY_KEYS, "app_cnt", "online_amt", "cash_amt"
        )

    sales_df = sales.filter_valid_sales(landing.sales(spark))
    return start_summary_upsert_stream(
        sales_df,
        _create_totals_table(spark, table_dir, _DISTRICT_DAY_KEYS),
        aggregate_batch,
        every,
    )


def read_district_daily_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the totals maintained by :func:`start_district_daily_sales`."""
    return _create_totals_table(spark, table_dir, _DISTRICT_DAY_KEYS).read()


def start_distinct_sales(
    spark: SparkSession, landing: Landing, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated sales, regardless of how often or how late an agency resends a row.

    ``dropDuplicates`` without a watermark would grow the state store without bound. A duplicate has
    the same date as its original, so rows are stored sorted by date instead, and each micro-batch
    scans only the dates it contains.
    """
    table = UpsertTable(spark, table_dir, _sort_by_date)
    sales_df = sales.with_sale_date(landing.sales(spark).select(*_SALE_DEDUP_KEYS))
    table.declare(sales_df.schema)

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        if not table.batches():
            return batch_df.distinct().sortWithinPartitions("sale_date")
        return deduplicate_sales(table.changes(), batch_df)

    return start_upsert_stream(sales_df, table, deduplicate_batch, every)


def deduplicate_sales(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the batch's distinct rows that are not yet stored, sorted by date within partitions.

    A single aggregation removes duplicates both within the batch and against existing rows.
    """
    candidates_df = _find_duplicate_candidates(existing_df, batch_df)
    return (
        batch_df.withColumn("is_new", lit(True))
        .unionByName(candidates_df.withColumn("is_new", lit(False)))
        .groupBy(*batch_df.columns)
        .agg(F.every("is_new").alias("is_new"))
        .where("is_new")
        .drop("is_new")
        .sortWithinPartitions("sale_date")
    )


def read_distinct_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the deduplicated sales written by :func:`start_distinct_sales`."""
    return (
        UpsertTable(spark, table_dir, _sort_by_date).changes().select(*_SALE_DEDUP_KEYS)
    )


def start_merchant_activity(
    spark: SparkSession, landing: Landing, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each merchant's first and last sale date and its count of distinct sale dates.

    The state store holds each merchant's set of dates, so a date is counted once across channels
    and batches. State size is bounded by the number of calendar days. Changed merchants are upserted.
    """
    table = UpsertTable(spark, table_dir, _merge_activity_ranges)
    activity_df = (
        sales.filter_valid_dates(
            sales.drop_null_merchants(sales.filter_valid_sales(landing.sales(spark)))
        )
        .groupBy("reg_no")
        .agg(
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
            size(collect_set("sale_date")).alias("amt_day_cnt"),
        )
    )
    return start_summary_upsert_stream(
        activity_df, table, lambda batch_df: batch_df, every
    )


def read_merchant_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read merchant activity, adding each merchant's sales-day ratio and days of inactivity.

    Inactivity is measured up to the latest sale date across all merchants. Advancing that date
    affects every row, so inactivity is computed at read time.
    """
    activity_df = UpsertTable(spark, table_dir, _merge_activity_ranges).read()
    first_date = col("first_sale_date")
    last_date = col("last_sale_date")
    as_of_date = lit(activity_df.agg(F.max(last_date)).first()[0]).cast("date")
    return activity_df.withColumns(
        {
            "norm_wrk_day": days_between_inclusive(first_date, last_date),
            "amt_day_rto": col("amt_day_cnt")
            / days_between_inclusive(first_date, last_date),
            "silent_days": datediff(as_of_date, last_date),
            "dormant": datediff(as_of_date, last_date) >= DORMANT_AFTER_DAYS,
        }
    )


def _create_totals_table(
    spark: SparkSession, table_dir: str, keys: Sequence[str]
) -> UpsertTable:
    return UpsertTable(spark, table_dir, partial(_sum_by_keys, keys=keys))


def _sum_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in rows.columns if c not in keys)
    )


def _find_duplicate_candidates(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return existing rows that the batch may duplicate, in one scan of its (channel, date) groups.

    Row hashes for the batch's smallest groups are broadcast, up to the broadcast threshold. Existing
    rows in those groups are kept only if their hash matches a row in the batch.
    """
    # Safe to collect: at most one row per channel and calendar day. Null dates count as one more day.
    counts = batch_df.groupBy("channel", "sale_date").count().collect()
    groups = sorted(counts, key=lambda group: group["count"])
    threshold = get_broadcast_threshold(batch_df.sparkSession)
    num_small_groups = sum(
        total * _MARK_BYTES <= threshold
        for total in accumulate(group["count"] for group in groups)
    )

    candidates_df = existing_df.where(_build_channel_date_filter(groups))
    if not num_small_groups:
        return candidates_df
    # Rows in the other groups get the sentinel join key 0, which is always broadcast, so they all match.
    in_small_group = _build_channel_date_filter(groups[:num_small_groups])
    row_hash = xxhash64(*_SALE_DEDUP_KEYS)
    sentinel_df = batch_df.sparkSession.range(1, numPartitions=1)
    hashes_df = (
        batch_df.where(in_small_group).select(row_hash.alias("mark")).union(sentinel_df)
    )
    join_key = when(in_small_group, row_hash).otherwise(0)
    return candidates_df.join(broadcast(hashes_df), join_key == col("mark"), "semi")


def _build_channel_date_filter(groups: Sequence[Row]) -> Column:
    predicate = lit(False)
    for channel in sorted({group.channel for group in groups}):
        dates = [group.sale_date for group in groups if group.channel == channel]
        predicate |= (col("channel") == channel) & _build_date_filter(dates)
    return predicate


def _build_date_filter(dates: Sequence[date | None]) -> Column:
    """Build a predicate matching ``dates``, split into separate IN lists at the widest gaps.

    Parquet reads every page between the min and max of an IN list, so splitting improves pruning.
    """
    sale_date = col("sale_date")
    valid_dates = sorted(filter(None, dates))
    gap_indices = [
        i
        for i in range(1, len(valid_dates))
        if (valid_dates[i] - valid_dates[i - 1]).days > 1
    ]
    split_indices = sorted(
        nlargest(
            _MAX_DATE_GAPS,
            gap_indices,
            key=lambda i: valid_dates[i] - valid_dates[i - 1],
        )
    )
    predicates = (
        sale_date.isin(valid_dates[start:end])
        for start, end in pairwise([0, *split_indices, len(valid_dates)])
    )
    return reduce(operator.or_, predicates, sale_date.isNull() & lit(None in dates))


def _sort_by_date(rows: DataFrame) -> DataFrame:
    """Sort by date to enable Parquet data skipping. The hash spreads each date across partitions."""
    return rows.orderBy("sale_date", xxhash64(*_SALE_DEDUP_KEYS))


def _merge_activity_ranges(rows: DataFrame) -> DataFrame:
    """Merge activity rows per merchant. Date sets only grow, so min and max yield the latest values."""
    return rows.groupBy("reg_no").agg(
        F.min("first_sale_date").alias("first_sale_date"),
        F.max("last_sale_date").alias("last_sale_date"),
        F.max("amt_day_cnt").alias("amt_day_cnt"),
    )
