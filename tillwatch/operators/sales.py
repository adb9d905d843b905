"""Schema alignment, exclusion rules and aggregations for card and cash sales."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from tillwatch.functions.dates import (
    is_date,
    extract_month,
    month_start,
    parse_date,
    parse_date_unchecked,
)
from tillwatch.functions.numbers import or_zero
from tillwatch.operators.skew import fan_out_join
from tillwatch.periods import validate_month
from tillwatch.sources.schemas import CHANNEL_PREFIXES

# Sales through agencies with this prefix are excluded, as are cash rows with these amounts.
EXCLUDED_AGENCY_PREFIX = "X"
DUMMY_CASH_AMOUNTS = (1004, 999111999)

KEPT = "kept"
REPORT_COLUMNS = (
    "xmit_month",
    "reg_no",
    "app_cnt",
    "app_amt",
    "map_cd",
    "district_code",
    "cd_lv2_nm",
    "sido_nm",
    "gungu_nm",
)

# Maps each daily table column, without its channel prefix, to its name in the common schema.
_COMMON_COLUMN_MAP = {
    "xmit_date": "xmit_date",
    "reg_no": "reg_no",
    "term_id": "term_id",
    "agency_code": "agency_code",
    "comm_cnt": "app_cnt",
    "comm_amt": "app_amt",
}


def align_channel(daily_sales: DataFrame, channel: str) -> DataFrame:
    """Map one channel's daily table to the common schema and add a ``channel`` column."""
    prefix = CHANNEL_PREFIXES[channel]
    renamed_cols = [
        col(prefix + old).alias(new) for old, new in _COMMON_COLUMN_MAP.items()
    ]
    return daily_sales.select(lit(channel).alias("channel"), *renamed_cols, "load_dtm")


def union_channels(online: DataFrame, cash: DataFrame) -> DataFrame:
    """Union both daily tables without deduplicating."""
    return align_channel(online, "online").unionByName(align_channel(cash, "cash"))


def is_dummy_amount(amounts: Sequence[int] = DUMMY_CASH_AMOUNTS) -> Column:
    """Return a condition that matches cash rows with a dummy amount."""
    return (col("channel") == "cash") & col("app_amt").isin(*amounts)


def build_exclusion_rules(
    agency_prefix: str = EXCLUDED_AGENCY_PREFIX,
    dummy_amounts: Sequence[int] = DUMMY_CASH_AMOUNTS,
) -> dict[str, Column]:
    """Map each exclusion reason to its condition, in evaluation order."""
    return {
        "no_agency": col("agency_code").isNull(),
        "excluded_agency": col("agency_code").startswith(agency_prefix),
        "no_amount": (col("channel") == "cash") & col("app_amt").isNull(),
        "dummy_amount": is_dummy_amount(dummy_amounts),
    }


def filter_valid_sales(
    sales: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Keep the rows that match none of ``rules``, which default to the standard exclusion rules.

    Each rule is a separate filter so that it is pushed down to each channel's scan.
    """
    for condition in (build_exclusion_rules() if rules is None else rules).values():
        sales = sales.where(~condition)
    return sales


def with_month(sales: DataFrame) -> DataFrame:
    """Add ``xmit_month``: the date's month prefix if it is a valid month, otherwise null."""
    return sales.withColumn("xmit_month", extract_month(col("xmit_date")))


def filter_valid_months(sales: DataFrame) -> DataFrame:
    """Keep the rows whose date starts with a valid month and add ``xmit_month``."""
    return with_month(sales).where(col("xmit_month").isNotNull())


def filter_through_month(sales: DataFrame, last_month: str) -> DataFrame:
    """Drop rows dated after ``last_month``, using a comparison that allows predicate pushdown."""
    return sales.where(col("xmit_date") < f"{int(validate_month(last_month)) + 1:06d}")


def filter_months(sales: DataFrame, months: Sequence[str]) -> DataFrame:
    """Keep the rows whose date, valid or not, starts with one of ``months`` and add ``xmit_month``.

    Parquet skips a row group if its dictionary has no matching date. A range filter would rarely
    skip any, because one malformed date is enough to widen a row group's min/max statistics.
    """
    predicates = (
        col("xmit_date").startswith(validate_month(month)) for month in months
    )
    filtered = sales.where(reduce(operator.or_, predicates))
    return filtered.withColumn("xmit_month", substring("xmit_date", 1, 6))


def drop_null_merchants(sales: DataFrame) -> DataFrame:
    """Drop rows with a null merchant key."""
    return sales.where(col("reg_no").isNotNull())


def with_sale_date(sales: DataFrame) -> DataFrame:
    """Add ``sale_date``, which is null if ``xmit_date`` is not a valid date."""
    return sales.withColumn("sale_date", parse_date(col("xmit_date")))


def filter_valid_dates(sales: DataFrame) -> DataFrame:
    """Keep the rows with a valid date and add ``sale_date``."""
    raw_date = col("xmit_date")
    return sales.where(is_date(raw_date)).withColumn(
        "sale_date", parse_date_unchecked(raw_date)
    )


def sales_sum_exprs(missing_as_zero: bool = False) -> list[Column]:
    """Return sum expressions for ``app_cnt`` and ``app_amt``, optionally with null sums as 0."""
    sums = {name: F.sum(name) for name in ("app_cnt", "app_amt")}
    return [
        (or_zero(s) if missing_as_zero else s).alias(name) for name, s in sums.items()
    ]


def aggregate_monthly_totals(
    sales: DataFrame, missing_as_zero: bool = False
) -> DataFrame:
    """Sum approval counts and amounts per ``xmit_month`` and merchant. Null keys form one group."""
    return sales.groupBy("xmit_month", "reg_no").agg(*sales_sum_exprs(missing_as_zero))


def build_sales_report(monthly_totals: DataFrame, directory: DataFrame) -> DataFrame:
    """Enrich monthly totals with category and district, fanning out per matching directory row.

    Any extra columns of ``monthly_totals`` are placed after the report columns.
    """
    details = directory.select(
        *(name for name in REPORT_COLUMNS if name in directory.columns)
    )
    extra_cols = [name for name in monthly_totals.columns if name not in REPORT_COLUMNS]
    return fan_out_join(monthly_totals, details, ["reg_no"]).select(
        *REPORT_COLUMNS, *extra_cols
    )


def with_outcome(sales: DataFrame) -> DataFrame:
    """Add ``xmit_month`` and ``outcome``: the first matching exclusion reason, or ``kept``."""
    outcome = when(col("xmit_month").isNull(), "no_month")
    for reason, condition in build_exclusion_rules().items():
        outcome = outcome.when(condition, reason)
    return with_month(sales).withColumn("outcome", outcome.otherwise(KEPT))


def aggregate_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate kept rows per load date and preserve each excluded row in a ``dropped`` struct."""
    # The unique ID prevents duplicate dropped rows from collapsing into one group.
    row_struct = struct(
        *outcomes.columns, monotonically_increasing_id().alias("serial")
    )
    load_day = col("load_dtm").cast("date").alias("load_day")
    return (
        outcomes.withColumn("dropped", when(col("outcome") != KEPT, row_struct))
        .groupBy("channel", "xmit_month", "outcome", load_day, "dropped")
        .agg(count("*").alias("n"), F.sum("app_amt").alias("app_amt"))
    )


def get_dropped_rows(outcome_counts: DataFrame) -> DataFrame:
    """Extract the excluded rows from :func:`aggregate_outcomes`, each with its ``reason``."""
    dropped_rows = outcome_counts.dropna(subset="dropped").select("dropped.*")
    return dropped_rows.drop("serial").withColumnRenamed("outcome", "reason")


def compute_outcome_totals(outcome_counts: DataFrame) -> DataFrame:
    """Compute the row count, amount and late-arriving row count per channel, month and outcome.

    A row is late if it was loaded after its month's batch, which runs on the first day of the next
    month.
    """
    batch_day = add_months(month_start(col("xmit_month")), 1)
    return outcome_counts.groupBy("channel", "xmit_month", "outcome").agg(
        F.sum("n").alias("n"),
        F.sum("app_amt").alias("app_amt"),
        F.sum(when(col("load_day") > batch_day, col("n")).otherwise(0)).alias(
            "late_rows"
        ),
    )
