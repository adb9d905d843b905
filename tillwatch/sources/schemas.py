"""Schema definitions and validation for the input tables.

Keys, codes, dates and months are strings to preserve leading zeros.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
TIME = TimestampNTZType()

KEY_LENGTH = 10
CHANNEL_PREFIXES = {"online": "sos_", "cash": "scs_"}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or a column has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _build_daily_sales_schema(channel: str) -> StructType:
    columns = dict(
        xmit_date=TEXT,
        reg_no=TEXT,
        term_id=WHOLE,
        agency_code=TEXT,
        comm_cnt=WHOLE,
        comm_amt=WHOLE,
    )
    prefix = CHANNEL_PREFIXES[channel]
    return _build_schema(
        **{prefix + name: dtype for name, dtype in columns.items()}, load_dtm=TIME
    )


# Schema of a six-month input profile: the merchant key, then 40 measures sorted by name.
PROFILE_SCHEMA = _build_schema(
    reg_no=TEXT,
    amt_day_cnt=WHOLE,
    avg_amt=REAL,
    avg_cnt=REAL,
    avg_mm_amt=REAL,
    avg_mm_cnt=REAL,
    bf_month_diff_amt=WHOLE,
    bf_month_diff_cnt=WHOLE,
    high_lw_term=WHOLE,
    join_term=WHOLE,
    last_xmit_date=TEXT,
    m3_sd_amt=REAL,
    m3_sd_cnt=REAL,
    **{
        f"m_{lag:02d}_app_{metric}": WHOLE
        for lag in range(6)
        for metric in ("amt", "cnt")
    },
    max_amt_month=TEXT,
    min_amt_month=TEXT,
    min_mm_amt=WHOLE,
    min_mm_cnt=WHOLE,
    min_xmit_date=TEXT,
    month_cnt=WHOLE,
    mx_mm_amt=WHOLE,
    mx_mm_cnt=WHOLE,
    mx_xmit_date=TEXT,
    sd_amt=REAL,
    sd_mm_amt=REAL,
    sd_mm_cnt=REAL,
    sum_amt=WHOLE,
    sum_cnt=WHOLE,
    wk2_amt_diff=WHOLE,
    wk2_cnt_diff=WHOLE,
)

SCHEMAS = {
    "online_daily": _build_daily_sales_schema("online"),
    "cash_daily": _build_daily_sales_schema("cash"),
    "merchants": _build_schema(
        change_id=WHOLE,
        reg_no=TEXT,
        dbr_new_svr_code=TEXT,
        h_code=TEXT,
        dbr_cflag=TEXT,
        shop_nm=TEXT,
        load_dtm=TIME,
    ),
    "category_codes": _build_schema(
        map_cd=TEXT, map_gubun=TEXT, cd_lv2_nm=TEXT, load_dtm=TIME
    ),
    "category_recodes": _build_schema(from_nm=TEXT, to_nm=TEXT),
    "districts": _build_schema(district_code=TEXT, sido_nm=TEXT, gungu_nm=TEXT),
    "profile_train": StructType([*PROFILE_SCHEMA, StructField("churn_yn", TEXT)]),
    "profile_score": PROFILE_SCHEMA,
    "profile_export": _build_schema(file_name=TEXT, line_no=WHOLE, line=TEXT),
    "score_log": _build_schema(
        score_id=WHOLE,
        model_id=TEXT,
        xmit_month=TEXT,
        reg_no=TEXT,
        result=REAL,
        churn_yn=TEXT,
    ),
    "retention_contacts": _build_schema(
        contact_id=WHOLE,
        reg_no=TEXT,
        contact_date=TEXT,
        offer=TEXT,
        cost=WHOLE,
        outcome=TEXT,
    ),
}


def get_profile_columns(*dtypes: DataType) -> list[str]:
    """Return the names of the profile columns with the given data types, in schema order."""
    return [field.name for field in PROFILE_SCHEMA if field.dataType in dtypes]


def require_columns(actual: Iterable[str], required: Iterable[str], table: str) -> None:
    """Raise ``SchemaError`` if a required column is missing. Case-insensitive, like Spark."""
    actual_names = {name.lower() for name in actual}
    missing = [name for name in required if name.lower() not in actual_names]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")


def require_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise ``SchemaError`` on missing columns or type mismatches. Extra columns are allowed."""
    require_columns(actual.names, expected.names, table)
    # Whether timestamps are read with a time zone depends on the session, so accept either type.
    dtypes = {
        f.name.lower(): TIME if f.dataType == TimestampType() else f.dataType
        for f in actual
    }
    mismatches = [
        f"{field.name} is {dtypes[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in expected
        if dtypes[field.name] != field.dataType
    ]
    if mismatches:
        raise SchemaError(f"in {table}, {'; '.join(mismatches)}")
