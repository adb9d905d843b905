"""Parse and validate profile exports: CSV files with one record per line, many of them malformed.

Parsing operates on a DataFrame of raw lines with ``file_name``, ``line_no`` and ``line`` columns,
where line 1 of each file is its header. Column order may differ between files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    forall,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType

from tillwatch.functions.csv_fields import (
    FRACTION_PATTERN,
    VALUE_KINDS,
    INTEGER_PATTERN,
    empty_to_null,
    is_full_match,
    split_fields,
    classify_value,
)
from tillwatch.functions.numbers import or_zero
from tillwatch.operators.columns import with_column_once
from tillwatch.operators.skew import lookup_join
from tillwatch.session import checkpoint
from tillwatch.sources.schemas import (
    PROFILE_SCHEMA,
    REAL,
    TEXT,
    WHOLE,
    get_profile_columns,
)

# Order a record's values by data type so that each type can be validated as one array slice.
_VALUE_ORDER = [
    name for dtype in (WHOLE, REAL, TEXT) for name in get_profile_columns(dtype)
]
_NUMBER_PATTERNS = {
    WHOLE: INTEGER_PATTERN,
    REAL: f"{INTEGER_PATTERN}(?:{FRACTION_PATTERN})?",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as numbered raw lines. Large files are read in parallel blocks."""
    block_keys = ["file_name", "block_start"]
    lines_df = checkpoint(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    window = Window.partitionBy("file_name").orderBy("block_start")
    lines_before = or_zero(
        F.sum("lines").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .select(*block_keys, (lines_before + 1 - col("first_serial")).alias("shift"))
    )
    return lookup_join(lines_df, offsets_df, block_keys, "inner").select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def validate_records(lines_df: DataFrame) -> DataFrame:
    """Parse and validate non-header lines, adding a rejection ``reason`` that is null if valid.

    Accepted records have typed values; rejected records keep their raw ``line``. To parse only
    once, persist the result before passing it to :func:`select_accepted_profiles` and
    :func:`select_rejected_lines`.
    """
    header = col("names")
    required = lit(_VALUE_ORDER)
    is_valid_header = forall(
        required, lambda name: size(F.filter(header, lambda n: n == name)) == 1
    )
    indices = transform(
        required, lambda name: (array_position(header, name) - 1).cast("int")
    )
    layouts_df = _parse_headers(lines_df).select(
        "file_name",
        array_size(header).alias("width"),
        when(is_valid_header, indices).alias("places"),
    )
    reason = (
        when(col("has_header").isNull(), "no_header")
        .when(col("places").isNull(), "bad_header")
        .when(col("fields").isNull(), "stray_quote")
        .when(size("fields") != col("width"), "field_count")
        .when(~(_all_values_numeric(WHOLE) & _all_values_numeric(REAL)), "bad_number")
    )
    values = transform("places", lambda index: empty_to_null(get("fields", index)))
    records_df = (
        _parse_records(lines_df, layouts_df.withColumn("has_header", lit(True)))
        .withColumn("values", values)
        .transform(with_column_once, "reason", reason)
    )
    typed_cols = [
        get("values", _VALUE_ORDER.index(field.name))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in PROFILE_SCHEMA
    ]
    rejected_line = when(col("reason").isNotNull(), col("line")).alias("line")
    return records_df.select(
        "file_name", "line_no", "reason", rejected_line, *typed_cols
    )


def select_accepted_profiles(records_df: DataFrame) -> DataFrame:
    """Return valid records as typed profiles. Empty fields are null; extra fields are dropped."""
    return records_df.where(col("reason").isNull()).drop("reason", "line")


def select_rejected_lines(records_df: DataFrame) -> DataFrame:
    """Return the raw line and rejection reason for each invalid record."""
    rejected_df = records_df.where(col("reason").isNotNull())
    return rejected_df.select("file_name", "line_no", "reason", "line")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column's values, and count the values by kind.

    ``zero_led_values`` counts the integers that would lose leading zeros in a numeric type.
    """
    field_count_matches = array_size("fields") == array_size("names")
    values_df = (
        _parse_records(lines_df, _parse_headers(lines_df))
        .select(inline(when(field_count_matches, arrays_zip("names", "fields"))))
        .toDF("column_name", "value")
    )
    value = col("value")
    has_leading_zero = value.startswith("0") & (value != "0")
    counts_df = values_df.groupBy(
        "column_name", classify_value(value).alias("kind")
    ).agg(count("*").alias("n"), count_if(has_leading_zero).alias("zero_led"))

    def sum_for_kind(kind: str, count_col: str) -> Column:
        return or_zero(F.sum(when(col("kind") == kind, col(count_col))))

    inferred_type = (
        when(sum_for_kind("other", "n") > 0, "string")
        .when(sum_for_kind("decimal", "n") > 0, "double")
        .when(sum_for_kind("whole", "n") > 0, "bigint")
        .otherwise("string")
    )
    names_df = (
        _parse_headers(lines_df)
        .select(explode("names").alias("column_name"))
        .distinct()
    )
    return (
        names_df.join(counts_df, "column_name", "left")
        .groupBy("column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            *(sum_for_kind(kind, "n").alias(f"{kind}_values") for kind in VALUE_KINDS),
            sum_for_kind("whole", "zero_led").alias("zero_led_values"),
        )
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header into ``names``, which is null if the header has a stray quote."""
    headers_df = lines_df.where(col("line_no") == 1)
    return headers_df.select("file_name", split_fields(col("line")).alias("names"))


def _parse_records(lines_df: DataFrame, file_metadata_df: DataFrame) -> DataFrame:
    records_df = lookup_join(
        lines_df.where(col("line_no") != 1), file_metadata_df, ["file_name"]
    )
    return records_df.withColumn("fields", split_fields(col("line")))


def _all_values_numeric(dtype: DataType) -> Column:
    """Check that all non-null values in ``dtype`` columns are numeric, using one regex match."""
    names = get_profile_columns(dtype)
    pattern = _NUMBER_PATTERNS[dtype]
    values = F.slice("values", _VALUE_ORDER.index(names[0]) + 1, len(names))
    # Parsed values never contain a quote, so it is safe to use as the separator.
    return is_full_match(concat_ws('"', values, lit("")), f'(?:{pattern}")*+')
