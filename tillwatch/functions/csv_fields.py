"""Strict CSV line parsing and field type classification.

Spark's CSV parser repairs stray quotes and accepts numbers such as ``1e3`` or ``NaN``. Such lines
must be quarantined in profile exports, so the exports are parsed with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = '(?:"[^"]*+"|[^",]*+)'

INTEGER_PATTERN = "-?+[0-9]{1,18}+"
FRACTION_PATTERN = r"\.[0-9]++"
VALUE_KINDS = ("empty", "whole", "decimal", "other")


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null if it has any other quote."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    unquoted_fields = transform(raw_fields, lambda field: btrim(field, lit('"')))
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), unquoted_fields
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(field: Column) -> Column:
    """Convert empty strings to null."""
    return when(octet_length(field) > 0, field)


def classify_value(field: Column) -> Column:
    """Classify a field as one of ``VALUE_KINDS`` without trimming whitespace."""
    return (
        when(field == "", "empty")
        .when(is_full_match(field, INTEGER_PATTERN), "whole")
        .when(is_full_match(field, INTEGER_PATTERN + FRACTION_PATTERN), "decimal")
        .otherwise("other")
    )
