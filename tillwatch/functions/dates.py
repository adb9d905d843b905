"""Column expressions for dates and months stored as ``yyyyMMdd`` and ``yyyyMM`` strings.

All expressions are independent of the session time zone, parser policy and ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    datediff,
    dayofmonth,
    expr,
    floor,
    lit,
    lpad,
    month,
    octet_length,
    raise_error,
    when,
    year,
)

_MONTH_PATTERN = "(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])"


def is_date(date_str: Column) -> Column:
    """Check for a valid date of exactly eight ASCII digits; invalid input gives false or null.

    This runs on every sales row, so it uses arithmetic, which is several times faster than date
    parsing or a regex. Only uncommon dates fall through to the more expensive checks.
    """
    date_int = _parse_date_int(date_str)
    day = date_int % 100
    # The cast accepts signs and surrounding spaces, but such values have fewer than eight digits.
    all_digits = (date_int >= 10_000_000) | date_str.rlike(
        rf"\A{_MONTH_PATTERN}[0-9][0-9]\z"
    )
    is_valid_day = day.between(1, 28) | (
        dayofmonth(parse_date_unchecked(date_str)) == day
    )
    return all_digits & (date_int % 10_000).between(101, 1231) & is_valid_day


def parse_date_unchecked(date_str: Column) -> Column:
    """Parse a ``yyyyMMdd`` string without validating it.

    Input that fails :func:`is_date` gives an undefined result but never raises an error.
    """
    date_int = _parse_date_int(date_str)
    month_offset = (
        (floor(date_int / 10_000) - 1) * 12 + floor(date_int % 10_000 / 100) - 1
    )
    first_of_month = add_months(expr("DATE '0001-01-01'"), month_offset.cast("int"))
    return date_add(first_of_month, date_int % 100 - 1)


def parse_date(date_str: Column, strict: bool = False) -> Column:
    """Parse a ``yyyyMMdd`` string of exactly eight ASCII digits into a date.

    Invalid input returns null, or fails the query if ``strict`` is set. Null input always returns
    null.
    """
    date_str = date_str.cast("string")
    parsed_date = when(is_date(date_str), parse_date_unchecked(date_str))
    if not strict:
        return parsed_date
    message = concat(lit("not a real yyyyMMdd date: "), date_str)
    return parsed_date.when(date_str.isNotNull(), raise_error(message))


def format_date(date: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` string."""
    date_int = year(date) * 10_000 + month(date) * 100 + dayofmonth(date)
    return lpad(date_int.cast("string"), 8, "0")


def extract_month(date_str: Column) -> Column:
    """Return the ``yyyyMM`` prefix, or null if it is invalid. Trailing characters are ignored."""
    return when(date_str.rlike(rf"\A{_MONTH_PATTERN}"), date_str.substr(1, 6))


def is_month(month_str: Column) -> Column:
    """Check whether the string is a valid ``yyyyMM`` month of exactly six ASCII digits."""
    return month_str.rlike(rf"\A{_MONTH_PATTERN}\z")


def month_start(month_str: Column) -> Column:
    """Return the first day of a ``yyyyMM`` month, or null if the month is invalid."""
    return parse_date(concat(month_str, lit("01")))


def month_index(date: Column) -> Column:
    """Return the number of months from the start of year 0 to the date's month."""
    return year(date) * 12 + month(date) - 1


def days_between_inclusive(start_date: Column, end_date: Column) -> Column:
    """Count the days in the inclusive date range; zero or negative if the range is reversed."""
    return datediff(end_date, start_date) + 1


def _parse_date_int(date_str: Column) -> Column:
    return when(octet_length(date_str) == 8, date_str).try_cast("int")
