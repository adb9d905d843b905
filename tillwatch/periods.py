"""Validation, arithmetic and defaults for month (``yyyyMM``) and day (``yyyyMMdd``) arguments."""

from __future__ import annotations

import calendar
import re
from datetime import date

# Default periods for jobs and reports called from Python. The CLI, which scheduled runs use,
# always requires explicit values.
BATCH_MONTH = "202011"
RUN_DATE = "20201201"
FIRST_SALES_MONTH = "201912"
FIRST_WEEK_END = "20191229"
LAST_WEEK_END = "20201213"
FIRST_RESCORED_MONTH = "202004"
LAST_SCORED_MONTH = "202010"
FIRST_LABELLED_MONTH = "202005"
LAST_LABELLED_MONTH = "202008"


def validate_month(month: str) -> str:
    """Return ``month`` if it is a valid ``yyyyMM`` in ASCII digits, else raise ``ValueError``."""
    if not isinstance(month, str) or _try_parse_day(f"{month}01") is None:
        raise ValueError(f"expected a real month as yyyyMM, got {month!r}")
    return month


def parse_day(day: str) -> date:
    """Parse a ``yyyyMMdd`` string of ASCII digits, raising ``ValueError`` if it is invalid."""
    parsed = _try_parse_day(day) if isinstance(day, str) else None
    if parsed is None:
        raise ValueError(f"expected a real day as yyyyMMdd, got {day!r}")
    return parsed


def month_number(month: str) -> int:
    """Return the number of months since the start of year 0, so consecutive months differ by 1."""
    month_start = first_day(month)
    return month_start.year * 12 + month_start.month - 1


def add_months(month: str, months: int) -> str:
    """Add ``months`` to ``month``; a negative value subtracts."""
    year, month_offset = divmod(month_number(month) + months, 12)
    return f"{year:04d}{month_offset + 1:02d}"


def month_range(first_month: str, last_month: str) -> list[str]:
    """Return all months from ``first_month`` to ``last_month``, inclusive."""
    month_diff = month_number(last_month) - month_number(first_month)
    if month_diff < 0:
        raise ValueError(
            f"the first month {first_month} lies after the last month {last_month}"
        )
    return [add_months(first_month, offset) for offset in range(month_diff + 1)]


def first_day(month: str) -> date:
    """Return the first calendar day of a month."""
    return parse_day(f"{validate_month(month)}01")


def last_day(month: str) -> date:
    """Return the last calendar day of a month."""
    month_start = first_day(month)
    return month_start.replace(
        day=calendar.monthrange(month_start.year, month_start.month)[1]
    )


def _try_parse_day(text: str) -> date | None:
    if not re.fullmatch("[0-9]{8}", text):
        return None
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None
