"""Test periods and column expressions against Python's calendar and hand-computed values."""

import math
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.awkward import EDGE_CASE_DATES
from tests.builders import collect_column
from tillwatch import periods
from tillwatch.functions import csv_fields, dates, numbers, risk
from tillwatch.session import create_local_dataframe


def values(spark, data_type, items):
    return create_local_dataframe(spark, [(item,) for item in items], f"x {data_type}")


def parse_day_or_none(text):
    try:
        return periods.parse_day(text)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "month",
    [
        "20201",
        "202013",
        "202000",
        "000001",
        "1 OR 1",
        "２０２０１１",
        "202011\n",
        202011,
        None,
    ],
)
def test_validate_month_rejects_invalid_months(month):
    with pytest.raises(ValueError, match="yyyyMM"):
        periods.validate_month(month)


@given(st.dates(date(100, 1, 1), date(9000, 1, 1)), st.integers(0, 500))
def test_month_arithmetic_is_consistent(day, offset):
    month = f"{day.year:04d}{day.month:02d}"
    end_month = periods.add_months(month, offset)
    assert periods.add_months(end_month, -offset) == month
    assert len(periods.month_range(month, end_month)) == offset + 1
    assert periods.first_day(month) <= day <= periods.last_day(month)


def test_month_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="lies after"):
        periods.month_range("202002", "202001")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing_matches_python_calendar(spark, configure, ansi):
    configure(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Pacific/Apia"}
    )
    years = (0, 1, 999, 1000, 1500, 1582, 1900, 2000, 2011, 2020, 9999)
    date_strings = [
        f"{y:04d}{m:02d}{d:02d}"
        for y in years
        for m in [*range(14), 99]
        for d in range(100)
    ]
    date_strings += [
        *EDGE_CASE_DATES,
        " 2020110",
        "-2020110",
        "2020.110",
        "1e100101",
        "2020011\x7f",
        "9991231 ",
    ]
    df = values(spark, "string", date_strings)
    assert collect_column(df, dates.parse_date(df.x)) == [
        parse_day_or_none(text) for text in date_strings
    ]
    valid_dates = [text for text in date_strings if parse_day_or_none(text)]
    round_tripped = dates.format_date(dates.parse_date_unchecked(df.x))
    assert collect_column(df.where(dates.is_date(df.x)), round_tripped) == valid_dates


def test_strict_parsing_accepts_integers_and_raises_on_invalid_date(spark):
    parsed_date = dates.parse_date(col("x"), strict=True)
    assert collect_column(values(spark, "int", [20200229, None]), parsed_date) == [
        date(2020, 2, 29),
        None,
    ]
    with pytest.raises(Exception, match="20200230"):
        collect_column(values(spark, "int", [20200230]), parsed_date)


def test_month_is_extracted_from_date_prefix(spark):
    df = values(
        spark, "string", ["20201131", "202011", "2020-11-05", "202013", "000001", None]
    )
    assert collect_column(df, dates.extract_month(df.x)) == [
        "202011",
        "202011",
        None,
        None,
        None,
        None,
    ]
    assert collect_column(df, dates.is_month(df.x)) == [
        False,
        True,
        False,
        False,
        False,
        None,
    ]


def test_risk_grades_and_predictions_follow_score_thresholds(spark):
    scores = [-0.1, 0.0, 0.149, 0.15, 0.35, 0.5, 0.999, 1.0, math.nan, None]
    df = values(spark, "double", scores)
    assert collect_column(df, risk.risk_grade(df.x)) == [
        0,
        1,
        1,
        2,
        3,
        4,
        4,
        5,
        None,
        None,
    ]
    assert collect_column(df, risk.predict_at_cutoff(df.x)) == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        None,
        None,
    ]
    assert collect_column(df, risk.predict_most_likely_class(df.x)) == [
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        None,
        None,
    ]


def test_churn_label_encoding_does_not_depend_on_flag_order(spark):
    df = values(spark, "string", ["Y", "N", "y", "", None])
    assert collect_column(df, risk.churn_label(df.x)) == [1, 0, None, None, None]


def test_nonfinite_values_become_null(spark):
    df = values(spark, "double", [1.5, -1e308, math.nan, math.inf, -math.inf, None])
    assert collect_column(df, numbers.finite_or_null(df.x)) == [
        1.5,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_row_stddev_is_numerically_stable_for_large_amounts(spark):
    df = create_local_dataframe(
        spark, [(10**15, None, 10**15 + 2), (5, None, None)], "a long, b long, c long"
    )
    stddev = numbers.row_stddev([col(name) for name in "abc"])
    assert collect_column(df, stddev) == [pytest.approx(math.sqrt(2)), None]


def test_split_fields_requires_quotes_to_enclose_whole_fields(spark):
    expected = {
        "": [""],
        " a ,,b,": [" a ", "", "b", ""],
        '"1,234","",x': ["1,234", "", "x"],
        ",".join(['"x"'] * 50_000): ["x"] * 50_000,
        'a"b,c': None,
        '"a""b"': None,
        '"a" ,b': None,
        '"open,b': None,
    }
    lines_df = values(spark, "string", expected)
    assert collect_column(lines_df, csv_fields.split_fields(lines_df.x)) == list(
        expected.values()
    )
