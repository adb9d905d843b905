"""Tests for boilerplate removal, using sites with hand-computed expected results."""

import re
import time

import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit

from tests.builders import collect_column
from tests.comparison import assert_same_rows
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tillwatch.llm.boilerplate import extract_host, remove_boilerplate
from tillwatch.session import create_local_dataframe


def run_boilerplate_removal(spark, pages, **settings):
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, pages, "url string, text string")
    )
    result_df = remove_boilerplate(pages_df, extract_host("url"), **settings)
    assert sorted(result_df.columns) == sorted(pages_df.columns)
    assert set(
        collect_column(result_df, concat("host_key", "boilerplate", "kept_lines"))
    ) <= {"own" * 3}
    return result_df.select("text", "lines_dropped").collect()


@pytest.mark.parametrize("planned", ["as it is", "as_if_large"])
def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(spark, request, planned):
    if planned == "as_if_large":
        request.getfixturevalue(planned)
    long_text = "\n".join(map(str, range(100_000)))
    cases = [
        ("http://a.example/1", "menu\nhalf\n\nown 1\nmenu", "half\n\nown 1", 2),
        (
            "https://A.example:8080/2",
            " menu\t\r\nhalf\n\n own 2 ",
            "half\n\n own 2 ",
            1,
        ),
        ("http://a.example/3", "menu", "", 1),
        ("http://a.example/4", None, None, 0),
        ("http://b.example/1", "menu\nmenu\nmenu\nfoot", "menu\nmenu\nmenu", 1),
        ("http://b.example/2", f"{long_text}\nfoot", long_text, 1),
        ("http://b.example/3", "", "", 0),
        ("http://alone.example/", "only page", "only page", 0),
        *[
            (url, "no host", "no host", 0)
            for url in (None, None, "not a url", "not a url")
        ],
        *[("http://twice.example/", "same row\n", "", 1)] * 2,
    ]
    actual = run_boilerplate_removal(
        spark, [case[:2] for case in cases], max_ratio=0.5, min_pages=2
    )
    assert_same_rows(actual, [case[2:] for case in cases])


def test_removes_any_number_of_boilerplate_lines_per_host(spark):
    pages, expected = [], []
    for count in range(35):
        for page in range(3):
            unique_lines = [f"page {page}, line {n}" for n in range(20)]
            common_lines = [f"common {n}" for n in range(count)]
            pages.append(
                (
                    f"http://site{count}.example/",
                    "\n".join(unique_lines[:9] + common_lines + unique_lines[9:]),
                )
            )
            expected.append(("\n".join(unique_lines), count))
    assert_same_rows(run_boilerplate_removal(spark, pages), expected)


def test_long_duplicate_pages_do_not_take_quadratic_time(spark):
    shared_text = "\n".join(map(str, range(300_000)))
    start_time = time.monotonic()
    actual = run_boilerplate_removal(
        spark, [("http://a.example/", f"{shared_text}\nown {n}") for n in range(3)]
    )
    assert time.monotonic() - start_time < 90
    assert_same_rows(actual, [(f"own {n}", 300_000) for n in range(3)])


def test_handles_empty_input_and_rejects_zero_max_ratio(spark):
    assert run_boilerplate_removal(spark, []) == []
    with pytest.raises(ValueError, match="ratio"):
        run_boilerplate_removal(spark, [], max_ratio=0)


def test_plan_has_no_text_shuffle_or_python_udf(spark, capsys):
    pages_df = spark.range(300).withColumn("text", concat_ws("\n", "id", lit("foot")))
    plan = get_physical_plan(remove_boilerplate(pages_df, col("id") % 3), capsys)
    assert not re.search("hashpartitioning|Python|Arrow|Pandas", plan)
