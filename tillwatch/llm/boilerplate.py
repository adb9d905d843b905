"""Removing the lines that a site repeats on many of its pages, with built-in functions only.

Only line hashes are shuffled, after partial counts within each task. A site's boilerplate is one
sorted array, which cannot have more lines than ``1 / max_ratio`` of its average pages do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    length,
    lit,
    lower,
    sequence,
    sort_array,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.frames import unique_column_name
from tillwatch.operators.skew import lookup_join


def extract_host(url: Column | str) -> Column:
    """The host of a URL in lower case, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def remove_boilerplate(
    pages: DataFrame, host: Column, max_ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """The pages without their host's boilerplate in ``text``, and with ``lines_dropped``.

    A line is boilerplate if more than ``max_ratio`` of the host's pages contain it, and at least
    ``min_pages``, which protects the text of small hosts. Lines are compared without their outer
    spaces, tabs and carriage returns; those that stay are unchanged, and blank lines always stay.

    Every row is a page and is returned, repeated ones too, even if none of its lines is left. A
    null text counts as a page and stays null. Pages with a null host are left as they are.
    """
    key = unique_column_name(pages, "host_key")
    common = unique_column_name(pages, "boilerplate")
    per_host = (
        find_boilerplate_lines(pages, host, max_ratio, min_pages)
        .groupBy(col("host").alias(key))
        .agg(sort_array(collect_list("line_hash")).alias(common))
    )
    lines = split("text", "\n")
    kept = unique_column_name(pages, "kept_lines")

    def if_own(line: Column, line_hash: Column) -> Column:
        return when(~_sorted_array_contains(line_hash, col(common)), line)

    own_lines = array_compact(zip_with(lines, transform(lines, _line_hash), if_own))
    return (
        lookup_join(pages.withColumn(key, host), per_host, [key])
        .withColumn(kept, own_lines)
        .withColumn(
            "lines_dropped", coalesce(array_size(lines) - array_size(kept), lit(0))
        )
        .withColumn("text", array_join(kept, "\n"))
        .drop(key, common, kept)
    )


def find_boilerplate_lines(
    pages: DataFrame, host: Column, max_ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """One row per ``host`` and boilerplate ``line_hash``, with its ``pages`` and ``ratio``."""
    if not 0 < max_ratio <= 1:
        raise ValueError(f"the ratio must be above 0 and at most 1, not {max_ratio}")
    hosted = pages.select(host.alias("host"), "text").dropna(subset="host")
    totals = hosted.groupBy("host").agg(count("*").alias("host_pages"))
    hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    repeated = (
        hosted.select("host", explode(hashes).alias("line_hash"))
        .dropna(subset="line_hash")
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    return (
        lookup_join(
            repeated, totals.where(col("host_pages") >= min_pages), ["host"], "inner"
        )
        .select(
            "host",
            "line_hash",
            "pages",
            (col("pages") / col("host_pages")).alias("ratio"),
        )
        .where(col("ratio") > max_ratio)
    )


def _line_hash(line: Column) -> Column:
    """A 64-bit hash of the trimmed line; null for a blank one."""
    trimmed = btrim(line, lit(" \t\r"))
    return when(trimmed != "", xxhash64(trimmed))


def _sorted_array_contains(value: Column, ascending: Column) -> Column:
    """Whether a sorted array holds the value, by binary search; false if either is null."""
    highest_bit = length(F.bin(array_size(ascending))) - 1

    def advance(place: Column, bit: Column) -> Column:
        further = place + call_function("shiftleft", lit(1), bit)
        return when(get(ascending, further) <= value, further).otherwise(place)

    place = aggregate(sequence(highest_bit, lit(0)), lit(0), advance)
    return coalesce(get(ascending, place) == value, lit(False))
