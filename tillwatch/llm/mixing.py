"""Sample a corpus to target token shares across several margins, using only built-in functions.

Documents are aggregated into cells, one per combination of margin values such as source, language
and topic. Iterative proportional fitting (raking) adjusts each cell's weight until the expected
token counts meet every margin's targets. Each document is then sampled with its cell's probability.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    replace,
    shiftrightunsigned,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions.numbers import or_zero
from tillwatch.llm.frames import unique_column_name
from tillwatch.operators.skew import lookup_join
from tillwatch.session import checkpoint

# Up to this many cells are raked in a single task with no shuffle; larger inputs use joins.
CELLS_PER_TASK = 200_000
MAX_SWEEPS = 200

_SWEEPS_PER_JOB = 4
# Keeps cell weights finite when a target is infeasible.
_MAX_WEIGHT = 1e9

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperedShares:
    """Target shares proportional to ``tokens ** exponent``: 1 keeps the input mix, 0 is uniform."""

    exponent: float


Targets = Mapping[str, TemperedShares | Mapping[object, float]]


def word_count(text: Column | str) -> Column:
    """Count the words in a text, as a proxy for token count that needs no tokenizer."""
    return or_zero(regexp_count(text, lit(r"\S+"))).cast("long")


def assign_pseudo_topic(text: Column | str, num_topics: int = 8) -> Column:
    """Assign a zero-based topic id, for corpora that have no topic labels.

    The id is derived from the MinHash of the words of at least eight bytes, so texts with more such
    words in common are more likely to share a topic. Returns null if the text has no such words.
    """
    words = split(replace(text, lit("\n"), lit(" ")), " ")
    hashes = transform(
        words, lambda word: when(octet_length(word) >= 8, xxhash64(word))
    )
    return pmod(array_min(hashes), num_topics).cast("int")


def mix_to_targets(
    documents: DataFrame,
    tokens: Column,
    targets: Targets,
    token_share: float = 0.5,
    tolerance: float = 1e-4,
    seed: int = 1,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag to each document.

    ``targets`` maps each margin column to either ``TemperedShares`` or a weight per value. Weights
    are normalized to sum to 1 over the values that have tokens; a value without a weight is never
    sampled. The expected sample size is ``token_share`` of all ``tokens``. Sampling is without
    replacement: a value with too few tokens is included in full, and the shortfall is redistributed
    to the others. If the margins' targets conflict, fitting stops with its current weights and logs
    a warning.

    Null is treated as a regular margin value. Null or negative token counts are treated as 0, and a
    cell without tokens has probability 0. The random draw depends only on ``seed`` and ``doc_id``
    (or ``text`` if the id is null), so duplicate rows are kept or dropped together. Empty input
    produces empty output.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "mixing needs at least one margin and a token share above 0, up to 1"
        )
    cell_key = struct(*targets)
    cell_col_name = unique_column_name(documents, "cell")
    cells = documents.groupBy(cell_key.alias("cell")).agg(
        F.sum(greatest(tokens, lit(0))).cast("double").alias("tokens")
    )
    probabilities = rake(
        cells.where(col("tokens") > 0), targets, token_share, tolerance
    )

    sampling_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    draw = (
        shiftrightunsigned(xxhash64(lit("mix"), lit(seed), sampling_key), 11) / 2.0**53
    )
    keyed_df = documents.withColumn(cell_col_name, cell_key).drop("probability")
    return (
        lookup_join(
            keyed_df, probabilities.toDF(cell_col_name, "probability"), [cell_col_name]
        )
        .drop(cell_col_name)
        .withColumn("probability", or_zero("probability"))
        .withColumn("sampled", draw < col("probability"))
    )


def rake(
    cells: DataFrame, targets: Targets, token_share: float, tolerance: float
) -> DataFrame:
    """Fit a sampling ``probability`` for each cell by iterative proportional fitting.

    Each input row has a ``cell`` struct of margin values and a positive ``tokens`` count. A sweep
    scales the weights by the ratio of target to expected tokens, one margin at a time. A cell's
    probability is its weight, capped at 1. Iteration stops once the relative error of every margin
    value is within ``tolerance``, the probabilities stop changing, or ``MAX_SWEEPS`` is reached.
    """
    cells = checkpoint(cells)
    num_cells, total_tokens = cells.agg(count("*"), or_zero(F.sum("tokens"))).first()
    aggregator = _MarginAggregator(in_one_task=num_cells <= CELLS_PER_TASK)
    margins = {f"target_{i}": col("cell")[name] for i, name in enumerate(targets)}
    cells = cells.withColumn("weight", lit(float(token_share)))
    for (target_col, value), shares in zip(margins.items(), targets.values()):
        cells = _with_target_tokens(
            cells, target_col, value, shares, total_tokens * token_share, aggregator
        )

    probability = least("weight", lit(1.0))
    expected_tokens = col("tokens") * probability
    for _ in range(0, MAX_SWEEPS, _SWEEPS_PER_JOB):
        cells = cells.withColumn("before", probability)
        for target_col, value in [*margins.items()] * _SWEEPS_PER_JOB:
            scaled_weight = col("weight") * or_zero(try_divide(target_col, "sum"))
            cells = aggregator.add(cells, value, expected_tokens)
            cells = cells.withColumn("weight", least(scaled_weight, lit(_MAX_WEIGHT)))
        cells = cells.withColumn("gap", lit(0.0))
        for target_col, value in margins.items():
            max_error = greatest("gap", F.abs(try_divide("sum", target_col) - 1))
            cells = aggregator.add(cells, value, expected_tokens).withColumn(
                "gap", max_error
            )
        cells = checkpoint(cells)
        max_error, max_change = cells.agg(
            F.max("gap"), F.max(F.abs(probability - col("before")))
        ).first()
        if not num_cells or max_error <= tolerance or max_change <= tolerance / 10:
            break
    if num_cells and max_error > tolerance:
        _log.warning(
            "the targets are out of reach: one is missed by %.2f%%", 100 * max_error
        )
    return cells.select("cell", probability.alias("probability"))


@dataclass(frozen=True)
class _MarginAggregator:
    in_one_task: bool

    def add(self, cells: DataFrame, value: Column, amount: Column) -> DataFrame:
        """Set the ``sum`` column to the total ``amount`` over all cells with the same ``value``."""
        if self.in_one_task:
            total = F.sum(amount).over(Window.partitionBy(value))
            return cells.coalesce(1).withColumn("sum", total)
        keyed_df = checkpoint(cells.withColumn("value", struct(value.alias("value"))))
        totals_df = keyed_df.groupBy("value").agg(F.sum(amount).alias("sum"))
        return lookup_join(keyed_df.drop("sum"), totals_df, ["value"]).drop("value")


def _with_target_tokens(
    cells: DataFrame,
    target_col: str,
    value: Column,
    shares: TemperedShares | Mapping[object, float],
    token_budget: float,
    aggregator: _MarginAggregator,
) -> DataFrame:
    """Add ``target_col`` with the target token count for each cell's margin value.

    Cells of a value that must be included in full are initialized to the maximum weight.
    """
    if isinstance(shares, TemperedShares):
        weight = F.pow("sum", shares.exponent)
    elif all(share >= 0 for share in shares.values()):
        cases = [
            when(value.eqNullSafe(key), float(share)) for key, share in shares.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    else:
        raise ValueError(f"target weights must not be negative: {shares}")
    cells = aggregator.add(cells, value, col("tokens"))

    # Cap each value's target at its available tokens and redistribute the shortfall to the others.
    # A value's weight is prorated across its cells so that each value is counted only once.
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * scale >= col("sum")
        num_capped, capped_tokens, uncapped_weight = cells.agg(
            count_if(is_capped),
            or_zero(F.sum(when(is_capped, col("tokens")))),
            F.sum(when(~is_capped, weight * col("tokens") / col("sum"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            initial_weight = when(is_capped, _MAX_WEIGHT).otherwise(col("weight"))
            return cells.withColumns(
                {target_col: least(weight * scale, "sum"), "weight": initial_weight}
            )
        scale = max(scale, (token_budget - capped_tokens) / uncapped_weight)
        prev_num_capped = num_capped
