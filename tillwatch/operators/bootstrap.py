"""Bootstrap confidence intervals for classification metrics, resampled at the merchant level.

In a Poisson bootstrap each merchant independently occurs Poisson(1) times in a resample. A merchant
contributes only its four confusion matrix counts, and m merchants with identical counts together
occur Poisson(m) times. The cost of resampling therefore depends on the number of distinct count
patterns, not on the number of merchants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile, when, xxhash64

from tillwatch.functions.metrics import BASIC_METRICS, CELLS, metrics_from_cells
from tillwatch.functions.numbers import row_sum
from tillwatch.operators.evaluation import compute_confusion_counts

_OBSERVED_SAMPLE_ID = 0
_SUM_COLUMNS = ["merchants", *CELLS]


def bootstrap_metric_intervals(
    predictions_df: DataFrame,
    group_col: str,
    seed: int,
    confidence_level: float = 0.95,
    num_resamples: int = 4000,
) -> DataFrame:
    """Return ``estimate``, ``lo`` and ``hi`` per basic metric and value of the string ``group_col``."""
    patterns_df = (
        compute_confusion_counts(predictions_df, [group_col, "reg_no"])
        .groupBy(col(group_col).alias("name"), *CELLS)
        .agg(count("*").alias("merchants"))
        .withColumn("seed", xxhash64(lit(seed), "name", *CELLS))
    )
    schema = "name string, resample bigint, " + ", ".join(
        f"{name} bigint" for name in _SUM_COLUMNS
    )
    samples_df = (
        patterns_df.mapInPandas(
            lambda batches: _resample(batches, num_resamples), schema
        )
        .groupBy("name", "resample")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .where(row_sum(map(col, CELLS)) > 0)
        .withColumns(metrics_from_cells())
        .unpivot(
            ["name", "resample", "merchants"], list(BASIC_METRICS), "metric", "value"
        )
    )
    is_observed = col("resample") == _OBSERVED_SAMPLE_ID
    tail_prob = (1 - confidence_level) / 2
    bounds = percentile(when(~is_observed, col("value")), [tail_prob, 1 - tail_prob])
    return samples_df.groupBy(col("name").alias(group_col), "metric").agg(
        F.max(when(is_observed, col("merchants"))).alias("merchants"),
        F.max(when(is_observed, col("value"))).alias("estimate"),
        bounds[0].alias("lo"),
        bounds[1].alias("hi"),
    )


def _resample(
    batches: Iterator[pd.DataFrame], num_resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial sums per group, for the observed sample and every resample.

    Every pattern has its own seed, so the draws do not depend on how patterns are partitioned.
    """
    for batch in batches:
        for name, patterns in batch.groupby("name", dropna=False):
            sums = np.zeros((1 + num_resamples, len(_SUM_COLUMNS)), dtype=np.int64)
            for seed, num_merchants, *confusion_counts in (
                patterns[["seed", *_SUM_COLUMNS]].to_numpy().tolist()
            ):
                weights = np.random.default_rng(seed % 2**64).poisson(
                    num_merchants, 1 + num_resamples
                )
                weights[_OBSERVED_SAMPLE_ID] = num_merchants
                sums += np.outer(weights, [1, *confusion_counts])
            yield pd.DataFrame(sums, columns=_SUM_COLUMNS).assign(
                name=name, resample=range(len(sums))
            )
