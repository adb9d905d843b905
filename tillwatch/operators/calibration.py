"""Isotonic calibration: a monotonic mapping from predicted probabilities to observed churn rates.

The fit uses the pool adjacent violators algorithm (PAVA), whose result does not depend on merge
order. Each slice of a group is therefore pooled independently, and only the few resulting pools
are then merged across slices. All groups are fitted in a single pass, which is not possible with
MLlib's ``IsotonicRegression`` because it fits one model at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, last
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwatch.operators.ordering import SLICE, in_slices, one_task_per_slice
from tillwatch.operators.skew import lookup_join


def fit_isotonic_calibration(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``churners`` and ``calibrated`` per non-null group and distinct ``result``."""
    counts_df = outcomes_df.groupBy(*group_cols, "result").agg(
        count("*").alias("n"), F.sum("label").alias("churners")
    )
    points_df = one_task_per_slice(in_slices(counts_df, [*group_cols, "result"]))
    calibrated_schema = StructType(
        [*points_df.schema, StructField("calibrated", DoubleType())]
    )
    pool_starts_df = (
        points_df.groupBy(*group_cols, SLICE)
        .applyInPandas(_merge_into_pools, points_df.schema)
        .groupBy(*group_cols)
        .applyInPandas(_with_pooled_rate, calibrated_schema)
        .select(*group_cols, "result", "calibrated")
    )
    slice_window = Window.partitionBy(*group_cols, SLICE).orderBy("result")
    forward_filled_rate = last("calibrated", ignorenulls=True).over(slice_window)
    joined_df = lookup_join(points_df, pool_starts_df, [*group_cols, "result"])
    return joined_df.select(*counts_df.columns, forward_filled_rate.alias("calibrated"))


def _merge_into_pools(points: pd.DataFrame) -> pd.DataFrame:
    """Return one row per pool, with its lowest ``result`` and its total counts."""
    points = points.sort_values("result")
    starts, row_counts, churner_counts = _find_pools(points)
    return points.iloc[starts].assign(n=row_counts, churners=churner_counts)


def _with_pooled_rate(points: pd.DataFrame) -> pd.DataFrame:
    points = points.sort_values("result")
    starts, row_counts, churner_counts = _find_pools(points)
    return points.assign(
        calibrated=np.repeat(
            churner_counts / row_counts, np.diff(starts, append=len(points))
        )
    )


def _find_pools(points: pd.DataFrame) -> np.ndarray:
    """Run PAVA and return each pool's start index, row count and churner count, by increasing rate."""
    pools: list[tuple[int, int, int]] = []
    for start, (num_rows, num_churners) in enumerate(
        zip(points.n.tolist(), points.churners.tolist())
    ):
        while pools and pools[-1][2] * num_rows >= num_churners * pools[-1][1]:
            start, prev_rows, prev_churners = pools.pop()
            num_rows = num_rows + prev_rows
            num_churners = num_churners + prev_churners
        pools.append((start, num_rows, num_churners))
    return np.array(pools).T
