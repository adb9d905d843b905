"""Test the accuracy of sketches, bootstrap intervals and calibration against exact values."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparison import assert_same_rows, connect_duckdb
from tillwatch import plans
from tillwatch.operators import sketches
from tillwatch.operators.bootstrap import bootstrap_metric_intervals
from tillwatch.plans.inputs_sql import CURRENT_MERCHANTS, SALES, SCORES
from tillwatch.session import create_local_dataframe


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def query_grouped_rows(source, select_sql, keys):
    """Query the shared views in DuckDB and group the rows by their first `keys` columns."""
    groups = defaultdict(list)
    sql = f"WITH {SALES}, {SCORES}, {CURRENT_MERCHANTS} {select_sql}"
    for row in connect_duckdb(source).sql(sql).fetchall():
        groups[row[:keys]].append(row[keys:])
    return groups


def test_merchant_estimates_are_within_five_percent(spark, source):
    merchant_keys = query_grouped_rows(
        source,
        """SELECT xmit_month, sido_nm, reg_no FROM year_sales
           LEFT JOIN current_merchants USING (reg_no) WHERE reg_no IS NOT NULL""",
        keys=2,
    )
    months = ["201912", *map(str, range(202001, 202012))]
    rows = plans.approx_active_merchants(spark, source).collect()
    assert Counter(row[:2] for row in rows) == Counter(list(merchant_keys))
    for month, province, n, merchants, merchants_6m in rows:
        window = months[: months.index(month) + 1][-6:]
        trailing_keys = {
            key
            for window_month in window
            for key in merchant_keys.get((window_month, province), [])
        }
        assert n == len(merchant_keys[month, province])
        assert merchants == pytest.approx(
            len(set(merchant_keys[month, province])), rel=0.05, abs=2
        )
        assert merchants_6m == pytest.approx(len(trailing_keys), rel=0.05, abs=2)


def test_merchant_estimates_are_accurate_at_high_cardinality(spark):
    activity_df = spark.range(600_000).select(
        (col("id") % 2 + 202001).cast("string").alias("xmit_month"),
        (col("id") % 400_001).cast("string").alias("reg_no"),
        lit("east").alias("area"),
        lit(1).alias("n"),
    )
    second_month = (
        sketches.estimate_trading_merchants(activity_df, "area")
        .orderBy("xmit_month")
        .collect()[1]
    )
    assert (second_month.merchants, second_month.merchants_6m) == pytest.approx(
        (300_000, 400_001), rel=0.05
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    amounts = query_grouped_rows(
        source,
        """SELECT channel, cd_lv2_nm, app_amt FROM sales
           LEFT JOIN current_merchants USING (reg_no) WHERE app_amt IS NOT NULL""",
        keys=2,
    )
    rows = plans.approx_sales_quantiles(spark, source).collect()
    assert Counter(row[:2] for row in rows) == Counter(list(amounts))
    for channel, category, n, *estimates in rows:
        exact = np.array(amounts[channel, category])
        assert n == len(exact) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert exact.min() <= estimate <= exact.max()
            assert (exact < estimate).sum() <= (quantile + 0.005) * n + 1
            assert (exact <= estimate).sum() >= (quantile - 0.005) * n - 1


def assert_frequent_item_bounds(rows, exact_counts: Counter):
    total = exact_counts.total()
    assert {amount for amount, n in exact_counts.items() if n >= 0.001 * total} <= {
        row.app_amt for row in rows
    }
    for row in rows:
        assert row.channel_rows == total and exact_counts[row.app_amt] >= 0.0005 * total
        assert abs(row.n - exact_counts[row.app_amt]) <= 0.00025 * total


def test_frequent_amounts_include_known_dummy_values(spark, source):
    amounts = query_grouped_rows(
        source, "SELECT channel, app_amt FROM all_sales WHERE app_amt IS NOT NULL", 1
    )
    rows = plans.approx_frequent_amounts(spark, source).collect()
    for (channel,), values in amounts.items():
        assert_frequent_item_bounds(
            [r for r in rows if r.channel == channel], Counter(v for (v,) in values)
        )
    assert {row[:2] for row in rows if row.known_dummy} == {
        ("cash", 1004),
        ("cash", 999111999),
    }


def test_finds_frequent_amounts_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    amount = (
        when(row_id % 1000 == 0, -1)
        .when(row_id % 2100 == 1, -2)
        .when(row_id % 3 == 0, -3)
    )
    sales_df = spark.range(0, 600_000, numPartitions=12).select(
        lit("cash").alias("channel"), amount.otherwise(row_id).alias("app_amt")
    )
    rows = sketches.find_frequent_amounts(sales_df, 0.001).collect()
    assert {row.app_amt for row in rows} == {-1, -3}
    assert_frequent_item_bounds(
        rows, Counter(sales_df.toArrow()["app_amt"].to_pylist())
    )


def compute_basic_metrics(confusion_counts):
    tp, fp, fn, tn = confusion_counts.T
    ratios = {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1_score": (2 * tp, 2 * tp + fp + fn),
    }
    return {
        name: numerator / np.maximum(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }


def test_intervals_match_reference_bootstrap_over_merchants(spark, sample):
    counts_by_model = query_grouped_rows(
        sample,
        """SELECT model_id, count_if(label = 1 AND grade >= 3), count_if(label = 0 AND grade >= 3),
                  count_if(label = 1 AND grade < 3), count_if(label = 0 AND grade < 3)
           FROM outcomes WHERE reg_no IS NOT NULL GROUP BY model_id, reg_no ORDER BY ALL""",
        keys=1,
    )
    intervals = {
        row[:2]: row
        for row in plans.metric_confidence_intervals(spark, sample).collect()
    }
    assert len(intervals) == 4 * len(counts_by_model)
    for (model,), merchants in counts_by_model.items():
        confusion_counts = np.array(merchants)
        n = len(merchants)
        resamples = (
            np.random.default_rng(1).multinomial(n, [1 / n] * n, size=10_000)
            @ confusion_counts
        )
        for metric, values in compute_basic_metrics(resamples).items():
            row, (lo, hi) = intervals[model, metric], np.quantile(
                values, [0.025, 0.975]
            )
            assert row.merchants == n
            assert row.estimate == pytest.approx(
                compute_basic_metrics(confusion_counts.sum(axis=0))[metric]
            )
            assert (row.lo, row.hi) == pytest.approx((lo, hi), abs=(hi - lo) / 10)


def test_intervals_do_not_depend_on_partitioning(spark, awkward, configure):
    baseline = plans.metric_confidence_intervals(spark, awkward).collect()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(
        plans.metric_confidence_intervals(spark, awkward).collect()
    ) == sorted(baseline)
    assert all(0 <= row.lo <= row.hi <= 1 for row in baseline)


def test_single_merchant_yields_zero_width_interval(spark):
    rows = [("m", "k", 1, 1), ("m", "k", 0, 1)]
    predictions_df = create_local_dataframe(
        spark, rows, "model string, reg_no string, label int, predicted int"
    )
    interval = (
        bootstrap_metric_intervals(predictions_df, "model", seed=1)
        .where("metric = 'precision'")
        .first()
    )
    assert interval[2:] == (1, 0.5, 0.5, 0.5)


def test_calibration_matches_isotonic_regression_max_min_formula(
    spark, source, as_if_large
):
    points = query_grouped_rows(
        source,
        "SELECT model_id, result, count(*), sum(label) FROM outcomes GROUP BY ALL ORDER BY result",
        keys=1,
    )
    expected = []
    for (model,), rows in points.items():
        cum_rows, cum_churners = (
            np.cumsum([0, *(row[i] for row in rows)]) for i in (1, 2)
        )
        fitted = np.zeros(len(rows))
        for start in range(len(rows)):
            rates = (cum_churners[start + 1 :] - cum_churners[start]) / (
                cum_rows[start + 1 :] - cum_rows[start]
            )
            fitted[start:] = np.maximum(
                fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
            )
        expected += [(model, *row, rate) for row, rate in zip(rows, fitted.tolist())]
    assert_same_rows(plans.score_calibration(spark, source).collect(), expected)
