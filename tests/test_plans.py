"""Test physical plans for predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from tillwatch import plans


@pytest.fixture
def plan_of(capsys, configure, as_if_large):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (plans.risk_grades, 0),
        (plans.monthly_sales, 1),
        (plans.confusion_matrix, 1),
        (plans.monthly_sales_growth, 2),
        (plans.two_week_sales_change, 2),
        (plans.sales_gaps, 2),
        (plans.cutoff_sweep, 2),
        # Three joins shuffle both sides: one to the merchant registry, two from it to lookup tables.
        (plans.scoring_features, 6),
    ],
)
def test_reports_avoid_python_udfs_and_stay_within_shuffle_limit(
    spark, tiny_sample, plan_of, report, shuffles
):
    plan = plan_of(report(spark, tiny_sample))
    assert plan.count("Exchange hashpartitioning") <= shuffles
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_watchlist_applies_window_group_limit_before_shuffle(
    spark, tiny_sample, plan_of
):
    assert re.search(
        "WindowGroupLimit.*20, Partial",
        plan_of(plans.retention_watchlist(spark, tiny_sample)),
    )


def test_sales_quantiles_build_partial_sketches_before_shuffle(
    spark, tiny_sample, plan_of
):
    plan = plan_of(plans.approx_sales_quantiles(spark, tiny_sample))
    pre_shuffle_plan = plan[: plan.index("Union")].rpartition("Exchange")[2]
    assert "partial_kll_sketch_agg_bigint" in pre_shuffle_plan


def test_campaign_parses_months_only_after_aggregating_sales(
    spark, tiny_sample, plan_of
):
    plan = plan_of(plans.campaign_cutoff_value(spark, tiny_sample))
    sales_filters = [
        line for line in plan.splitlines() if re.search("Filter .*_xmit_date", line)
    ]
    assert sales_filters and not any("add_months" in line for line in sales_filters)


def test_two_week_sales_change_does_not_aggregate_after_explode(
    spark, tiny_sample, plan_of
):
    plan = plan_of(plans.two_week_sales_change(spark, tiny_sample))
    assert "Aggregate" not in plan[: plan.index("Generate")]
