"""Test features, categories and column helpers against hand-computed values."""

import math

import pytest

from tests.builders import DEFAULT_LOAD_TIME, collect_column, table
from tillwatch.operators import columns, features, merchants
from tillwatch.session import create_local_dataframe
from tillwatch.sources.schemas import SchemaError


def build_features(spark, profile, merchant_rows=(("k", "food"),), **options):
    merchants_df = create_local_dataframe(
        spark, merchant_rows, "reg_no string, cd_lv2_nm string"
    )
    profiles_df = table(spark, "profile_score", [{"reg_no": "k", **profile}])
    return features.build_churn_features(profiles_df, merchants_df, **options)


def test_feature_list_has_56_names_in_fixed_order():
    names = features.FEATURES
    assert len(set(names)) == len(names) == 56
    assert [names[i] for i in (0, 29, 30, 31, 42)] == [
        *("avg_amt", "wk2_cnt_diff", "m1_cnt_rto", "m1_amt_rto", "m00_cnt_updn_rto")
    ]
    assert names[52:] == (
        "avg_cnt_updn_rto",
        "avg_amt_updn_rto",
        "cd_lv2_nm",
        "amt_day_rto",
    )


@pytest.mark.parametrize(
    ("counts", "total", "shares", "growths", "mean"),
    [
        (
            [10, 20, 0, 40, 20, 10],
            100,
            [0.1, 0.2, 0, 0.4, 0.2, 0.1],
            [-0.5, 0, -1, 1, 1],
            0.1,
        ),
        (
            [10, 20, None, 40, 20, 10],
            100,
            [0.1, 0.2, 0, 0.4, 0.2, 0.1],
            [-0.5, 0, 0, 1, 1],
            0.3,
        ),
        ([0] * 6, 0, [0] * 6, [0] * 5, 0),
    ],
)
def test_ratios_are_computed_before_filling_nulls(
    spark, counts, total, shares, growths, mean
):
    profile = dict(zip(features.month_total_columns("cnt"), counts), sum_cnt=total)
    row = build_features(spark, profile).first()
    assert [row[f"m{i + 1}_cnt_rto"] for i in range(6)] == shares
    assert [row[f"m0{i}_cnt_updn_rto"] for i in range(5)] == growths
    assert row.avg_cnt_updn_rto == pytest.approx(mean)


@pytest.mark.parametrize(
    ("first", "last", "ratio"),
    [
        ("20200228", "20200301", 2 / 3),
        ("20200301", "20200301", 2),
        ("20200302", "20200301", 0),
        ("20200303", "20200301", -2),
        ("20200230", "20200301", 0),
    ],
)
def test_operating_days_include_start_and_end_dates(spark, first, last, ratio):
    profile = {"amt_day_cnt": 2, "min_xmit_date": first, "mx_xmit_date": last}
    assert build_features(spark, profile).first().amt_day_rto == ratio


def test_fill_measures_controls_filling_of_raw_measures(spark):
    profile = {"avg_amt": math.inf, "avg_cnt": math.nan, "sd_amt": None}
    selected_columns = [*profile, "m1_amt_rto"]
    assert tuple(build_features(spark, profile).select(selected_columns).first()) == (
        0,
        0,
        0,
        0,
    )
    unfilled_df = build_features(spark, profile, fill_measures=False)
    assert tuple(unfilled_df.select(selected_columns).first()) == (None, None, None, 0)


def test_profile_appears_once_per_matching_merchant_row_with_category(spark):
    merchant_rows = [
        ("k", "food"),
        ("k", "food"),
        ("k", None),
        ("k ", "bar"),
        (None, "bar"),
    ]
    assert collect_column(build_features(spark, {}, merchant_rows), "cd_lv2_nm") == [
        "food",
        "food",
    ]


def test_schema_error_names_missing_profile_column(spark):
    profiles_df = table(spark, "profile_score", []).drop("mx_mm_cnt")
    with pytest.raises(SchemaError, match="mx_mm_cnt"):
        features.build_churn_features(profiles_df, profiles_df)


def test_categories_are_recoded_once_and_null_codes_do_not_match(spark):
    names = {"1": "a", "2": "b", "3": "z", None: "a"}
    code_rows = [
        dict(map_cd=k, map_gubun="V", cd_lv2_nm=v, load_dtm=DEFAULT_LOAD_TIME)
        for k, v in names.items()
    ]
    recodes_df = create_local_dataframe(
        spark, [("a", "b"), ("b", "c")], "from_nm string, to_nm string"
    )
    merchants_df = table(
        spark, "merchants", [{"dbr_new_svr_code": code} for code in names]
    )
    result_df = merchants.with_category(
        merchants_df, table(spark, "category_codes", code_rows), recodes_df
    )
    category_by_code = dict(result_df.select("dbr_new_svr_code", "cd_lv2_nm").collect())
    assert category_by_code == {"1": "b", "2": "c", "3": "z", None: None}


def test_column_helpers_match_fill_select_and_drop(spark):
    df = create_local_dataframe(
        spark, [(None,) * 4], "a_rto double, b long, c_rto_d long, e_rto string"
    )
    assert columns.find_matching_columns(df, "_rto") == ["a_rto", "c_rto_d", "e_rto"]
    assert tuple(columns.fill_missing(df, "_rto").first()) == (0, None, 0, None)
    assert tuple(columns.fill_missing(df).first()) == (0, 0, 0, None)
    assert columns.select_columns(df, ["b", "a_rto"]).columns == ["b", "a_rto"]
    assert columns.drop_columns(df, ["b", "a_rto"]).columns == ["c_rto_d", "e_rto"]
    with pytest.raises(SchemaError, match="misspelt"):
        columns.drop_columns(df, ["misspelt"])
