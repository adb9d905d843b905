"""Tests for batch job outputs and for job behaviour on interruption or rerun."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import collect_column, make_sale_row, write_tables
from tillwatch import jobs, plans
from tillwatch.operators import sales
from tillwatch.plans.inputs import Inputs
from tillwatch.sources.stored_table import read_published


def test_exclusion_rules_match_hand_computed_totals(spark, tmp_path):
    online = [
        *(make_sale_row(amount=100), make_sale_row(amount=1004)),
        *(
            make_sale_row(agency="X01"),
            make_sale_row(agency=None),
            make_sale_row(day="20201201"),
            make_sale_row(day="20201031"),
        ),
    ]
    cash = [
        make_sale_row(amount=100),
        make_sale_row(amount=1004),
        make_sale_row(amount=999111999),
        make_sale_row(amount=None),
    ]
    source = write_tables(tmp_path, online_daily=online, cash_daily=cash)
    assert plans.monthly_sales(spark, source, "202011").collect() == [
        ("202011", "0000000001", 3, 1204)
    ]


def test_excluded_prefix_and_amounts_are_configurable(spark, tmp_path):
    cash = [
        make_sale_row(agency="X01", amount=1004),
        make_sale_row(agency="T01"),
        make_sale_row(amount=7777),
    ]
    sales_df = Inputs(spark, write_tables(tmp_path, cash_daily=cash)).all_sales()
    valid_df = sales.filter_valid_sales(
        sales_df, sales.build_exclusion_rules(agency_prefix="T", dummy_amounts=[7777])
    )
    assert collect_column(valid_df, "app_amt") == [1004]


def test_quarantined_profile_lists_all_violated_rules(spark, tmp_path):
    dates = {"min_xmit_date": "20200301", "mx_xmit_date": "20200301"}
    valid = {
        "reg_no": "0000000001",
        "sum_amt": 0,
        "sum_cnt": 0,
        "churn_yn": "N",
        **dates,
    }
    invalid = valid | {"reg_no": "1", "m_00_app_amt": 2**63 - 1, "m_01_app_amt": 1}
    source = write_tables(
        tmp_path / "in", profile_train=[valid, invalid], merchants=[valid]
    )
    jobs.profile_validation(spark, source, tmp_path)
    (row,) = read_published(spark, f"{tmp_path}/quarantined_profile_train").collect()
    assert (row.reg_no, row.rules) == (
        "1",
        ["bad_key", "unknown_merchant", "total_mismatch"],
    )


def test_master_upsert_applies_changes_that_arrive_between_runs(spark, tmp_path):
    def run_upsert(name, changes):
        fields = ("change_id", "reg_no", "dbr_cflag", "load_dtm")
        source = write_tables(
            tmp_path / name, merchants=[dict(zip(fields, c)) for c in changes]
        )
        master_df = jobs.merchant_master_upsert(spark, source, tmp_path)
        return sorted(master_df.select("reg_no", "change_id", "dbr_cflag").collect())

    changes = [
        (5, "a", "1", datetime(2020, 1, 9)),
        (2, "a", "0", datetime(2020, 2, 1)),
        (3, None, "1", datetime(2020, 2, 1)),
    ]
    assert (
        run_upsert("first", changes) == run_upsert("again", changes) == [("a", 5, "1")]
    )
    assert collect_column(
        read_published(spark, f"{tmp_path}/keyless_entries"), "change_id"
    ) == [3]

    changes += [
        (7, "a", None, datetime(2020, 2, 20)),
        (6, "b", "1", datetime(2020, 3, 1)),
    ]
    assert run_upsert("later", changes) == [("a", 7, None), ("b", 6, "1")]


def count_rows_written(folder, run_job):
    """Call `run_job` and return the number of rows in new Parquet files under `folder`."""
    existing_names = {file.name for file in Path(folder).rglob("*.parquet")}
    run_job()
    new_files = (
        file
        for file in Path(folder).rglob("*.parquet")
        if file.name not in existing_names
    )
    return sum(pq.read_metadata(file).num_rows for file in new_files)


def test_master_upsert_applies_late_arriving_change_and_renamed_code(spark, tmp_path):
    def make_change(change_id, month):
        loaded_at = datetime(2020, month, 1)
        return dict(
            change_id=change_id,
            reg_no=str(change_id),
            dbr_new_svr_code="01",
            load_dtm=loaded_at,
        )

    codes = [
        dict(map_cd="01", map_gubun="V", cd_lv2_nm=name, load_dtm=datetime(year, 1, 1))
        for name, year in (("old", 2019), ("new", 2020))
    ]
    changes = [make_change(change_id, 5) for change_id in range(500)]
    output_dir = tmp_path / "out"
    initial_source = write_tables(
        tmp_path / "a", merchants=changes, category_codes=codes[:1]
    )
    updated_source = write_tables(
        tmp_path / "b", merchants=[*changes, make_change(500, 2)], category_codes=codes
    )
    jobs.merchant_master_upsert(spark, initial_source, output_dir)

    rerun = partial(jobs.merchant_master_upsert, spark, updated_source, output_dir)
    assert [
        count_rows_written(output_dir, rerun),
        count_rows_written(output_dir, rerun),
    ] == [1, 0]
    assert collect_column(rerun(), "cd_lv2_nm") == ["new"] * 501
