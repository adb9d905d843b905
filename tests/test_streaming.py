"""Test exactly-once stream processing across micro-batches, restarts and crashes."""

import os
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, make_sale_row, table, write_tables
from tests.comparison import assert_same_rows
from tests.test_batch_jobs import count_rows_written
from tillwatch import jobs, streaming
from tillwatch.models.forest import ForestSettings
from tillwatch.operators.sales import align_channel, union_channels, with_sale_date
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.upsert_table import UpsertTable
from tillwatch.streaming.feeds import Landing
from tillwatch.streaming.sales import deduplicate_sales


class StreamHarness:
    """A stream's landing directory and output table. Each batch reads one file per input table."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.table_dir = str(folder / "table")
        self._numbers = count()
        for name in SCHEMAS:
            (folder / name).mkdir()

    def deliver(self, **tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(name, rows),
                self.folder / name / f"{next(self._numbers)}.parquet",
            )

    def run(self, start, **kwargs):
        landing = Landing(str(self.folder), files_per_batch=1)
        start(self.spark, landing, self.table_dir, **kwargs).awaitTermination()

    def rows(self, read_fn):
        return read_fn(self.spark, self.table_dir).collect()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture(params=["before the table commits", "after the table commits"])
def crash_and_restart(request, feed, monkeypatch):
    """Return a runner that crashes a stream before Spark commits its next batch, then restarts it."""
    original_add = UpsertTable.add

    def crashing_add(*args):
        if request.param.startswith("after"):
            original_add(*args)
        raise RuntimeError("power cut")

    def run(start, **kwargs):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(UpsertTable, "add", crashing_add)
            feed.run(start, **kwargs)
        feed.run(start, **kwargs)

    return run


def test_table_is_readable_before_any_data_arrives(feed):
    feed.run(streaming.start_monthly_totals)
    assert feed.rows(streaming.read_monthly_totals) == []


def test_monthly_totals_include_rows_arriving_a_year_late(feed, crash_and_restart):
    feed.deliver(
        online_daily=[
            make_sale_row("20191205", "a"),
            make_sale_row("20201131", None, amount=None),
        ]
    )
    feed.run(streaming.start_monthly_totals)
    feed.deliver(
        cash_daily=[
            make_sale_row("20191206", "a"),
            make_sale_row("2020-11", "a"),
            make_sale_row(amount=1004),
        ]
    )
    crash_and_restart(streaming.start_monthly_totals)
    expected = [("201912", "a", 2, 2, 200), ("202011", None, 1, 1, None)]
    assert_same_rows(feed.rows(streaming.read_monthly_totals), expected)


def test_district_totals_use_latest_merchant_record(feed, crash_and_restart, tmp_path):
    source = write_tables(
        tmp_path / "static",
        merchants=[
            dict(change_id=n, reg_no="a", h_code=f"{n}111012345") for n in (2, 1)
        ],
        districts=[{"district_code": "21110", "sido_nm": "동쪽", "gungu_nm": "가구"}],
    )
    feed.deliver(
        online_daily=[
            make_sale_row(key="a"),
            make_sale_row(key=None),
            make_sale_row("20201131", "a"),
        ]
    )
    feed.run(streaming.start_district_daily_sales, source=source)
    feed.deliver(
        cash_daily=[make_sale_row(key="a", amount=7)],
        online_daily=[make_sale_row(key="unknown", count=None)],
    )
    crash_and_restart(streaming.start_district_daily_sales, source=source)

    day = date(2020, 11, 5)
    expected = [
        (day, "21110", "동쪽", "가구", 2, 100, 7),
        (day, None, None, None, 1, 200, 0),
    ]
    assert_same_rows(feed.rows(streaming.read_district_daily_sales), expected)


def test_duplicates_are_dropped_after_restart(feed, crash_and_restart):
    null_row = make_sale_row(None, None, None, None, None, None)
    feed.deliver(online_daily=[make_sale_row(), make_sale_row(), null_row])
    feed.run(streaming.start_distinct_sales)
    resent_rows = [
        make_sale_row(loaded=datetime(2031, 1, 1)),
        null_row,
        make_sale_row(amount=101),
    ]
    feed.deliver(online_daily=resent_rows, cash_daily=[make_sale_row()])
    crash_and_restart(streaming.start_distinct_sales)

    actual = [
        (row.channel, row.app_amt) for row in feed.rows(streaming.read_distinct_sales)
    ]
    assert_same_rows(
        actual, [("online", 100), ("online", None), ("online", 101), ("cash", 100)]
    )


def test_active_day_is_counted_once_across_channels_and_batches(
    feed, crash_and_restart
):
    feed.deliver(
        online_daily=[make_sale_row("20200104", "a"), make_sale_row("20200203", "b")]
    )
    feed.run(streaming.start_merchant_activity)
    feed.deliver(
        cash_daily=[make_sale_row("20200104", "a"), make_sale_row("20200101", "a")]
    )
    crash_and_restart(streaming.start_merchant_activity)
    feed.deliver(
        online_daily=[make_sale_row("20200101", "a"), make_sale_row("20200102", "a")]
    )
    feed.run(streaming.start_merchant_activity)

    assert sorted(feed.rows(streaming.read_merchant_activity)) == [
        ("a", date(2020, 1, 1), date(2020, 1, 4), 3, 4, 0.75, 30, True),
        ("b", date(2020, 2, 3), date(2020, 2, 3), 1, 1, 1.0, 0, False),
    ]


def test_late_score_does_not_overwrite_newer_month(feed, crash_and_restart):
    def deliver_scores(*scores):
        fields = ("score_id", "reg_no", "xmit_month", "result")
        feed.deliver(
            score_log=[dict(zip(fields, score), model_id="prod") for score in scores]
        )

    deliver_scores(
        (5, "a", "202008", 0.6), (1, "a", "202003", 0.9), (6, "b", "202008", 0.4)
    )
    feed.run(streaming.start_risk_register)
    assert [row.alert for row in sorted(feed.rows(streaming.read_risk_register))] == [
        False,
        True,
    ]

    deliver_scores(
        (9, "a", "202005", 0.1),
        (4, "a", "202008", 0.0),
        (7, "b", "202008", 0.2),
        (8, "b", "202013", 1.0),
    )
    crash_and_restart(streaming.start_risk_register)
    assert sorted(feed.rows(streaming.read_risk_register)) == [
        ("a", "202008", 0.6, 4, 1, True),
        ("b", "202008", 0.2, 2, None, False),
    ]


@pytest.mark.parametrize(
    "unwritten",
    [["_progress/commits"], ["_progress/commits", "_spark_metadata"]],
    ids=len,
)
def test_streaming_profile_scores_match_batch_scores(
    spark, feed, awkward, tmp_path, unwritten
):
    model_dir = f"{tmp_path}/model"
    jobs.refit_model(spark, awkward, model_dir, ForestSettings(trees=10, max_depth=4))
    profiles = pq.read_table(f"{awkward}/profile_score.parquet").to_pylist()
    for batches in ([profiles[:1], profiles[1:50]], [profiles[50:]]):
        for rows in batches:
            feed.deliver(profile_score=rows)
        feed.run(streaming.start_profile_scoring, source=awkward, model_dir=model_dir)

    # Simulate a crash in the last batch: its data is written, but these log entries are not.
    for log_dir in unwritten:
        for log_file in Path(feed.table_dir, log_dir).glob("*2*"):
            log_file.unlink()
    feed.run(streaming.start_profile_scoring, source=awkward, model_dir=model_dir)

    expected_df = jobs.score_merchants(spark, awkward, model_dir, tmp_path).drop(
        "predicted"
    )
    assert sorted(feed.rows(streaming.read_profile_scores)) == sorted(
        expected_df.collect()
    )


@pytest.mark.parametrize(
    "start",
    [
        streaming.start_distinct_sales,
        streaming.start_merchant_activity,
        streaming.start_monthly_totals,
        streaming.start_risk_register,
    ],
)
def test_single_row_batch_writes_one_row(feed, start):
    def run_batch(merchant_ids, day):
        score = {"model_id": "prod", "xmit_month": "202010", "result": 0.5}
        feed.deliver(
            online_daily=[make_sale_row(day, str(n)) for n in merchant_ids],
            score_log=[
                score | {"score_id": int(day) + n, "reg_no": str(n)}
                for n in merchant_ids
            ],
        )
        return count_rows_written(feed.table_dir, lambda: feed.run(start))

    assert [run_batch(range(2000), "20201105"), run_batch([7], "20201106")] == [2000, 1]


def test_small_batch_shuffles_only_matching_stored_rows(spark, feed, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    configure({"spark.sql.maxMetadataStringLength": "999"})
    feed.deliver(
        online_daily=[
            make_sale_row(f"202011{1 + n % 30:02d}", str(n)) for n in range(3000)
        ]
    )
    feed.run(streaming.start_distinct_sales)
    stored_df = UpsertTable(spark, feed.table_dir, None).changes()
    batch_df = spark.createDataFrame(stored_df.where("reg_no = '4'").toArrow())

    deduplicated_df = deduplicate_sales(stored_df, batch_df)
    deduplicated_df.explain()
    stored_side_plan = capsys.readouterr().out.rpartition("Exchange hashpartitioning")[
        2
    ]
    assert (
        "LeftSemi" in stored_side_plan
        and "EqualTo(sale_date,2020-11-05)" in stored_side_plan
    )
    assert deduplicated_df.collect() == []


def test_later_file_with_missing_column_fails_its_batch(feed):
    feed.deliver(online_daily=[make_sale_row()])
    feed.run(streaming.start_monthly_totals)
    invalid_table = make_arrow_table("online_daily", [make_sale_row()]).drop_columns(
        "sos_agency_code"
    )
    pq.write_table(invalid_table, feed.folder / "online_daily" / "short.parquet")
    with pytest.raises(
        Exception, match="short.parquet lacks the column sos_agency_code"
    ):
        feed.run(streaming.start_monthly_totals)
    assert [row.n for row in feed.rows(streaming.read_monthly_totals)] == [1]


def test_files_are_ingested_regardless_of_modification_time(feed):
    for name, file_times in (("0.parquet", None), ("1.parquet", (1, 1))):
        feed.deliver(online_daily=[make_sale_row()])
        os.utime(feed.folder / "online_daily" / name, file_times)
        feed.run(streaming.start_monthly_totals)
    assert [row.n for row in feed.rows(streaming.read_monthly_totals)] == [2]


@pytest.mark.parametrize("limit", ["-1", "48", "10m"])
def test_deduplication_uses_one_shuffle_at_any_broadcast_threshold(
    spark, configure, capsys, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    stored_rows = [
        make_sale_row(),
        make_sale_row("20200101"),
        make_sale_row("20200101", key="2"),
        make_sale_row(None, key=None),
    ]
    new_rows = [
        make_sale_row(key="3"),
        make_sale_row(amount=None),
        make_sale_row("20200101", key="4"),
        make_sale_row("20200230"),
    ]

    def to_df(rows):
        aligned_df = align_channel(table(spark, "online_daily", rows), "online")
        return with_sale_date(aligned_df.drop("load_dtm"))

    deduplicated_df = deduplicate_sales(
        to_df(stored_rows),
        to_df([*stored_rows[:2], stored_rows[3], *new_rows, *new_rows[:2]]),
    )
    deduplicated_df.explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1
    assert sorted(map(str, deduplicated_df.collect())) == sorted(
        map(str, to_df(new_rows).collect())
    )


def make_sales_df(spark, **channels):
    online_df, cash_df = (
        table(spark, f"{c}_daily", channels.get(c, [])) for c in ("online", "cash")
    )
    return with_sale_date(union_channels(online_df, cash_df).drop("load_dtm"))


def date_strings_from_offsets(offsets):
    return [f"{date(2020, 1, 1) + timedelta(n):%Y%m%d}" for n in offsets]


def test_stored_rows_are_scanned_once_for_sparse_and_dense_days(
    spark, configure, capsys, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "48"})
    dense_day_rows = [make_sale_row(key=str(n)) for n in range(9)]
    late_row = make_sale_row("20200101")
    make_sales_df(spark, online=[*dense_day_rows[1:], late_row]).write.parquet(
        f"{tmp_path}/stored"
    )

    batch_df = make_sales_df(spark, online=[*dense_day_rows, late_row])
    deduplicated_df = deduplicate_sales(
        spark.read.parquet(f"{tmp_path}/stored"), batch_df
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "LeftSemi" in plan
    assert [row.reg_no for row in deduplicated_df.collect()] == ["0"]


def test_batch_is_read_once_when_table_is_empty(spark, feed):
    feed.deliver(
        online_daily=[
            make_sale_row(),
            make_sale_row(),
            make_sale_row(None),
            make_sale_row(None),
            make_sale_row(key=None),
        ]
    )
    query = streaming.start_distinct_sales(
        spark, Landing(str(feed.folder)), feed.table_dir
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 5
    assert len(feed.rows(streaming.read_distinct_sales)) == 3


def test_parquet_pages_between_distant_batch_dates_are_skipped(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    year_rows = [
        make_sale_row(day, str(n))
        for day in date_strings_from_offsets(range(360))
        for n in range(10)
    ]
    writer = (
        make_sales_df(spark, online=year_rows)
        .coalesce(1)
        .sortWithinPartitions("sale_date")
        .write
    )
    writer.option("parquet.page.row.count.limit", 100).parquet(f"{tmp_path}/stored")

    batch_df = make_sales_df(spark, online=[*year_rows[:200], *year_rows[-200:]])
    deduplicated_df = deduplicate_sales(
        spark.read.parquet(f"{tmp_path}/stored"), batch_df
    )
    assert deduplicated_df.collect() == []
    stored_scan = (
        deduplicated_df._jdf.queryExecution().executedPlan().collectLeaves().last()
    )
    assert stored_scan.nodeName().startswith("Scan parquet")
    assert stored_scan.metrics().apply("numOutputRows").value() < len(year_rows) / 4


@pytest.mark.parametrize("limit", ["-1", "48", "1k", "10m"])
def test_deduplicates_per_channel_with_nulls_and_invalid_or_sparse_dates(
    spark, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    days = [
        None,
        "",
        "20200230",
        "99991231",
        *date_strings_from_offsets(n * n for n in range(40)),
    ]
    rows = [make_sale_row(None, None, None, None, None, None)]
    rows += [make_sale_row(day, key) for day in days for key in (None, "", "a")]
    stored_df = make_sales_df(spark, online=rows[::2], cash=rows[1::3])
    batch_df = make_sales_df(spark, online=rows * 2, cash=rows[:70])

    expected = set(batch_df.collect()) - set(stored_df.collect())
    assert sorted(map(str, deduplicate_sales(stored_df, batch_df).collect())) == sorted(
        map(str, expected)
    )
    assert deduplicate_sales(stored_df, make_sales_df(spark)).collect() == []
