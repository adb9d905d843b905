"""Test that table writes are atomic and published tables are readable by any Parquet reader."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tests.comparison import assert_same_rows
from tillwatch.session import create_local_dataframe
from tillwatch.sources.files import CommitLog, Folder
from tillwatch.sources.stored_table import MonthlyTable, publish, read_published
from tillwatch.sources.upsert_table import UpsertTable


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table")


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(
        spark, records, "xmit_month string, key string, n long"
    )


def add_up(rows):
    return rows.groupBy("xmit_month", "key").agg(F.sum("n").alias("n"))


def test_publish_overwrites_table_and_keeps_partition_values_as_strings(
    spark, rows, path
):
    publish(rows(("000901", "a", 1)), path, partition_by="xmit_month")
    latest = [("001001", "b", 2), ("001001", "b", 2), (None, None, 3)]
    publish(rows(*latest), path, partition_by="xmit_month")
    assert_same_rows(read_published(spark, path).collect(), latest)


def test_failed_write_leaves_table_unchanged(spark, rows, path):
    publish(rows(("202001", "a", 1)), path)
    with pytest.raises(Exception, match="midway"):
        publish(
            spark.range(99).select(assert_true(col("id") < 90, "midway").cast("int")),
            path,
        )
    assert spark.read.parquet(path).collect() == [("202001", "a", 1)]


@pytest.mark.parametrize("partition_by", [None, "xmit_month"])
def test_external_readers_see_only_latest_version(spark, rows, path, partition_by):
    for version in ([("202001", "a", 1)], [("202002", "b", 2)] * 2, []):
        publish(rows(*version), path, partition_by)
        expected = [row[1:] for row in version]
        assert spark.read.parquet(path).select("key", "n").collect() == expected
        assert (
            duckdb.sql(f"SELECT key, n FROM '{path}/**/*.parquet'").fetchall()
            == expected
        )
    replaced_dir = Path(path).with_name("_a table.work") / "replaced"
    assert duckdb.sql(
        f"SELECT sum(n) FROM '{replaced_dir}/**/*.parquet'"
    ).fetchall() == [(5,)]


def test_publish_rolls_back_if_final_rename_fails(spark, rows, path, monkeypatch):
    original_move = Folder.move

    def failing_move(self, src, dst):
        if "staged" in src:
            raise OSError("the store is busy")
        original_move(self, src, dst)

    publish(rows(("202001", "a", 1)), path)
    monkeypatch.setattr(Folder, "move", failing_move)
    with pytest.raises(OSError, match="busy"):
        publish(rows(), path)
    assert spark.read.parquet(path).collect() == [("202001", "a", 1)]


def test_partition_overwrite_preserves_other_months_and_records_empty_ones(
    spark, rows, path
):
    table = MonthlyTable(spark, path)
    table.replace(
        rows(("202001", "a", 1), ("202002", "b", 1)), {"202001": {}, "202002": {}}
    )
    january_files = sorted(Path(path, "xmit_month=202001").iterdir())
    table.replace(rows(("202003", "c", 7)), {"202002": {"why": "empty"}, "202003": {}})

    assert sorted(Path(path, "xmit_month=202001").iterdir()) == january_files
    assert table.notes() == {"202001": {}, "202002": {"why": "empty"}, "202003": {}}
    assert sorted(table.read().collect()) == [("202001", "a", 1), ("202003", "c", 7)]
    assert spark.read.parquet(path).count() == 2


def test_upsert_compaction_loses_no_data_when_interrupted(
    spark, rows, path, monkeypatch
):
    monkeypatch.setattr("tillwatch.sources.upsert_table.FOLDERS_PER_COMPACTION", 3)
    table = UpsertTable(spark, path, add_up)
    for batch_id in range(11):
        batch_df = rows(("202001", None, 1), ("202001", str(batch_id % 2), 10))
        with monkeypatch.context() as patch:
            if batch_id == 2:
                # Simulate a crash after compaction, before its input directories are retired.
                patch.setattr(
                    "tillwatch.sources.stored_table.TableFolder.retire", lambda *_: None
                )
            table.add(batch_df, {"number": batch_id})

    assert (table.batches(), table.notes()) == (11, {"number": 10})
    assert dict(table.read().select("key", "n").collect()) == {
        None: 11,
        "0": 60,
        "1": 50,
    }
    assert table.changes().count() == 3 + 2 + 2


def test_reading_missing_table_raises(spark, path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)


def test_publish_refuses_to_overwrite_non_table_directory(rows, path):
    unrelated_file = Path(path, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError, match="not a published table"):
        publish(rows(), path)
    assert unrelated_file.read_text() == "keep"


def test_commit_log_returns_latest_record_and_rejects_duplicate_commit(spark, path):
    log = CommitLog(spark, path)
    for commit_id in range(10):
        log.add(commit_id, {"name": f"기록 {commit_id}"})
        assert log.latest() == (commit_id + 1, {"name": f"기록 {commit_id}"})
    with pytest.raises(FileExistsError, match="another writer"):
        log.add(9, {})
