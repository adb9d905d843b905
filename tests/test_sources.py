"""Test that Parquet, CSV and database sources return exactly what was stored.

The unusual shop names and malformed lines are synthetic test data.
"""

import csv
import json
import random
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.builders import make_arrow_table, collect_column, make_sale_row, table
from tillwatch import cli, jobs
from tillwatch.operators import sales
from tillwatch.operators.columns import nonfinite_to_null
from tillwatch.sources import profile_export
from tillwatch.sources.schemas import PROFILE_SCHEMA, SchemaError
from tillwatch.sources.stored_table import read_published
from tillwatch.sources.tables import ParquetTableSource


def test_parquet_source_ignores_extra_columns_and_enforces_schema(spark, tmp_path):
    path = tmp_path / "districts.parquet"
    source = ParquetTableSource(str(tmp_path))
    districts = make_arrow_table("districts", [{"district_code": "01110"}])
    with pytest.raises(FileNotFoundError, match="districts.parquet"):
        source.read(spark, "districts")

    pq.write_table(districts.add_column(0, "extra", pa.array([1])), path)
    assert source.read(spark, "districts").collect() == [("01110", None, None)]

    pq.write_table(districts.drop_columns("sido_nm"), path)
    with pytest.raises(SchemaError, match="lacks the columns sido_nm"):
        source.read(spark, "districts")

    pq.write_table(districts.set_column(0, "district_code", pa.array([1110])), path)
    with pytest.raises(SchemaError, match="district_code is bigint, not string"):
        source.read(spark, "districts")


def test_file_schemas_are_validated_on_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.warehouse.link./in"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    table_dir = tmp_path / "districts.parquet"
    source = ParquetTableSource("viewfs://warehouse/in")
    table_dir.mkdir()
    valid_table = make_arrow_table("districts", [{"district_code": "01110"}])
    for name in "ab":
        pq.write_table(valid_table, table_dir / f"{name}.parquet")
    assert source.read(spark, "districts").count() == 2

    pq.write_table(valid_table.drop_columns("sido_nm"), table_dir / "c.parquet")
    with pytest.raises(Exception, match="c.parquet lacks the column sido_nm"):
        source.read(spark, "districts")


def test_daily_sales_partitions_are_read_as_strings_and_pruned(spark, tmp_path):
    sales_df = table(
        spark, "cash_daily", [make_sale_row("20201105"), make_sale_row("20201205")]
    )
    tz_aware_df = sales_df.withColumn("load_dtm", col("load_dtm").cast("timestamp"))
    tz_aware_df.write.partitionBy("scs_xmit_date").parquet(
        f"{tmp_path}/cash_daily.parquet"
    )
    actual_df = ParquetTableSource(str(tmp_path)).read(spark, "cash_daily")
    assert (
        actual_df.schema == sales_df.schema
        and sorted(actual_df.collect()) == sales_df.collect()
    )

    for file in tmp_path.glob("*/scs_xmit_date=20201205/*.parquet"):
        file.write_text("made unreadable for the test")
    assert (
        sales.filter_months(sales.align_channel(actual_df, "cash"), ["202011"]).count()
        == 1
    )


def write_extract(
    path, rows, line_end="\n", encoding="utf-8", quoting=csv.QUOTE_MINIMAL
):
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(rows)


def test_cli_reads_windows_csv_extracts_with_custom_file_names(spark, tmp_path):
    extract = [["레코드 수", *PROFILE_SCHEMA.names], [1, "0012", *[""] * 39, 4321]]
    write_extract(tmp_path / "가맹점 profiles.txt", extract, "\r\n", "utf-8-sig")
    csv_config = {
        "folder": str(tmp_path),
        "table_names": {"profile_score": "가맹점 profiles.txt"},
    }
    (tmp_path / "files.json").write_text(json.dumps(csv_config))
    options = [
        "--csv-files",
        f"{tmp_path}/files.json",
        "--save-to",
        f"{tmp_path}/preview",
    ]
    cli.main(["profile-preview", *options])
    actual_df = read_published(spark, f"{tmp_path}/preview").select(
        "reg_no", "wk2_cnt_diff"
    )
    assert actual_df.collect() == [("0012", 4321)]


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {"a.csv": ["줄" * (n % 7) for n in range(1, 3000)], "b.csv": ["only"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8")

    actual = profile_export.read_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert (
        sorted((path[-5:], line_no, line) for path, line_no, line in actual) == expected
    )


def test_every_non_header_export_line_is_accepted_or_quarantined(
    spark, awkward, tmp_path
):
    accepted = jobs.profile_export_load(spark, awkward, str(tmp_path)).collect()
    rejected = read_published(spark, f"{tmp_path}/quarantined_lines").collect()
    records = (
        ParquetTableSource(awkward)
        .read(spark, "profile_export")
        .where("line_no > 1")
        .collect()
    )

    assert sorted(row[:2] for row in accepted + rejected) == sorted(
        row[:2] for row in records
    )
    assert {row.file_name for row in accepted} == {"usual", "shuffled", "quoted"}
    expected_reasons = {
        "no_header",
        "bad_header",
        "stray_quote",
        "field_count",
        "bad_number",
    }
    assert {row.reason for row in rejected} == expected_reasons


@pytest.mark.parametrize("job", [jobs.profile_export_load])
def test_multi_output_jobs_do_not_rescan_input(spark, awkward, monkeypatch, job):
    outputs = []

    def capture_output(df, path):
        outputs.append(df)
        return df

    monkeypatch.setattr(f"{job.__module__}.publish", capture_output)
    outputs.append(job(spark, awkward))
    assert len(outputs) > 1 and not any(df.inputFiles() for df in outputs)


def test_exports_load_from_files(spark, awkward, tmp_path):
    export_path = tmp_path / "export.csv"
    lines = [
        ["레코드 수", *PROFILE_SCHEMA.names],
        ["1", '"0012"', "007", "1.50", *[""] * 38],
        ["cut"],
    ]
    export_path.write_text("\n".join(map(",".join, lines)), encoding="utf-8-sig")
    (row,) = jobs.profile_export_load(
        spark, awkward, f"{tmp_path}/out", files=str(export_path)
    ).collect()
    assert row[1:6] == (2, "0012", 7, 1.5, None)
