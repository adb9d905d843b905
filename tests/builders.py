"""Builders for small input tables. Columns omitted from a row default to null."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.sources.schemas import CHANNEL_PREFIXES, SCHEMAS

DEFAULT_LOAD_TIME = datetime(2020, 12, 1)

# Force large-table query plans by disabling automatic broadcast joins and partition coalescing.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_sale_row(
    day="20201105",
    key="0000000001",
    amount=100,
    count=1,
    agency="A01",
    terminal=1,
    loaded=DEFAULT_LOAD_TIME,
):
    """Build a row compatible with the schema of either daily sales table."""
    values = {
        "xmit_date": day,
        "reg_no": key,
        "term_id": terminal,
        "agency_code": agency,
        "comm_cnt": count,
        "comm_amt": amount,
    }
    prefixes = CHANNEL_PREFIXES.values()
    row = {
        prefix + name: value for prefix in prefixes for name, value in values.items()
    }
    return row | {"load_dtm": loaded}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_column(df: DataFrame, expression) -> list:
    """Collect the values of a column or expression into a list, in row order."""
    return [row[0] for row in df.select(expression).collect()]
