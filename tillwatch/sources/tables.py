"""Input table sources and Parquet schema validation.

Spark reads a column missing from a Parquet file as nulls, which would silently understate totals.
Every file in a table is therefore validated, not just the one Spark uses for schema inference.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from tillwatch.session import create_local_dataframe
from tillwatch.sources.files import Folder, resolve_filesystem, path_from_uri
from tillwatch.sources.schemas import REAL, SCHEMAS, TEXT, TIME, WHOLE, require_schema

# Sentinels that never occur in real data. Spark uses them as defaults for columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    TEXT: "'\ufffe absent'",
    WHOLE: "-9223372036854775801L",
    REAL: "-1.797693134862301E308D",
    TIME: "TIMESTAMP_NTZ '9999-12-31 23:59:58.765432'",
}


class TableSource(Protocol):
    """A source of input tables, such as Parquet files, CSV files or a database."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table with exactly its declared schema. Raise if a column is missing."""


@dataclass(frozen=True)
class ParquetTableSource:
    """Reads tables from ``<folder>/<name>.parquet``, a file or an optionally partitioned directory."""

    folder: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table with exactly its declared schema. Raise if any file is missing a column."""
        path = f"{self.folder}/{name}.parquet"
        expected_schema = SCHEMAS[name]
        if not Folder(spark, path).exists():
            raise FileNotFoundError(f"there is nothing at {path}")
        df = spark.read.schema(expected_schema).parquet(path)
        for fingerprint, sample_uri in _sample_file_per_schema(
            spark, df.inputFiles()
        ).items():
            if fingerprint is None:
                read_parquet_with_schema_check(spark.read, path, name).write.format(
                    "noop"
                ).mode("append").save()
            data_fields = [
                field
                for field in expected_schema
                if f"/{field.name}=" not in sample_uri.lower()
            ]
            actual_schema = spark.read.parquet(path_from_uri(sample_uri)).schema
            require_schema(actual_schema, StructType(data_fields), sample_uri)
        return df.to(expected_schema)


def read_parquet_with_schema_check(
    reader: DataFrameReader | DataStreamReader, path: str, table_name: str
) -> DataFrame:
    """Read Parquet, failing at scan time on the first file with a missing or mistyped column."""
    expected_schema = SCHEMAS[table_name]
    fields_with_defaults = [
        StructField(
            f.name,
            f.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[f.dataType]},
        )
        for f in expected_schema
    ]
    missing_column = coalesce(
        *(
            when(col(f.name) == expr(_MISSING_COLUMN_SENTINELS[f.dataType]), f.name)
            for f in expected_schema
        )
    )
    message = concat(
        col("_metadata.file_path"), lit(" lacks the column "), missing_column
    )
    df = reader.schema(StructType(fields_with_defaults)).parquet(path)
    return df.where(
        when(missing_column.isNull(), True).otherwise(raise_error(message))
    ).select(*(col(name).alias(name, metadata={}) for name in expected_schema.names))


def _sample_file_per_schema(
    spark: SparkSession, files: list[str]
) -> dict[str | None, str]:
    """Return the first file for each distinct schema, reading Parquet footers on the executors.

    Files that PyArrow cannot open (e.g. on storage only Spark can access) are keyed by ``None``.
    """
    if len(files) < 2:
        return dict(zip(files, files))

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [_layout(uri) for uri in batch["uri"].to_pylist()]
            yield batch.append_column("layout", pa.array(fingerprints, pa.string()))

    num_partitions = min(len(files), spark.sparkContext.defaultParallelism)
    files_df = create_local_dataframe(spark, zip(files), "uri string").repartition(
        num_partitions
    )
    footers_df = files_df.mapInArrow(read_footers, "uri string, layout string")
    return dict(footers_df.groupBy("layout").agg(F.min("uri")).collect())


def _layout(uri: str) -> str | None:
    try:
        filesystem, path = resolve_filesystem(uri)
        schema = pq.read_schema(path, filesystem=filesystem)
    except (OSError, pa.ArrowException):
        return None
    partition_columns = [
        part.partition("=")[0] for part in path.split("/")[:-1] if "=" in part
    ]
    return repr(
        [partition_columns, sorted(f"{field.name} {field.type}" for field in schema)]
    )
