"""Output tables, stored as plain Parquet directories that any Parquet reader can use.

An overwrite clears the target directory first, so a job that fails midway would lose the table.
Instead, Spark writes to the sibling directory ``_<table>.work`` and the completed output is renamed
into place. The previous version is archived under ``_<table>.work/replaced``; nothing is ever
deleted. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch.session import create_local_dataframe
from tillwatch.sources.files import Folder

SCHEMA_FILE = "_schema.json"
NOTES_FILE = "_notes.json"

_log = logging.getLogger(__name__)


class TableFolder(Folder):
    """A table directory and the sibling work directory used to stage writes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.spark, self._work = spark, f"../_{self.own_name()}.work"

    def schema(self) -> StructType:
        """Return the stored schema, in the original column order and with string partition columns."""
        if not self.exists(SCHEMA_FILE):
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return StructType.fromJson(self.read_json(SCHEMA_FILE))

    def declare(self, schema: StructType, directory: str = ".") -> None:
        """Write the schema file if it is missing, so that the table is readable even when empty."""
        if not self.exists(f"{directory}/{SCHEMA_FILE}"):
            self.write_json(
                f"{directory}/{SCHEMA_FILE}", schema.toNullable().jsonValue()
            )

    def stage(self, writer: DataFrameWriter) -> str:
        """Write to a new staging directory, hidden from readers, and return its relative path."""
        staging_dir = f"{self._work}/staged/{uuid.uuid4().hex}"
        writer.save(self.path_of(staging_dir))
        return staging_dir

    def retire(self, name: str) -> str:
        """Move a directory from the table to the archive and return its new relative path."""
        archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.move(
            name,
            archive_dir := f"{self._work}/replaced/{archive_id}/{name}".removesuffix(
                "/."
            ),
        )
        return archive_dir

    def swap_in(self, staging_dir: str, target_dir: str) -> None:
        """Replace the target directory with a staged one, rolling back on failure."""
        archive_dir = self.retire(target_dir) if self.exists(target_dir) else None
        try:
            self.move(staging_dir, target_dir)
        except BaseException:
            if archive_dir:
                self.move(archive_dir, target_dir)
            raise
        _log.info("stored %s", self.path_of(target_dir))

    def replace_all(self, writer: DataFrameWriter, schema: StructType) -> None:
        """Create or overwrite the table. Raise if the directory is non-empty but is not a table."""
        if not self.exists(SCHEMA_FILE) and self.names():
            raise FileExistsError(
                f"{self.path} holds files that are not a published table"
            )
        staging_dir = self.stage(writer)
        if all(name.startswith("_") for name in self.names(staging_dir)):
            # An empty partitioned write produces no data file for readers to infer the schema from.
            empty_df = create_local_dataframe(self.spark, [], schema.toDDL())
            empty_df.write.mode("append").parquet(self.path_of(staging_dir))
        self.declare(schema, staging_dir)
        self.swap_in(staging_dir, ".")


class MonthlyTable:
    """A table partitioned by ``xmit_month``, with each partition overwritten independently.

    A partition becomes visible only once its data and metadata are fully written.
    """

    _PREFIX = "xmit_month="

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = TableFolder(spark, path)

    def months(self) -> set[str]:
        """Return the months with a committed partition, including empty partitions."""
        names = self.folder.names()
        return {
            name.removeprefix(self._PREFIX)
            for name in names
            if name.startswith(self._PREFIX)
        }

    def notes(self) -> dict[str, dict]:
        """Return the metadata stored with each partition, keyed by month."""
        return {
            m: self.folder.read_json(f"{self._PREFIX}{m}/{NOTES_FILE}")
            for m in self.months()
        }

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given months."""
        df = read_published(self.folder.spark, self.folder.path)
        return df if months is None else df.where(col("xmit_month").isin(*months))

    def replace(self, rows: DataFrame, metadata_by_month: Mapping[str, dict]) -> None:
        """Overwrite the months in ``metadata_by_month``. ``rows`` must contain no other months."""
        staging_dir = self.folder.stage(
            rows.write.format("parquet").partitionBy("xmit_month")
        )
        self.folder.declare(rows.schema)
        for month in sorted(metadata_by_month):
            self.complete(
                month, f"{staging_dir}/{self._PREFIX}{month}", metadata_by_month[month]
            )

    def complete(self, month: str, staging_dir: str, metadata: dict) -> None:
        """Commit a staged partition and its metadata to the table."""
        self.folder.write_json(f"{staging_dir}/{NOTES_FILE}", metadata)
        self.folder.swap_in(staging_dir, f"{self._PREFIX}{month}")


def publish(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Create or overwrite the table at ``path`` and return a DataFrame that reads from it."""
    writer = rows.write.format("parquet").partitionBy(partition_by or [])
    TableFolder(rows.sparkSession, path).replace_all(writer, rows.schema)
    return read_published(rows.sparkSession, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table using its stored schema."""
    schema = TableFolder(spark, path).schema()
    return spark.read.schema(schema).parquet(path).select(*schema.names)
