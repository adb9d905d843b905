"""Streaming file sources and helpers that upsert each micro-batch into a table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.operators.sales import union_channels
from tillwatch.sources.tables import read_parquet_with_schema_check
from tillwatch.sources.upsert_table import UpsertTable

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Landing:
    """A landing directory that receives Parquet files at any depth under ``<folder>/<table name>``."""

    folder: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read an input table as a stream. A file with a missing column fails its micro-batch."""
        # By default Spark skips files over a week older than the newest; raise maxFileAge to read all.
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
            maxFileAge="9999999d",
        )
        return read_parquet_with_schema_check(
            reader, f"{self.folder}/{table_name}", table_name
        )

    def sales(self, spark: SparkSession) -> DataFrame:
        """Return the union of the card and cash sales streams with a common schema."""
        return union_channels(
            self.stream(spark, "online_daily"), self.stream(spark, "cash_daily")
        )


def start(
    writer: DataStreamWriter, table_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing inside the table directory to keep the two in sync."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{table_dir}/_progress")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    stream_df: DataFrame,
    table: UpsertTable,
    compute_changes: Transform,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch's changes into a table, skipping batches that are already committed.

    Writes must be idempotent because Spark may replay an already committed batch after a crash.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.batches():
            # A replayed batch must still be executed so that its state store updates are committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(compute_changes(batch_df))

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.path,
        trigger_interval,
    )


def start_summary_upsert_stream(
    stream_df: DataFrame,
    table: UpsertTable,
    aggregate_batch: Transform,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert an aggregate of each micro-batch. The table is the only state, and no batch reads it."""
    table.declare(aggregate_batch(stream_df).schema)
    return start_upsert_stream(stream_df, table, aggregate_batch, trigger_interval)
