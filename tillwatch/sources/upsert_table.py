"""A merge-on-read table for frequent small upserts, whose cost scales with batch size, not table size.

Each batch of changes is written to a Parquet directory named after its batch ID, and rows are merged
by key on read. To limit the number of directories, size-tiered compaction merges every eight that
cover the same number of batches. A row is thus rewritten once per eightfold growth in batch count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.session import create_local_dataframe
from tillwatch.sources.stored_table import NOTES_FILE, TableFolder

FOLDERS_PER_COMPACTION = 8


class UpsertTable:
    """Numbered batches under ``<path>/changes``, which ``merge_fn`` reduces to the current rows."""

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.spark = spark
        self.path = path
        self._combine = merge_fn
        self._folder = TableFolder(spark, f"{path}/changes")

    def declare(self, schema: StructType) -> None:
        """Store the schema so that the table can be read as empty before the first batch."""
        self._folder.declare(schema)

    def batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return sum(map(len, self._spans()))

    def notes(self) -> dict:
        """Return the metadata stored with the latest batch."""
        batch_ranges = self._spans()
        return (
            self._folder.read_json(
                f"{_format_batch_range(batch_ranges[-1])}/{NOTES_FILE}"
            )
            if batch_ranges
            else {}
        )

    def changes(self) -> DataFrame:
        """Return all stored rows, including those superseded by later batches."""
        return self._rows(self._spans())

    def read(self) -> DataFrame:
        """Merge the stored changes and return the current rows."""
        return self._combine(self.changes())

    def add(self, changes_df: DataFrame, metadata: dict | None = None) -> None:
        """Commit the next batch atomically, then compact if needed."""
        batch_id = self.batches()
        metadata = metadata or {}
        self.declare(changes_df.schema)
        self._store(changes_df, range(batch_id, batch_id + 1), metadata)
        while (
            len(to_compact := self._newest_of_equal_length()) >= FOLDERS_PER_COMPACTION
        ):
            to_compact = to_compact[:FOLDERS_PER_COMPACTION]
            self._store(
                self._combine(self._rows(to_compact)),
                range(to_compact[0].start, to_compact[-1].stop),
                metadata,
            )
            for batch_range in to_compact:
                self._folder.retire(_format_batch_range(batch_range))

    def _spans(self) -> list[range]:
        """Return each directory's batch ID range, skipping leftovers from an interrupted compaction."""
        bounds = [name.split("-") for name in self._folder.names() if name[0].isdigit()]
        widest_first = sorted((int(first), -int(last)) for first, last in bounds)
        batch_ranges = []
        for first, negated_last in widest_first:
            if not batch_ranges or first >= batch_ranges[-1].stop:
                batch_ranges.append(range(first, 1 - negated_last))
        return batch_ranges

    def _newest_of_equal_length(self) -> list[range]:
        batch_ranges = self._spans()
        return [
            batch_range
            for batch_range in batch_ranges
            if len(batch_range) == len(batch_ranges[-1])
        ]

    def _rows(self, batch_ranges: list[range]) -> DataFrame:
        schema = self._folder.schema()
        if not batch_ranges:
            return create_local_dataframe(self.spark, [], schema.toDDL())
        paths = [
            self._folder.path_of(_format_batch_range(batch_range))
            for batch_range in batch_ranges
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _store(self, df: DataFrame, batch_range: range, metadata: dict) -> None:
        staging_dir = self._folder.stage(df.write.format("parquet"))
        self._folder.write_json(f"{staging_dir}/{NOTES_FILE}", metadata)
        self._folder.move(staging_dir, _format_batch_range(batch_range))


def _format_batch_range(batch_range: range) -> str:
    return f"{batch_range[0]:010d}-{batch_range[-1]:010d}"
