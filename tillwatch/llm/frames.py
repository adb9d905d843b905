"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tillwatch.session import new_run_folder

# With a few numeric columns per row, this keeps the broadcast hash table under 100 MB.
BROADCAST_ROWS = 2_000_000

# The JVM and Python hold several copies of each Arrow batch outside Spark-managed memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty())


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it survives executor loss.

    Unlike a checkpoint, the output is compressed and supports column pruning. The write uses small
    Arrow batches for Python stages, unless the session already configures the batch size.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    configured_size = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, configured_size or _BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        if not configured_size:
            spark.conf.unset(_BATCH_SETTING)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows.

    This triggers a count and expects a materialized table with a few numeric columns. Larger tables
    use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def deduplicate_by_id(df: DataFrame, id_column: str, order_by: Column) -> DataFrame:
    """Drop rows with a null id and keep the row with the lowest ``order_by`` value for each id.

    Ties are broken by a hash of the full row, so the result does not depend on row order. The id
    column is checked for duplicates first, so full rows are shuffled only when necessary.
    """
    df = df.where(col(id_column).isNotNull())
    if df.groupBy(id_column).count().where(col("count") > 1).count() == 0:
        return df
    row_struct = struct("*")
    first_row = min_by(
        row_struct, struct(order_by, xxhash64(to_json(row_struct)))
    ).alias("first")
    return df.groupBy(id_column).agg(first_row).select("first.*")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
