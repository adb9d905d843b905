"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Intermediate results are materialized as Parquet tables in shared storage, so losing an executor
never recomputes an earlier stage. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.llm import queries
from tillwatch.llm.frames import materialize
from tillwatch.llm.text_duplicates import drop_near_duplicates

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all those with no words."""
    labels = queries.read_table(spark, sf_dir, "labels")
    meets_cutoff = col("score") >= queries.QUALITY_CUTOFF

    def filter_by_score(df: DataFrame) -> DataFrame:
        return materialize(
            queries.with_quality_score(df, labels).where(meets_cutoff).drop("score"),
            "good",
        )

    return _apply_preserving_columns(docs, filter_by_score)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source. Keeps all rows; those with a null text or source are unchanged."""
    return _apply_preserving_columns(docs, queries.without_boilerplate)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of exact and near duplicates. Drops rows with a null id."""
    return _apply_preserving_columns(docs, drop_near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic. Null is its own category in each."""
    return _apply_preserving_columns(
        docs, lambda df: queries.with_sampling_decision(df).where("sampled")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with its ids."""
    return materialize(queries.pack_and_list_pieces(docs), "pieces")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]

# These stages end in a Python UDF. They materialize their own output so that batches stay small
# regardless of the caller.
_SELF_MATERIALIZING_STAGES = (filter_quality, pack_sequences)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            result if stage in _SELF_MATERIALIZING_STAGES else materialize(result, name)
        )
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform, temporarily renaming extra columns to avoid name collisions."""
    aliases = [
        name if name in COLUMNS else f"extra_{i}" for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)
