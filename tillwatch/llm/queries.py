"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillwatch.llm.boilerplate import remove_boilerplate
from tillwatch.llm.language_model import fit_language_model, score_texts
from tillwatch.llm.mixing import (
    TemperedShares,
    mix_to_targets,
    assign_pseudo_topic,
    word_count,
)
from tillwatch.llm.neighbours import build_index, search_index
from tillwatch.llm.packing import pack_documents, explode_pieces
from tillwatch.llm.quality import fit_quality_model, score_quality
from tillwatch.llm.secret_scan import PATTERNS, find_secrets
from tillwatch.llm.text_duplicates import jaccard_classes
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.tokens import Encoder, WordEncoder
from tillwatch.llm.vector_duplicates import find_cosine_components
from tillwatch.session import new_run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_END_ID, FILE_END_ID = 1, 2
QUALITY_CUTOFF, QUALITY_FOLDS = 0.3, 5
LANGUAGE_MODEL_FOLDS = 10
QUERY_EVERY, NEIGHBOURS = 20, 20
MIX_TARGETS = {
    "source": TemperedShares(0.5),
    "lang": TemperedShares(0.7),
    "topic": TemperedShares(0.5),
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as held out, by id checksum. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def load_word_encoder(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return WordEncoder(spark, path, end_id)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pattern match counts and digest, and the spans of all its secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return pack_and_list_pieces(read_table(spark, folder, "documents")).drop("ids")


def pack_and_list_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return one row per piece with its position, token ids and checksum."""
    encoder = load_word_encoder(documents.sparkSession, PACKING_END_ID, tokenizer_dir)
    return explode_pieces(pack_documents(documents, encoder)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, holding out 20% of the labels."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return with_quality_score(documents, labels).select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"),
    )


def with_quality_score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``score`` column from a model trained on the labels that are not held out."""
    model = fit_quality_model(documents, labels.where(~is_held_out(QUALITY_FOLDS)))
    return score_quality(documents, model)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_EVERY == 0)
    return search_index(build_index(embeddings), queries, NEIGHBOURS)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.95."""
    return find_cosine_components(read_table(spark, folder, "embeddings"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    path = new_run_folder(spark, "token-files")
    documents = read_table(spark, folder, "documents")
    write_token_files(documents, load_word_encoder(spark, FILE_END_ID), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and decision for a mix of half the tokens."""
    return with_sampling_decision(read_table(spark, folder, "documents")).select(
        "doc_id",
        *MIX_TARGETS,
        word_count("text").alias("n_tokens"),
        "probability",
        "sampled",
    )


def with_sampling_decision(documents: DataFrame) -> DataFrame:
    """Add ``topic``, ``probability`` and ``sampled`` columns, raking to ``MIX_TARGETS``."""
    with_topic = documents.withColumn("topic", assign_pseudo_topic("text"))
    return mix_to_targets(with_topic, word_count("text"), MIX_TARGETS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's link count and cluster at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_classes(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's context-mixing and unigram log10 probabilities, holding out 10%."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", is_held_out(LANGUAGE_MODEL_FOLDS).alias("held_out")
    )
    model = fit_language_model(documents.where(~col("held_out")))
    return score_texts(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines repeated across a site's documents, using ``source`` as the site."""
    return without_boilerplate(read_table(spark, folder, "documents"))


def without_boilerplate(documents: DataFrame) -> DataFrame:
    """Remove per-source boilerplate from the documents and recompute ``n_chars``."""
    cleaned = remove_boilerplate(documents, col("source"))
    return cleaned.withColumn("n_chars", length("text").cast("long"))
