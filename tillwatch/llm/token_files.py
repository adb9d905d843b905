"""Read and write a corpus as binary token files, sorted by ascending ``doc_id``.

Each task tokenizes one range of ids and writes files in the ``plane_file`` format. Every task
attempt uses unique file names, and Spark then commits a manifest of the valid files, so a failed or
retried task can leave an orphaned file behind but cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.llm.batches import to_binary_array, slice_by_size
from tillwatch.llm.frames import select_id_and_text
from tillwatch.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from tillwatch.llm.tokens import Encoder
from tillwatch.sources.files import Folder, resolve_filesystem

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, documents long, tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    documents: DataFrame,
    encoder: Encoder,
    path: str,
    layout: PlaneLayout = PlaneLayout(),
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Write the documents' token ids under ``path`` and return the manifest, one row per file.

    ``path`` must be accessible to PyArrow on every executor (a shared mount, HDFS, S3 or GCS) and
    must not already contain a corpus. A task rolls over to a new file once the current one reaches
    ``file_tokens`` tokens. The manifest records each file's ``doc_id`` range and its global token
    offset, ``start``.

    A null or empty text is written as just the end-of-document id. Rows that share an id are all
    written, sorted by text. Rows with a null id cannot be ordered and are dropped. Empty input
    produces no token files.
    """
    spark = documents.sparkSession
    target = Folder(spark, path)
    if target.exists("manifest"):
        raise FileExistsError(f"there is a corpus at {path} already")
    uri = target.uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = resolve_filesystem(f"{uri}/tokens")
        encoded = encoder.encode(batches)
        for file_idx, first_chunk in enumerate(encoded):
            first_id = first_chunk.doc_ids[0].as_py()
            file_name = f"{first_id:020d}-{file_idx:05d}-{uuid.uuid4().hex}.planes"
            fs.create_dir(folder)
            with fs.open_output_stream(f"{folder}/{file_name}") as file:
                writer = PlaneWriter(file, encoder.id_type, layout)
                for doc_ids, token_ids, offsets in chain([first_chunk], encoded):
                    writer.add(doc_ids.to_numpy(), token_ids, offsets)
                    if writer.tokens >= file_tokens:
                        break
                writer.finish()
            entry = {
                "file": file_name,
                "first_doc_id": first_id,
                "last_doc_id": doc_ids[-1].as_py(),
            }
            counts = {"documents": writer.documents, "tokens": writer.tokens}
            yield pa.RecordBatch.from_pylist([entry | counts])

    manifest = (
        select_id_and_text(documents)
        .dropna(subset="doc_id")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("first_doc_id", "file"))
    manifest.withColumn("start", cumulative_tokens - col("tokens")).write.parquet(
        f"{path}/manifest"
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of the corpus at ``path``, one row per data file under ``tokens/``."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers. A missing, truncated or corrupt file fails the read.
    """
    uri = Folder(spark, path).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = resolve_filesystem(f"{uri}/tokens")
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{folder}/{entry['file']}") as file:
                yield from _iter_document_batches(PlaneReader(file), entry["start"])

    manifest = read_manifest(spark, path).select("file", "start")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _iter_document_batches(
    reader: PlaneReader, base_offset: int
) -> Iterator[pa.RecordBatch]:
    for doc_slice in slice_by_size(np.diff(reader.bounds), _TOKENS_PER_BATCH):
        offsets = reader.bounds[doc_slice.start : doc_slice.stop + 1]
        token_ids = reader.read(offsets[0], offsets[-1]).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[doc_slice],
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(token_ids, offsets - offsets[0]),
            }
        )
