"""Builders for small test corpora. All texts and vectors are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.session import create_local_dataframe

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "embeddings": pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float32())}),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
}
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "  two\n\nwords ",
        "\x00 \x01 a\x01b \x1f",
        "x" * 5000,
    ),
    *("İSTANBUL ΟΔΟΣ Straße ǰ J\u030c \u0301e", "가나다\u3000라 마\u00a0바 😀\u2028z"),
    "it's <|endoftext|> 12,345.6 don't<|startoftext|>'ll",
]
# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """
    id key table tile side group ids start length score secrets vector shard task rank host host_key
    boilerplate kept_lines lines_dropped cell tokens weight sum probability sampled fingerprint
    count first row looked_up joined token n n_tokens kept copies label terms topic
""".split()

_SYLLABLES = "ka lo mi ne su ta ri ve do pu an el or is um".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate multiline text from synthetic words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    text = ""
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        text += word.title() if text[-2:] in ("", ". ", ".\n") else word
        text += rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
    return text.rstrip(", .\n") + "."


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, documents) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` pairs, with conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, documents, "doc_id long, text string")
    )


def make_embeddings_df(
    spark: SparkSession, vectors, element_type: str = "float"
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(vec_id, embedding)`` pairs, with conflicting columns."""
    rows = [(vec_id, None if v is None else list(v)) for vec_id, v in vectors]
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition into three partitions and add any missing ``CONFLICTING_COLUMNS`` as strings."""
    extra_columns = {
        name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty and missing values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def reference_component_membership(ids, edges) -> list[tuple]:
    """Return ``(id, degree, root, is_root)`` per node; the root is the smallest id in its component."""
    neighbors = {node: set() for node in ids}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    roots = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return [
        (node, len(neighbors[node]), roots[node], roots[node] == node)
        for node in sorted(roots)
    ]


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the DataFrame's physical plan as a string."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
