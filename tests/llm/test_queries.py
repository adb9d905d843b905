"""Tests for the corpus queries (reference SQL, empty tables) and the end-to-end pipeline."""

import duckdb
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    replace_random_words,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_quality import LABELS, TEXTS
from tests.test_executor_loss import losing_executor_data
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.__main__ import main
from tillwatch.llm.frames import materialize

SQL_BY_QUERY = {
    queries.boilerplate_removal: queries_sql.BOILERPLATE_REMOVAL,
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
}
FOOTER = "Visit us again soon."


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus and return its path.

    It holds clean and corrupted texts with a footer on every fifth, followed by an exact
    and a near duplicate of text 1, then edge-case texts.
    """
    texts = [
        f"{text}\n{FOOTER}" if n % 5 == 0 else text for n, text in enumerate(TEXTS)
    ]
    texts += [
        TEXTS[1],
        replace_random_words(TEXTS[1], 1, 1),
        *EDGE_CASE_TEXTS,
        prose(999, 30_000),
    ]
    documents = [
        (n, text, ["en", "en", "de", None][n % 7 % 4], ["web", "books"][n % 2], None)
        for n, text in enumerate(texts)
    ]
    vectors = [[1, n / 4, n % 2] for n in range(40)] + [
        None,
        [0, 0, 0],
        [1, None, 0],
        [1, 0, 0],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[*documents, (999, prose(1000), None, None, None)],
        embeddings=enumerate(vectors),
        labels=LABELS,
    )


@pytest.mark.parametrize("tables", ["tiny_sample", "planted"])
@pytest.mark.parametrize("run", SQL_BY_QUERY, ids=lambda run: run.__name__)
def test_query_matches_reference_sql(spark, request, tables, run):
    folder = request.getfixturevalue(tables)
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = conn.sql(SQL_BY_QUERY[run])
    result_df = run(spark, folder)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "run",
    [
        *SQL_BY_QUERY,
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.nearest_neighbours,
        queries.quality_scores,
        queries.secret_scan,
        queries.sequence_packing,
        queries.source_mix,
        queries.token_file_round_trip,
    ],
    ids=lambda run: run.__name__,
)
def test_empty_tables_return_no_rows(spark, tmp_path, run):
    assert run(spark, write_corpus(tmp_path)).collect() == []


def test_query_runs_from_cli(spark, tiny_sample, tmp_path):
    main(["secret-scan", "--tables", tiny_sample, "--save-to", f"{tmp_path}/secrets"])
    docs_df = queries.read_table(spark, tiny_sample, "documents")
    assert spark.read.parquet(f"{tmp_path}/secrets").count() == docs_df.count()


def test_each_stage_transforms_previous_stage_output(spark, planted):
    docs_df = queries.read_table(spark, planted, "documents")
    null_id_df = docs_df.where("doc_id = 3").replace(3, None, "doc_id")
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.where("doc_id = 2")).union(null_id_df)
    )
    input_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, planted), name)
        results.append(docs_df.collect())
        assert name == "packing" or docs_df.dtypes == input_dtypes
    filtered, cleaned, deduped, sampled, packed = (
        {r.doc_id: r for r in rows} for rows in results
    )

    assert set(filtered) & set(range(240)) == {
        doc_id for doc_id, label in LABELS if label
    }
    assert (
        set(cleaned) == set(filtered)
        and FOOTER in filtered[5].text
        and cleaned[5].text == TEXTS[5]
    )
    assert all(row.n_chars == len(row.text) for row in cleaned.values())
    assert set(cleaned) - set(deduped) == {240, 241, None} and len(results[2]) == len(
        deduped
    )
    assert set(sampled) < set(deduped) and len(sampled) > len(deduped) / 5
    assert set(packed) == set(sampled)


def test_pipeline_output_is_unaffected_by_executor_data_loss(
    spark, planted, as_if_large
):
    expected = corpus_pipeline.run(spark, planted).collect()
    with losing_executor_data(spark):
        assert_same_rows(corpus_pipeline.run(spark, planted).collect(), expected)
