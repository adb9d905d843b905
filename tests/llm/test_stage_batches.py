"""Tests that stages run their Python UDFs eagerly, since the caller may use any batch size."""

import re

import corpus_pipeline
from tillwatch.session import create_local_dataframe


def test_scoring_and_packing_stages_return_materialized_results(
    spark, tmp_path, capsys
):
    # The texts and labels are synthetic test data.
    texts = [(n, f"A plain sentence, number {n}.", "en", "web", 27) for n in range(10)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    labels_df = create_local_dataframe(
        spark, [(n, 1) for n in range(10)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    for stage in (corpus_pipeline.filter_quality, corpus_pipeline.pack_sequences):
        result_df = stage(
            spark, create_local_dataframe(spark, texts, schema), str(tmp_path)
        )
        result_df.explain()
        assert not re.search("Python|Arrow", capsys.readouterr().out)
        assert {row.doc_id for row in result_df.collect()} == set(range(10))
