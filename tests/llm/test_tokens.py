"""Tests for encoding, packing and token files, using full-text tokenization as the reference."""

import io
import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, desc
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    prose,
    make_documents_df,
    write_corpus,
)
from tillwatch.llm import queries, tokens
from tillwatch.llm.frames import materialize
from tillwatch.llm.packing import first_fit, pack_documents, explode_pieces
from tillwatch.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.session import create_local_dataframe

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed, seed * 7) for seed in range(1, 90)),
    prose(0, 30_000),
]


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text, end_id=1: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return queries.load_word_encoder(spark, end_id=1)


def encode_texts(encoder, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    chunks = encoder.encode([batch])
    return [
        ids.tolist()
        for chunk in chunks
        for ids in np.split(chunk.ids, chunk.bounds[1:-1])
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@given(
    st.lists(
        st.text()
        | st.text("aA'sΣ1.\x01\u0301\u00a0 \n\x1c")
        | st.just(EDGE_CASE_TEXTS[-1])
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_latin_characters_match_reference_next_to_letters_and_punctuation(
    encoder, ids_of
):
    templates = ("{}", "{}.", "Ab{}", "{}'s", "é{}!", "a,{}", "a'{}")
    texts = [
        " ".join(template.format(chr(code)) for template in templates)
        for code in range(0x250)
    ]
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_encodes_correctly_when_word_cache_is_full(spark, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    small_cache_encoder = queries.load_word_encoder(spark, end_id=1)
    for text in map(prose, range(9)):
        assert encode_texts(small_cache_encoder, [text]) == [ids_of(text)]


def test_whitespace_preserving_tokenizer_encodes_full_texts_with_32_bit_ids(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    text = "two  spaces\n" + prose(1)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    encoder = tokens.Encoder(spark, path, end_id=70_000)
    assert encode_texts(encoder, [text, ""]) == [[*expected, 70_000], [70_000]]
    with pytest.raises(ValueError, match="ends of words"):
        tokens.WordEncoder(spark, path, end_id=0)


@given(st.lists(st.integers(1, 20)))
def test_tournament_tree_first_fit_matches_linear_scan(sizes):
    capacities, expected = [20] * len(sizes), []
    for size in sizes:
        expected.append(
            next(bin_index for bin_index, free in enumerate(capacities) if free >= size)
        )
        capacities[expected[-1]] -= size
    assert first_fit(sizes, 20) == expected


def test_each_token_is_packed_once_and_sequences_have_no_gaps(spark, ids_of, tmp_path):
    folder = write_corpus(tmp_path, documents=enumerate(TEXTS))
    rows = queries.sequence_packing(spark, folder).collect()
    ids = list(map(ids_of, TEXTS))
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for row in sorted(rows):
        assert (row.start, row.doc_tokens) == (
            doc_lengths[row.doc_id],
            len(ids[row.doc_id]),
        )
        assert row.ids_crc32 == checksum(ids[row.doc_id][row.start :][: row.length])
        doc_lengths[row.doc_id] += row.length
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length

    assert list(doc_lengths.values()) == list(map(len, ids))
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.97 * 2048 * len(seq_lengths)


def test_packing_is_independent_of_partitioning_and_shuffles_once(
    spark, encoder, ids_of, capsys
):
    texts = [
        *enumerate(TEXTS[:60]),
        (7, TEXTS[7]),
        (20, "same id"),
        (None, "no id"),
        (None, None),
    ]
    df = make_documents_df(spark, texts)
    packed_df, repacked_df = (
        pack_documents(input_df, encoder, length=64, pad_id=9, group_bytes=9000)
        for input_df in (df.coalesce(1), df.repartition(5, "text"))
    )
    sequences = sorted(packed_df.collect())
    assert sequences == sorted(repacked_df.collect())
    assert len({row.sequence_id >> 32 for row in sequences}) > 4
    assert all(
        unpack_token_ids(r.ids)[r.n_tokens :] == [9] * (64 - r.n_tokens)
        for r in sequences
    )

    actual_ids = [
        i
        for row in explode_pieces(packed_df).collect()
        for i in unpack_token_ids(row.ids)
    ]
    assert sorted(actual_ids) == sorted(i for _, text in texts for i in ids_of(text))
    from_materialized_df = pack_documents(
        materialize(df, "texts"), encoder, group_bytes=9000
    )
    assert get_physical_plan(from_materialized_df, capsys).count("Exchange") == 1


@pytest.mark.parametrize(
    "texts",
    [
        [(7, prose(1, 20))] * 400,
        [(None, None)] * 4000,
        [(7, prose(seed, 20)) for seed in range(400)],
        [(7, prose(1, 8000))],
    ],
    ids=["one row repeated", "null rows", "one id", "one long text"],
)
def test_groups_stay_balanced_on_skewed_input(spark, encoder, ids_of, texts):
    packed_df = pack_documents(
        make_documents_df(spark, texts), encoder, length=64, group_bytes=4000
    )
    tokens_by_group = defaultdict(int)
    for row in packed_df.collect():
        tokens_by_group[row.sequence_id >> 32] += row.n_tokens
    total = sum(len(ids_of(text)) for _, text in texts)
    assert (
        sum(tokens_by_group.values()) == total
        and max(tokens_by_group.values()) < total / 5
    )


def test_long_pieces_are_compressed_for_shuffle(spark, encoder, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    packed_df = pack_documents(
        make_documents_df(spark, [(n, prose(n, 3000)) for n in range(9)]), encoder
    )
    raw_bytes = (
        sum(row.n_tokens for row in packed_df.collect()) * encoder.id_type.itemsize
    )

    plan_node = packed_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert 0 < plan_node.metrics().apply("dataSize").value() < 0.8 * raw_bytes


def test_long_and_edge_case_pieces_are_grouped_and_sorted_by_uncompressed_ids(
    spark, encoder, ids_of
):
    texts = [(doc_id, prose(seed, 900)) for doc_id in (7, None) for seed in (1, 1, 2)]
    texts += [
        (8, f"{word} " * 700) for word in ("one", "two", "red", "cat", "dog", "sun")
    ]
    texts += [(None, None), *enumerate(EDGE_CASE_TEXTS)]
    pieces = [
        (doc_id, start, len(piece), len(ids), np.array(piece, "<u2").tobytes())
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in texts)
        for start, piece in ((n, ids[n : n + 2048]) for n in range(0, len(ids), 2048))
    ]
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    sorted_pieces = (
        create_local_dataframe(spark, pieces, schema)
        .selectExpr("*", "pmod(xxhash64(1, *), 3) AS group")
        .orderBy(desc("length"), asc_nulls_last("doc_id"), "start", "doc_tokens", "ids")
        .collect()
    )
    expected = defaultdict(list)
    for group in range(3):
        group_rows = [row for row in sorted_pieces if row.group == group]
        for row, bin_index in zip(
            group_rows, first_fit([row.length for row in group_rows], 2048)
        ):
            expected[(group << 32) + bin_index] += np.frombuffer(
                row.ids, "<u2"
            ).tolist()

    packed = pack_documents(
        make_documents_df(spark, texts), encoder, group_bytes=22_000
    ).collect()
    assert {
        row.sequence_id: unpack_token_ids(row.ids)[: row.n_tokens] for row in packed
    } == expected


def test_large_corpus_uses_more_partitions_than_session_default(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr("tillwatch.llm.packing._BYTES_PER_TASK", 2000)
    df = make_documents_df(spark, [(doc_id, "x" * 984) for doc_id in range(40)])
    assert pack_documents(df, encoder, group_bytes=1000).rdd.getNumPartitions() == 20


@given(
    documents=st.lists(
        st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=30), max_size=6
    ),
    id_type=st.sampled_from(["<u2", "<u4"]),
    layout=st.builds(PlaneLayout, st.integers(1, 20), st.sampled_from([1, 8])),
)
def test_plane_file_round_trips_every_document(documents, id_type, layout):
    buffer = io.BytesIO()
    documents = [np.array(ids).astype(id_type) for ids in documents]
    writer = PlaneWriter(buffer, np.dtype(id_type), layout)
    for index, ids in enumerate(documents):
        writer.add(np.array([3 * index]), ids, np.array([0, len(ids)]))
    writer.finish()

    reader = PlaneReader(buffer)
    for index, ids in enumerate(documents):
        assert reader.document(3 * index).tolist() == ids.tolist()
    with pytest.raises(KeyError):
        reader.document(1)


def test_layout_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0101, 0x0200, 0x0301], "<u2")
    assert PlaneLayout(plane_bits=8).split(ids).tolist() == [[1, 0, 1], [1, 2, 3]]
    assert PlaneLayout(plane_bits=1).split(ids)[[0, 9]].tolist() == [
        [0b10100000],
        [0b01100000],
    ]


def test_token_files_contain_all_documents_sorted_by_id(
    spark, as_if_large, ids_of, tmp_path
):
    documents = [
        ((index * 7919) % 1000 - 300, text) for index, text in enumerate(TEXTS)
    ]
    result_df = queries.token_file_round_trip(
        spark, write_corpus(tmp_path, documents=documents)
    )
    ids = {doc_id: ids_of(text, end_id=2) for doc_id, text in sorted(documents)}
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (k, start, len(v), checksum(v)) for (k, v), start in zip(ids.items(), starts)
    ]
    assert sorted(result_df.collect()) == expected


def test_reads_only_manifest_files_and_detects_corruption(
    spark, as_if_large, encoder, ids_of, tmp_path
):
    texts = [
        (1, "b"),
        (1, "a"),
        (1, "a"),
        (None, "no id"),
        *enumerate(TEXTS[20:40], start=2),
    ]
    df = make_documents_df(spark, texts)
    path = f"{tmp_path}/a 말뭉치"
    manifest = write_token_files(
        df, encoder, path, PlaneLayout(100, plane_bits=1)
    ).collect()
    first_file = Path(path, "tokens", min(manifest, key=lambda row: row.start).file)
    first_file.with_name("left-by-a-lost-task.planes").write_bytes(
        first_file.read_bytes()
    )

    actual = [
        (r.doc_id, unpack_token_ids(r.ids))
        for r in sorted(read_token_files(spark, path).collect())
    ]
    assert len(manifest) > 3
    assert actual == [
        (doc_id, ids_of(text)) for doc_id, text in sorted(t for t in texts if t[0])
    ]
    with pytest.raises(FileExistsError):
        write_token_files(df, encoder, path)

    # Deliberately corrupt the file contents, first by truncation and then with a bit flip.
    content = first_file.read_bytes()
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(io.BytesIO(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(
            io.BytesIO(content[:9] + bytes([content[9] ^ 1]) + content[10:])
        ).document(1)


def test_writer_rolls_over_to_new_file_at_token_limit(
    spark, encoder, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 2000)
    df = make_documents_df(spark, enumerate(TEXTS[:40]))
    assert write_token_files(df, encoder, str(tmp_path), file_tokens=900).count() > 4
    rows = sorted(read_token_files(spark, str(tmp_path)).collect())
    assert [r.start for r in rows] == [
        *accumulate((r.n_tokens for r in rows), initial=0)
    ][:40]
