"""Tests for secret detection by regex and by assigned literal. All credentials here are fake."""

import hashlib
import random
import re
import time

import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, prose, make_documents_df, write_corpus
from tillwatch.llm import queries, secret_scan
from tillwatch.llm.assignments import lex_assignments
from tillwatch.llm.secret_scan import PATTERNS, find_secrets

ASSIGNMENT_CASES = {
    'db_pwd = "Tr0ub4dor&3"': [("literal", "Tr0ub4dor&3")],
    '{"clientSecret": "a b!c D9 efgh"}': [("literal", "a b!c D9 efgh")],
    "settings['AUTH_KEY'] = 'zX9$wq12'": [("literal", "zX9$wq12")],
    "private_key: str = '''line 1A\nline 2B'''": [("literal", "line 1A\nline 2B")],
    "mail:\n  passphrase: k9!Zp2#Lq # rotate": [("literal", "k9!Zp2#Lq")],
    "run --db.pass=Q7w!e8R9 now": [("literal", "Q7w!e8R9")],
    "<dbPassword> N0t/4/real </dbPassword>": [("literal", "N0t/4/real")],
    "apiKeyProd := `Zz91-Yy82`": [("literal", "Zz91-Yy82")],
    "😀 note: pwd => 'Ab3\\'x9Qz'": [("literal", "Ab3\\'x9Qz")],
    'a = "Xk29!fjs"\nb = a\npwd = b': [("propagated", "Xk29!fjs")],
    'h = "Xk29!fjs"; pwd = h + "77Lm#qq"': [
        ("propagated", "Xk29!fjs"),
        ("literal", "77Lm#qq"),
    ],
    'P=Xk29-fjs\nexport AUTH_TOKEN="${P}"': [("propagated", "Xk29-fjs")],
    'v = "Old#1old"\nv = "New#2new"\npwd = v': [("propagated", "New#2new")],
    'pwd = v\nv = "Later#3x"': [],
    'title = "Xk29!fjs"; compass = "Xk29!fjs"; password_hint = "Xk29!fjs"': [],
    'pwd = "changeme"; pw = "${UNSET}"; pass = "<your key>"; pwd = ""; pwd = None': [],
    'pwd = os.environ["HOME_9"]; pwd = read_pwd2("x"); pwd == "Xk29!fjs"': [],
    "Her secret: patience. See https://example.org/key": [],
}


def reference_pattern_spans(text):
    """Return the expected match spans, applying minimum lengths after regex matching."""
    keywords = "|".join(
        "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in keyword)
        for keyword in ("password", "passwd", "secret", "token", "api_?key")
    )
    assign_pattern = rf"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assign_pattern, text)
        if len(m[2]) > 5
    ]
    other_patterns = [(1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)]
    for rank, kind, pattern, min_length in other_patterns:
        matches = (m for m in re.finditer(pattern, text) if len(m[0]) >= min_length)
        spans += [(m.start(), rank, kind, m.end()) for m in matches]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_detects_literals_assigned_or_propagated_to_sensitive_names(spark):
    rows = (
        find_secrets(make_documents_df(spark, enumerate(ASSIGNMENT_CASES)))
        .select("text", "secrets")
        .collect()
    )
    actual = {
        text: [
            (s.kind, text[s.start : s.end]) for s in secrets if s.kind not in PATTERNS
        ]
        for text, secrets in rows
    }
    assert actual == ASSIGNMENT_CASES


def test_more_sensitive_names_score_higher(spark):
    text = "\n".join(
        f'{name} = "Xk29!fjsXk29!fjs"' for name in ("key", "cookie", "pwd", "secret")
    )
    secrets = (
        find_secrets(make_documents_df(spark, [(1, text)]), min_score=0.6)
        .first()
        .secrets
    )
    assert [(s.name, round(s.score, 2)) for s in secrets] == [
        ("cookie", 0.7),
        ("pwd", 0.9),
        ("secret", 1.0),
    ]


def test_counts_spans_and_digest_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "TOKEN",
        "api_key",
        "ſecret",
        "toKen",
        "passwd",
        " ",
        "=",
        ":",
        '"',
        "AKIA",
        "😀",
    ]
    parts += ["A1B2C3D4", "abcdef012345", "abc", "\n", "token=ab"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)] + EDGE_CASE_TEXTS
    texts.append(prose(1, 200_000) + " token = 'at-the-very-end'")
    rows = queries.secret_scan(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).collect()

    assert len(rows) == len(texts) and all(
        any(row[col_index] for row in rows) for col_index in (1, 2, 3)
    )
    for row in rows:
        expected = reference_pattern_spans(texts[row.doc_id] or "")
        assert row[1:4] == tuple(
            sum(s.startswith(kind) for s in expected) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s.startswith(tuple(PATTERNS))
        ] == expected


def test_preserves_edge_case_rows_and_input_columns(spark):
    texts = [(None, prose(1)), (1, None), (1, None), *enumerate(EDGE_CASE_TEXTS)]
    rows = find_secrets(make_documents_df(spark, texts)).collect()
    assert [(row.secrets, row.score) for row in rows] == [([], "own")] * len(texts)
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_prefilter_passes_only_candidate_texts_to_python_scanners(monkeypatch):
    calls = []
    monkeypatch.setattr(
        secret_scan, "_matches", lambda text, kind: calls.append((kind, text)) or []
    )
    monkeypatch.setattr(
        secret_scan, "lex_assignments", lambda t: calls.append(("lex", t)) or []
    )
    texts = [
        prose(1),
        "",
        "TOKEN=abcdef",
        "AKIA123",
        "0f" * 12,
        "0f" * 11,
        "a token",
        "<a>b</a>",
    ]
    secret_scan._scan_texts(pa.array(texts), [])
    assert calls == [
        ("assign", "TOKEN=abcdef"),
        ("access", "AKIA123"),
        ("hex", "0f" * 12),
        ("lex", "TOKEN=abcdef"),
        ("lex", "<a>b</a>"),
    ]


def test_secrets_stay_aligned_with_null_duplicate_and_malformed_rows(spark):
    # The last text is deliberately malformed: it starts with invalid UTF-8 bytes.
    rows = [(None, None), (1, b""), (1, b"pwd: Xk29!fjs"), (1, b"pwd: Xk29!fjs")]
    rows += [
        (2, "\u017fecret=abcdefg".encode()),
        (None, b"\xff\xfe\x00\n" + b"0f" * 12),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text binary").coalesce(1)
    result = (
        find_secrets(df.withColumn("text", df.text.cast("string")))
        .drop("text")
        .collect()
    )
    assert [
        (r.doc_id, [(s.kind, s.start, s.end) for s in r.secrets]) for r in result
    ] == [
        (None, []),
        (1, []),
        (1, [("literal", 5, 13)]),
        (1, [("literal", 5, 13)]),
        (2, []),
        (None, [("hex", 4, 28)]),
    ]


@pytest.mark.parametrize(
    "unit", ['a="', "a=", "a:", "<a>", "a.", "-", "a='''", "a = a + a\n", "a=b="]
)
def test_lexing_takes_linear_time_on_adversarial_input(unit):
    start_time = time.process_time()
    lex_assignments(unit * 50_000 + "=(")
    assert time.process_time() - start_time < 10


def test_scoring_takes_linear_time_on_long_values(spark):
    texts = [f"pwd = {unit * 100_000}1" for unit in ("-", "_", "a.", "%", "x")]
    start_time = time.monotonic()
    rows = (
        find_secrets(make_documents_df(spark, enumerate(texts)))
        .select("text", "secrets")
        .collect()
    )
    assert time.monotonic() - start_time < 30
    for text, secrets in rows:
        assert [(s.kind, s.start, s.end) for s in secrets] == [
            ("literal", 6, len(text))
        ]
