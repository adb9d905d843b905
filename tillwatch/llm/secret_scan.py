"""Detect credentials in text using regex patterns and literals assigned to sensitive names.

Arrow prefilters every text for the patterns and for assignment operators. On the texts that pass,
Python locates the matches, lexes assignments and propagates constants. Spark expressions score the
literals and merge them with the pattern matches. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    least,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwatch.llm.assignments import (
    ASSIGNMENT_OPERATORS,
    lex_assignments,
    propagate_literals,
)
from tillwatch.llm.frames import text_or_empty

# Secret kinds detected by regex alone: (pattern, capture group of the value, minimum value length).
# Both Python and Arrow evaluate these patterns, so the syntax must be valid in ``re`` and RE2.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*PATTERNS, "literal", "propagated")

# Name suffix patterns, weighted by how strongly they indicate a credential.
SENSITIVE_NAMES = {
    r"pass_?(word|wd|phrase)|secret|credentials?": 1.0,
    r"(api|access|account|auth|client|encryption|master|private|secret|signing)_?key": 1.0,
    r"token|(^|_)(pwd|pass|pw)|authorization|bearer": 0.9,
    r"(^|_)(auth|dsn|salt|cookie)|connection_?string|session_?id": 0.7,
    r"(^|_)key": 0.5,
}
# Suffixes that do not change a name's meaning, as in ``password_2`` or ``apiKeyProd``.
_NEUTRAL_SUFFIX_PATTERN = (
    r"(_?[0-9]{1,4}|_(value|str|b64|base64|hex|prod|dev|test|old|new)){0,3}$"
)
# Placeholder values that are not real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)^(none|null|true|false|undefined|required|optional|string|redacted|example|password"
    r"|change_?me|[x*.]+|your[ _-].*|<.*>|\$?\{.*\}|\$[a-z_]\w*|%.*[%s])$"
)
# Unquoted plain words and dotted names are treated as prose or code rather than values.
_UNQUOTED_WORD_PATTERN = r"^[\p{L}_.-]++\p{Punct}*+$"
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", r"[^\p{L}0-9\s]")
_SHORTEST_LITERAL, _CONVINCING_LENGTH = 4, 16

_FINDINGS_SCHEMA = """array<struct<
    kind: string, start: long, end: long,
    name: string, weight: double, value: string, quoted: boolean
>>"""


def find_secrets(
    documents: DataFrame,
    min_score: float = 0.5,
    sensitive_names: Mapping[str, float] = SENSITIVE_NAMES,
) -> DataFrame:
    """Add a ``secrets`` array of structs with ``start``, ``end``, ``kind``, ``name`` and ``score``.

    Offsets are in code points and ``end`` is exclusive. Secrets are sorted by ``start``, then by
    their order in ``KINDS``. Matches of ``PATTERNS`` score 1. A ``literal`` is assigned directly to
    a sensitive ``name``, while a ``propagated`` literal reaches one through other constants. Both
    are scored as the name's weight times how closely the value resembles a credential, and are
    dropped below ``min_score``. Spans of different kinds may overlap.

    Rows are scanned independently, regardless of id or length. Null or empty text has no secrets.
    """
    findings_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(findings_type)
    rules = [
        (re.compile(f"({suffix}){_NEUTRAL_SUFFIX_PATTERN}"), w)
        for suffix, w in sensitive_names.items()
    ]

    @arrow_udf(findings_type)
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_texts(texts, rules), arrow_type)

    def add_score(finding: Column) -> Column:
        rank = array_position(lit(list(KINDS)), finding["kind"]).alias("rank")
        fields = [
            finding[name].alias(name) for name in ("start", "end", "kind", "name")
        ]
        return struct(
            fields[0], rank, *fields[1:], _score_finding(finding).alias("score")
        )

    findings = F.filter(
        transform(scan_udf(text_or_empty()), add_score),
        lambda s: s["score"] >= min_score,
    )
    secrets = transform(sort_array(findings), lambda secret: secret.dropFields("rank"))
    return documents.withColumn("secrets", secrets)


def _score_finding(finding: Column) -> Column:
    value = finding["value"]
    num_char_classes = sum(
        value.rlike(pattern).cast("int") for pattern in _CHARACTER_CLASSES
    )
    diversity_score = least(num_char_classes / 3, lit(1.0))
    length_score = least(length(value) / _CONVINCING_LENGTH, lit(1.0))
    is_false_positive = (
        (length(value) < _SHORTEST_LITERAL)
        | value.rlike(_PLACEHOLDER_PATTERN)
        | (~finding["quoted"] & value.rlike(_UNQUOTED_WORD_PATTERN))
    )
    return (
        when(finding["kind"].isin(*PATTERNS), 1.0)
        .when(is_false_positive, 0.0)
        .otherwise(finding["weight"] * (1 + diversity_score + length_score) / 3)
    )


def _scan_texts(
    texts: pa.Array, rules: list[tuple[re.Pattern, float]]
) -> list[list[dict]]:
    findings = [[] for _ in range(len(texts))]
    for kind, (pattern, _, _) in PATTERNS.items():
        for row, text in _filter_matching_texts(texts, pattern):
            findings[row] += _matches(text, kind)
    for row, text in _filter_matching_texts(texts, *ASSIGNMENT_OPERATORS):
        findings[row] += _find_sensitive_literals(text, rules)
    return findings


def _filter_matching_texts(
    texts: pa.Array, *patterns: str
) -> Iterator[tuple[int, str]]:
    """Yield the row index and value of each text that matches any of the patterns.

    Arrow rejects non-matching texts much faster than ``re``, but cannot list the matches.
    """
    has_match = reduce(
        pc.or_, (pc.match_substring_regex(texts, pattern) for pattern in patterns)
    )
    return (
        (row, texts[row].as_py()) for row in pc.indices_nonzero(has_match).to_pylist()
    )


def _matches(text: str, kind: str) -> Iterator[dict]:
    pattern, group, min_length = PATTERNS[kind]
    for match in re.finditer(pattern, text, re.ASCII):
        if len(match[group]) >= min_length:
            yield {"kind": kind, "start": match.start(), "end": match.end()}


def _find_sensitive_literals(
    text: str, rules: list[tuple[re.Pattern, float]]
) -> Iterator[dict]:
    assignments = lex_assignments(text)
    weights = [_name_weight(assignment.name, rules) for assignment in assignments]
    for literal, source_idx, target_idx in propagate_literals(assignments, weights):
        if weights[target_idx]:
            yield literal._asdict() | {
                "kind": "literal" if source_idx == target_idx else "propagated",
                "name": assignments[target_idx].name,
                "weight": weights[target_idx],
                "value": text[literal.start : literal.end],
            }


def _name_weight(name: str, rules: list[tuple[re.Pattern, float]]) -> float:
    snake_case_name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[.-]", "_", name).lower()
    return max(
        (weight for pattern, weight in rules if pattern.search(snake_case_name)),
        default=0.0,
    )
