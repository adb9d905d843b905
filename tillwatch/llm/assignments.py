"""Lexer that extracts name/literal pairs from source code and configuration files.

The lexer is language-agnostic and handles syntax common to most languages: ``name = value`` with
the usual assignment operators, quoted or subscripted names, type annotations, concatenation,
``${name}`` string interpolation, and ``<name>value</name>``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Every assignment contains at least one of these characters.
ASSIGNMENT_OPERATORS = "=:<"

_STRING_PATTERN = r"""
    \"\"\"(?s:.*?)\"\"\" | '''(?s:.*?)''' | "(?:[^"\\\n]|\\.)*+" | '(?:[^'\\\n]|\\.)*+' | `[^`\n]*+`
"""
_TARGET_PATTERN = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.-]*+)> \s*+ (?P<content>[^<\s]++) \s*+ </(?P=tag)>
    | (?<![\w.-]) [.-]*+ (?P<name>[A-Za-z_][\w.-]*+) ["']?+ \]?+ [ \t]*+
      (?: :[ \t]*+ &?(?i:str|string|bytes|final)(?:\[\w++\])?+ [ \t]*+ =
        | := | => | =(?!=) | :(?![:/]) )
      [ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_TERM_PATTERN = re.compile(
    rf"""
      (?P<prefix>[bfruBFRU]{{0,2}}) (?P<string>{_STRING_PATTERN})
    | \$\{{(?P<braced>[\w.]++)\}} | \$(?P<variable>[A-Za-z_]\w*+)
    | (?P<bare>[^\s"'`,;()\[\]{{}}<>\#=][^\s"'`,;()\[\]{{}}<>]*+) (?P<call>[(\[])?
    """,
    re.VERBOSE | re.ASCII,
)
_CONCATENATION_PATTERN = re.compile(
    r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]*+(?=["'])|(?=\$)"""
)
_INTERPOLATION_PATTERN = re.compile(
    r"\$\{([\w.]+)\}|\$([A-Za-z_]\w*)|\{([\w.]+)\}", re.ASCII
)


class Literal(NamedTuple):
    """The character span of a literal, and whether it is enclosed in quotes or tags."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assigned name, its literals, and the indices of the earlier assignments it references."""

    name: str
    literals: list[Literal]
    sources: list[int]


def lex_assignments(text: str) -> list[Assignment]:
    """Return the assignments in source order. References resolve to the latest prior assignment."""
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    if not any(char in text for char in ASSIGNMENT_OPERATORS):
        return assignments
    position = 0
    while target := _TARGET_PATTERN.search(text, position):
        assignment = Assignment(target["name"] or target["tag"], [], [])
        position = target.end()
        if target["tag"]:
            _parse_string_content(
                assignment, text, *target.span("content"), symbol_table
            )
        else:
            position = _parse_expression(assignment, text, position, symbol_table)
        symbol_table[assignment.name] = len(assignments)
        assignments.append(assignment)
    return assignments


def propagate_literals(
    assignments: list[Assignment], weights: list[float]
) -> Iterator[tuple[Literal, int, int]]:
    """Yield each literal with the indices of its own and its highest-weight reachable assignment.

    Values only flow forward, so a single backward pass resolves every chain of constants.
    """
    best_reachable = list(range(len(assignments)))
    for index in reversed(range(len(assignments))):
        for source in assignments[index].sources:
            if weights[best_reachable[index]] > weights[best_reachable[source]]:
                best_reachable[source] = best_reachable[index]
    for index, assignment in enumerate(assignments):
        for literal in assignment.literals:
            yield literal, index, best_reachable[index]


def _parse_expression(
    assignment: Assignment, text: str, position: int, symbol_table: dict
) -> int:
    """Parse a sequence of concatenated terms and return the position at which to resume lexing."""
    while term := _TERM_PATTERN.match(text, position):
        referenced_name = term["braced"] or term["variable"] or term["bare"]
        if term["string"]:
            start, end = term.span("string")
            quote_len = (
                3 if end - start >= 6 and text.startswith(text[start] * 3, start) else 1
            )
            _parse_string_content(
                assignment, text, start + quote_len, end - quote_len, symbol_table
            )
        elif term["call"]:
            return term.end()
        elif term["bare"] and _starts_assignment(text, term):
            return term.start()
        elif referenced_name in symbol_table:
            assignment.sources.append(symbol_table[referenced_name])
        elif term["bare"]:
            assignment.literals.append(Literal(*term.span("bare"), quoted=False))
        concat_match = _CONCATENATION_PATTERN.match(text, term.end())
        if not concat_match:
            return term.end()
        position = concat_match.end()
    return position


def _starts_assignment(text: str, term: re.Match) -> bool:
    """Check whether a bare word is the next assignment's target, as in ``settings: pwd = ...``."""
    target = _TARGET_PATTERN.match(text, term.start())
    return bool(
        target
        and target.end() >= term.end()
        and _TERM_PATTERN.match(text, target.end())
    )


def _parse_string_content(
    assignment: Assignment, text: str, start: int, end: int, symbol_table: dict
) -> None:
    """Add a string's content to the assignment, splitting it at interpolations of known names."""
    for match in _INTERPOLATION_PATTERN.finditer(text, start, end):
        if match[match.lastindex] in symbol_table:
            assignment.sources.append(symbol_table[match[match.lastindex]])
            if start < match.start():
                assignment.literals.append(Literal(start, match.start(), quoted=True))
            start = match.end()
    if start < end:
        assignment.literals.append(Literal(start, end, quoted=True))
