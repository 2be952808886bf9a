"""Licence detection: match notices and SPDX tags with Aho-Corasick, then parse and score licence expressions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from paycohort.llm.batches import map_text

SPDX_TAG = "spdx license identifier"
UNKNOWN_LICENCE = "unknown"

# Maps each licence notice phrase, as lower-case words, to its label.
NOTICES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "apache software license": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc0": "public-domain",
    "released into the public domain": "public-domain",
    "creative commons attribution": "cc-by",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nc": "cc-by-nc",
    "all rights reserved": "proprietary",
}

# Restriction score per licence family, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "zlib": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.9,
    "cc-by-nc": 0.9,
    UNKNOWN_LICENCE: 0.9,
    "proprietary": 1.0,
}
# Multiplier applied to the restriction score of a licence that has a WITH exception.
EXCEPTION_FACTOR = 0.75
# SPDX identifiers that do not start with their label.
ALIASES = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}

# Two notices are alternatives if they are at most this many words apart and "or" appears between them.
CHOICE_WINDOW_WORDS = 8

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_EXPRESSION_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_AFTER_TAG = re.compile(rb"""["' \t]*[:=]?["' \t]*""")
# Translation table that lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_RESULT_SCHEMA = (
    "n_words long, matches array<struct<word: long, phrase: string, label: string>>, "
    "labels array<string>, expression string, restriction double"
)


class LicenceExpression(NamedTuple):
    """A normalised licence expression and its restriction score."""

    expression: str
    restriction: float
    labels: frozenset[str]
    precedence: int = 4


def scan_licences(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    restrictions: Mapping[str, float] = RESTRICTION_SCORES,
) -> DataFrame:
    """Scan the full `text` of each row and add or replace the `licences` struct column.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. `matches`
    lists every occurrence of a notice phrase, including overlaps, with its zero-based word offset.
    `expression` combines the text's notices and SPDX tags, and `labels` lists their licences.
    `restriction` scores the expression: the minimum for OR, the maximum for AND, and 0 if it is empty.

    Null and empty texts have no words and no licence. Rows are scanned independently, including duplicates,
    and other columns pass through unchanged, including nulls. Empty input produces empty output.
    """
    return docs.withColumn(
        "licences",
        map_text(build_scanner(notices, restrictions), _RESULT_SCHEMA, "text"),
    )


def build_scanner(
    notices: Mapping[str, str] = NOTICES,
    restrictions: Mapping[str, float] = RESTRICTION_SCORES,
) -> Callable[[str], dict]:
    """Build a function that scans a text for all notices and SPDX tags in a single pass."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        words = phrase.encode().translate(_WORD_BYTES).split()
        automaton.add_word(
            _join_padded(words), (len(_join_padded(words)), len(words), phrase, label)
        )
    automaton.make_automaton()
    return partial(_scan, automaton=automaton, restrictions=dict(restrictions))


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm. Precedence is WITH > AND > OR.

    Parsing stops at the first unexpected token. Open parentheses are then closed, and
    a trailing operator with no right operand is dropped.
    """
    output = []
    stack = []
    depth = 0
    expects_operand = True
    for token in tokens:
        operator = token.lower() if token.lower() in _PRECEDENCE else None
        if expects_operand == (operator is not None or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            stack.append(token)
            depth += 1
        elif token == ")":
            output.extend(iter(stack.pop, "("))
            depth -= 1
        elif operator:
            while stack and _PRECEDENCE.get(stack[-1], 0) >= _PRECEDENCE[operator]:
                output.append(stack.pop())
            stack.append(operator)
        else:
            output.append(token)
        expects_operand = operator is not None or token == "("
    operators = [token for token in reversed(stack) if token != "("]
    return output + operators[expects_operand:]


def evaluate_postfix(
    postfix: Sequence[str], restrictions: Mapping[str, float] = RESTRICTION_SCORES
) -> LicenceExpression:
    """Evaluate a postfix licence expression. An empty expression evaluates to an unknown licence."""
    stack: list[LicenceExpression] = []
    for token in postfix or [UNKNOWN_LICENCE]:
        if token in _PRECEDENCE:
            stack[-2:] = [_apply_operator(token, stack[-2:])]
        else:
            name = token.rstrip(".:-")
            label = _match_label(name, restrictions)
            stack.append(
                LicenceExpression(
                    name, restrictions.get(label, 1.0), frozenset([label])
                )
            )
    return stack[0]


def _apply_operator(
    operator: str, operands: Sequence[LicenceExpression]
) -> LicenceExpression:
    if len(operands) == 1:
        return operands[0]
    precedence = _PRECEDENCE[operator]
    formatted = (
        f"({expr.expression})" if expr.precedence < precedence else expr.expression
        for expr in operands
    )
    expression = f" {operator.upper()} ".join(formatted)
    if operator == "with":
        return LicenceExpression(
            expression,
            operands[0].restriction * EXCEPTION_FACTOR,
            operands[0].labels,
            precedence,
        )
    restriction = (min if operator == "or" else max)(
        (expr.restriction for expr in operands), default=0.0
    )
    return LicenceExpression(
        expression,
        restriction,
        frozenset().union(*(expr.labels for expr in operands)),
        precedence,
    )


def _match_label(identifier: str, restrictions: Mapping[str, float]) -> str:
    """Resolve an identifier to a label by longest prefix match, ignoring any version or variant suffix."""
    name = identifier.lower()
    candidates = (
        label
        for label in (*restrictions, *ALIASES)
        if re.match(rf"{re.escape(label)}(v?\d|[-+]|$)", name)
    )
    label = max(candidates, key=len, default=UNKNOWN_LICENCE)
    return ALIASES.get(label, label)


def _deduplicate(expressions: Iterable[LicenceExpression]) -> list[LicenceExpression]:
    return list(dict.fromkeys(expressions))


def _join_padded(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan(
    text: str, automaton: ahocorasick.Automaton, restrictions: Mapping[str, float]
) -> dict:
    raw = text.encode()
    normalised = raw.translate(_WORD_BYTES)
    words = normalised.split()
    padded = _join_padded(words)

    # Sort by start offset, with the longest match first on ties.
    hits = sorted(
        (end + 1 - length, -n_words, *notice)
        for end, (length, n_words, *notice) in automaton.iter(padded)
    )
    matches, word_idx, prev_start = [], 0, 0
    for start, neg_n_words, phrase, label in hits:
        word_idx, prev_start = word_idx + padded.count(" ", prev_start, start), start
        matches.append((word_idx, word_idx - neg_n_words, phrase, label))

    clauses = (
        _apply_operator("or", _deduplicate(group))
        for group in _find_alternatives(matches, raw, normalised, words, restrictions)
    )
    combined = _apply_operator("and", _deduplicate(clauses))
    return {
        "n_words": len(words),
        "matches": [
            (word_idx, phrase, label) for word_idx, _, phrase, label in matches
        ],
        "labels": sorted(combined.labels),
        "expression": combined.expression,
        "restriction": combined.restriction,
    }


def _find_alternatives(
    matches: list[tuple],
    raw: bytes,
    normalised: bytes,
    words: list[bytes],
    restrictions: Mapping[str, float],
) -> list[list[LicenceExpression]]:
    """Group matches into lists of OR alternatives, skipping those inside a longer match or an SPDX tag."""
    if any(label is None for *_, label in matches):
        in_word = np.frombuffer(normalised + b" ", np.uint8) != 32
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    groups, prev_end = [], 0
    for start, end, _, label in matches:
        if end <= prev_end:
            continue
        if label is None:
            end_offsets = [_AFTER_TAG.match(raw, word_ends[end - 1]).end()]
            expr = evaluate_postfix(
                to_postfix(_iter_tag_tokens(raw, end_offsets)), restrictions
            )
            end = int(np.searchsorted(word_ends, end_offsets[-1], "right"))
        else:
            expr = LicenceExpression(
                label, restrictions.get(label, 1.0), frozenset([label])
            )
        if not (
            groups
            and start - prev_end <= CHOICE_WINDOW_WORDS
            and b"or" in words[prev_end:start]
        ):
            groups.append([])
        groups[-1].append(expr)
        prev_end = end
    return groups


def _iter_tag_tokens(raw: bytes, end_offsets: list[int]) -> Iterator[str]:
    """Yield tokens starting at `end_offsets[-1]`, appending the end offset of each token the caller accepts."""
    while token := _EXPRESSION_TOKEN.match(raw, end_offsets[-1]):
        yield token[1].decode()
        end_offsets.append(token.end())
