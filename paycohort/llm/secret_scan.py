"""Secret scanning: match known patterns and trace literals that flow into sensitive names through assignments."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.llm.assignments import (
    Assignment,
    Term,
    parse_assignments,
    resolve_references,
)
from paycohort.llm.batches import map_text

MIN_SCORE = 0.5
MASK = "<SECRET>"

# Maps each kind to (regex, minimum secret length). The secret is the last capture group, or the full match if none.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 24),
}
KINDS = (*PATTERNS, "literal", "propagated")

# Sensitivity weights by suffix, matched against each word in a name or two adjacent words concatenated.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "accesskey": 1.0,
    "privatekey": 1.0,
    "secretkey": 1.0,
    "signingkey": 1.0,
    "encryptionkey": 1.0,
    "pwd": 0.9,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "authorization": 0.8,
    "dbpass": 0.8,
    "auth": 0.6,
    "key": 0.55,
}
# A name ending in one of these words holds metadata about a secret, not the secret itself.
DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env field file header hint id label length name path pattern prompt size type url".split()
)

# Prefilter: only lex texts that contain an assignment marker and either a sensitive word stem or a URL marker.
_ASSIGNMENT_MARKERS = ("=", ":", "(", "<", "--", "ENV ")
_SENSITIVE_STEMS = (
    "pass",
    "pwd",
    "secret",
    "key",
    "token",
    "credential",
    "auth",
    "://",
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?is)(.)\1*+|[<\[{%$].*[>\]}%)]|%\(?\w*\)?s|undefined|required|optional|string|bearer |redacted|"
    r"(change|replace)[-_ ]?(me|it|this)|(your|enter|insert)[-_ ].*|example|placeholder"
)
_CODE_IDENTIFIER = re.compile(r"[A-Za-z]*+(?:[._]++[A-Za-z]++)++")
_RESULT_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long, name: string, score: double>>"


class Finding(NamedTuple):
    """A detected span, in code points with an exclusive end. The secret itself begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None
    score: float


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add or overwrite a `secrets` column with the findings from each row's full `text`.

    Findings are sorted by start offset, then by `KINDS` order, and may overlap. A `literal` finding is
    assigned directly to a sensitive name, and a `propagated` one reaches it through other variables. Both
    are scored as the name's sensitivity times the value's plausibility; pattern matches score 1.

    Null and empty texts have no findings. Rows are scanned independently, including duplicates. Other
    columns pass through, including nulls. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "secrets",
        map_text(partial(find_secrets, min_score=min_score), _RESULT_SCHEMA, "text"),
    )


def redact_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, mask: str = MASK
) -> DataFrame:
    """Replace each secret in `text` with `mask`. Null texts and texts without secrets are unchanged."""
    redacted = map_text(
        partial(_redact_text, min_score=min_score, mask=mask), "string", "text"
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    may_assign_secret = any(map(text.__contains__, _ASSIGNMENT_MARKERS)) and any(
        map(text.lower().__contains__, _SENSITIVE_STEMS)
    )
    findings = (
        [
            finding
            for finding in _find_assigned_secrets(text)
            if finding.score >= min_score
        ]
        if may_assign_secret
        else []
    )
    for kind, (pattern, min_length) in PATTERNS.items():
        if may_assign_secret or kind != "assign":
            findings += [
                Finding(
                    kind,
                    *match.span(),
                    match.start(pattern.groups),
                    match[1] if pattern.groups else None,
                    1.0,
                )
                for match in pattern.finditer(text)
                if len(match[pattern.groups]) >= min_length
            ]
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def sensitivity(name: str) -> float:
    """Score how likely a name in snake, kebab, dotted or camel case is to hold a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS or "public" in words:
        return 0.0
    bigrams = [prev_word + word for prev_word, word in zip(["", *words], words)]
    return max(
        (
            weight
            for suffix, weight in SENSITIVE_WORDS.items()
            for bigram in bigrams
            if bigram.endswith(suffix)
        ),
        default=0.0,
    )


def score_secret_value(value: str) -> float:
    """Score a candidate secret by its entropy, with a penalty for prose. Short values and placeholders score 0."""
    if len(value) < 6 or _PLACEHOLDER.fullmatch(value):
        return 0.0
    entropy_bits = -sum(n * math.log2(n / len(value)) for n in Counter(value).values())
    return (0.55 + 0.45 * min(entropy_bits / 96, 1)) * (
        0.45 if value.count(" ") > 3 and "\n" not in value else 1
    )


def _find_assigned_secrets(text: str) -> Iterator[Finding]:
    """Trace each sensitive name back to its literals, most sensitive first. Each literal is reported once."""
    assignments = list(parse_assignments(text, sensitivity))
    resolved_values = resolve_references(assignments)
    weights = [sensitivity(assignment.name) for assignment in assignments]
    visited = set()
    for target in sorted(
        (index for index, weight in enumerate(weights) if weight),
        key=lambda index: -weights[index],
    ):
        literals, stack = [], [(target, target)]
        while stack:
            source, node = stack.pop()
            if isinstance(node, Term):
                literals += (
                    [(source, node)] if _is_literal(node, assignments[source]) else []
                )
            elif node not in visited:
                visited.add(node)
                stack += [(node, child) for child in reversed(resolved_values[node])]
        score = weights[target] * score_secret_value(
            "".join(term.text for _, term in literals)
        )
        for source, term in literals:
            kind = "literal" if source == target else "propagated"
            yield Finding(
                kind, term.start, term.end, term.start, assignments[target].name, score
            )


def _is_literal(term: Term, assignment: Assignment) -> bool:
    """Return whether a term is a non-empty string, or a bare word that doesn't look like an identifier or prose."""
    if term.kind != "bare":
        return term.kind == "string" and term.text != ""
    if _CODE_IDENTIFIER.fullmatch(term.text) or (
        term.text.isalpha() and sensitivity(term.text)
    ):
        return False
    return (
        assignment.ends_line
        if term.text.isalpha()
        else not term.text.rstrip(".:!?").isalpha()
    )


def _redact_text(text: str, min_score: float, mask: str) -> str | None:
    """Return the text with its secrets masked, or None if it has none."""
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in find_secrets(text, min_score)
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None
