"""Lexer for source code and configuration assignments that appear anywhere in a text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

_ASSIGNMENT_TARGET = re.compile(
    r"""
    <?\b(?:name|key)(?:>|["']?[ \t]*+[:=][ \t]*+["']?)                     # an entry with a field for its name
    (?P<entry>[A-Za-z_][\w.-]*+)(?:</\w++>|["']?,?)\s*+
    (?:<value>|["']?value["']?[ \t]*+[:=][ \t]*+)                          # and one for its value
  | (?:(?<!\S)--|\bENV[ ]++)(?P<option>[A-Za-z_][\w.-]*+)[ ]++(?![-=:])    # --name value, or ENV NAME value
  | ://[^\s/:@]*+:(?=(?P<login>[^\s/@"']++)@)                              # scheme://user:password@host
  | \(["'](?P<argument>[A-Za-z_][\w.-]*+)["'][ \t]*+,[ \t]*+(?=["'])        # define("NAME", "value")
  | <(?P<element>[A-Za-z_][\w.-]*+)>(?=[^<\s]++</)                         # <name>value</name>
  | \b(?P<setter>(?:set|with)[A-Z_]\w*+)\([ \t]*+                          # setName(value)
  | (?<![\w.-])[.-]*+(?P<name>[A-Za-z_][\w.-]*+)["']?\]?[ \t]*+            # name, "name" or table["name"],
    (?::[ \t]*+[\w.\[\]&<>|]++[ \t]++(?==[^=]))?                           # perhaps a type,
    (?::=|=>|<-|=(?!=)|:(?![:/]))[ \t]*+                                   # and the operator
    (?:&(?P<anchor>\w++)[ \t]++)?                                          # name: &anchor value
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
    (?P<mark>["']?)(?:\$\{?|\*)(?P<variable>[A-Za-z_][\w.]*+)\}?(?P=mark)(?![^\s,;)])
  | [bBrRuUfF]{0,2}(?:
        (?P<triple>"{3}|'{3})(?P<long>(?s:.*?))(?P=triple)
      | (?P<quote>["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    )
  | (?P<bare>[^\s"'`,;&<>()\[\]{}]++)(?![(\[{])
    """,
    re.VERBOSE,
)
_INDENTED_BLOCK = re.compile(
    r"[|>][-+]?[ \t]*+\r?\n([ \t]++)(?P<lines>[^\r\n]++(?:\r?\n\1[^\r\n]++)*+)"
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:(?:\+|\|\|)\s*+|\.[ \t]++)|[ \t]++(?=["'])"""
)
_LINE_END = re.compile(r"[ \t]*+(?:[\r\n#<]|\Z)")


class Term(NamedTuple):
    """Part of a value: a quoted `string`, a `variable`, or a `bare` word, which may be either."""

    kind: str
    text: str
    start: int
    end: int


class Assignment(NamedTuple):
    """A target `name`, the `terms` concatenated to form its value, and an optional `anchor` that aliases the value."""

    name: str
    terms: list[Term]
    anchor: str | None
    ends_line: bool


def parse_assignments(
    text: str, name_filter: Callable[[str], object]
) -> Iterator[Assignment]:
    """Yield assignments in source order. A password in a URL is treated as an assignment to `password`.

    An assignment nested in another value, such as a connection string, is parsed only if its name passes
    `name_filter` and the enclosing name does not. As a result, no part of the text is lexed more than twice.
    """
    value_end = selected_end = 0
    for target in _ASSIGNMENT_TARGET.finditer(text):
        name = next(
            filter(
                None,
                target.group(
                    "entry", "option", "argument", "element", "setter", "name"
                ),
            ),
            "password",
        )
        is_selected = name_filter(name)
        if target.end() < (selected_end if is_selected else value_end):
            continue
        # Consume blocks only for selected names. Other blocks may be scripts whose assignments must all be parsed.
        if is_selected and (block := _INDENTED_BLOCK.match(text, target.end())):
            terms = [Term("string", block["lines"], *block.span("lines"))]
            position = block.end()
        else:
            terms, position = _parse_concatenated_terms(
                text,
                target.end(),
                target.end("login") if target["login"] else len(text),
            )
        if terms:
            value_end = max(value_end, position)
            selected_end = position if is_selected else selected_end
            yield Assignment(
                name, terms, target["anchor"], bool(_LINE_END.match(text, position))
            )


def resolve_references(assignments: list[Assignment]) -> list[list[Term | int]]:
    """Return each assignment's terms, replacing each known name with the index of the assignment that binds it.

    Use the latest preceding binding, or else the first later one, since configuration files allow forward references.
    """
    bindings = {}
    for index, assignment in reversed(list(enumerate(assignments))):
        bindings.update(dict.fromkeys(_get_bound_names(assignment), index))
    resolved_values = []
    for index, assignment in enumerate(assignments):
        source_indices = (
            index if term.kind == "string" else bindings.get(term.text, index)
            for term in assignment.terms
        )
        resolved_values.append(
            [
                term if source_index == index else source_index
                for term, source_index in zip(assignment.terms, source_indices)
            ]
        )
        bindings.update(dict.fromkeys(_get_bound_names(assignment), index))
    return resolved_values


def _parse_concatenated_terms(
    text: str, position: int, end: int
) -> tuple[list[Term], int]:
    """Parse the value starting at `position` and return its terms and end offset."""
    terms = []
    while term_match := _TERM.match(text, position, end):
        group = next(
            group
            for group in ("variable", "long", "string", "bare")
            if term_match[group] is not None
        )
        terms.append(
            Term(
                "string" if group == "long" else group,
                term_match[group],
                *term_match.span(group),
            )
        )
        concat_match = _CONCAT_OPERATOR.match(text, term_match.end(), end)
        position = (concat_match or term_match).end()
        if not concat_match:
            break
    return terms, position


def _get_bound_names(assignment: Assignment) -> tuple[str | None, ...]:
    return (
        assignment.name,
        assignment.anchor,
        f"self.{assignment.name}",
        f"this.{assignment.name}",
    )
