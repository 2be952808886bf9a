"""Parse HTML pages into the layout elements and text runs used to build a site style tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Siblings with the same label share one node from this ordinal on, so long lists do not widen the tree.
MAX_ORDINAL = 8

# Element categories, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol section
    table tbody td tfoot th thead tr ul""".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
# Words in class names and ids that commonly indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar""".split()
)
# Headings that commonly introduce comment sections and related-article teasers.
BOILERPLATE_CAPTION = re.compile(
    r"(?i)(?:\d++ )?(?:(?:readers?'? |user )?comments?|responses|replies|kommentare|commentaires|comentarios"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|you (?:may|might) also like)(?: \(\d++\))?:?"
)

# Maps a start tag to the open elements it implicitly closes when they are the innermost block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MARKUP = re.compile(
    r"""
    <(?: !--(?:-?>|.*?(?:--!?>|\Z))
       | (script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
       | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
       | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Class names and ids that describe a state or topic, such as `has-sidebar` or `tag-social`.
_QUALIFIER = re.compile(r"(?:has|is|no|with|tag|category|layout)[-_]|.*[-_]with[-_]")
_DIGITS = re.compile(r"\d+")


@dataclass(eq=False)
class LayoutElement:
    """A structural page element. Inline elements and plain paragraphs belong to the enclosing layout element.

    `node` is shared by matching elements across all pages of a host, and `style` counts children by label.
    `is_furniture` marks definite boilerplate. Weaker signals are a boilerplate-like name (`is_suspect`)
    and a boilerplate heading of `caption_chars` characters that precedes all child layout elements.
    """

    node: int
    parent: LayoutElement | None = None
    landmark: str | None = None
    is_furniture: bool = False
    is_suspect: bool = False
    is_article: bool = False
    has_title: bool = False
    caption_chars: int = 0
    style: Counter[str] = field(default_factory=Counter)


class TextRun(NamedTuple):
    """Text between two tags. Runs with the same `block` number belong to the same text block."""

    branch: LayoutElement
    block: int
    text: str
    is_link: bool


class ParsedPage:
    """A page's layout elements (`branches`, parents first) and ordered text `runs`. Tolerates malformed HTML."""

    def __init__(self, host: str, html: str):
        self.branches = [LayoutElement(stable_hash(host))]
        self.runs: list[TextRun] = []
        self._block = 0
        # Stack of open elements: (tag, layout element, innermost block tag including the element itself).
        self._open = [("", self.branches[0], "")]
        self._n_open: dict[str, int] = {}
        # The layout element that starts with the most recent subheading, if any.
        self._headed: LayoutElement | None = None

        parts = _MARKUP.split(html)
        self._add_text(parts[0].lstrip("﻿"))
        for is_end, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if is_end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)

    def _add_text(self, text: str) -> None:
        self.runs.append(
            TextRun(
                self._open[-1][1],
                self._block,
                _decode_entities(text),
                bool(self._n_open.get("a")),
            )
        )
        if (
            self._headed
            and self._open[-1][2] in SUBHEADING_TAGS
            and BOILERPLATE_CAPTION.fullmatch(text.strip())
        ):
            self._headed.caption_chars = len(text.strip())

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._block += 1
            while (
                inner_tag := self._open[-1][2]
            ) == "p" or inner_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(inner_tag)
        elif tag == "br":
            self._add_text(" ")
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (not is_block and tag != "a" and raw_attrs.endswith("/"))
        ):
            return

        _, element, block_tag = self._open[-1]
        if tag in SUBHEADING_TAGS:
            self._headed = element if element.parent and not element.style else None
        attributes = (
            _parse_attributes(raw_attrs)
            if raw_attrs and _RELEVANT_ATTRIBUTE.search(raw_attrs)
            else {}
        )
        if (
            attributes
            or tag in BOILERPLATE_TAGS
            or (is_block and tag not in PROSE_TAGS)
        ):
            element = self._branch(element, tag, attributes)
        element.has_title |= tag in ("h1", "main")
        self._open.append((tag, element, tag if is_block else block_tag))
        self._n_open[tag] = self._n_open.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        while self._n_open.get(tag):
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1
            self._block += closed_tag in BLOCK_TAGS
            if closed_tag == tag:
                break

    def _branch(
        self, parent: LayoutElement, tag: str, attributes: dict[str, str]
    ) -> LayoutElement:
        """Create a layout element for the tag, or return `parent` if the tag is not structural."""
        role = attributes.get("role", "").lower()
        names = (
            f"{attributes.get('id', '')} {attributes.get('class', '')}".split()
            if tag in BLOCK_TAGS
            else []
        )
        names = [_DIGITS.sub("", name) for name in names if not _QUALIFIER.match(name)]
        # A header inside an article contains its title, so it is not boilerplate.
        exempt = {"header"} if parent.landmark else set()
        words = {
            word.lower() for name in names for word in _NAME_WORD.findall(name)
        } - exempt
        is_boilerplate = (
            (tag in BOILERPLATE_TAGS and tag not in exempt)
            or role in BOILERPLATE_ROLES
            or _is_hidden(attributes)
        )
        is_suspect = tag == "form" or not words.isdisjoint(BOILERPLATE_WORDS)
        landmark = next(
            (kind for kind in ("article", "main") if kind in (tag, role)), None
        )
        is_layout = tag in BLOCK_TAGS and tag not in PROSE_TAGS and not parent.landmark
        if not (is_boilerplate or is_suspect or landmark or names or is_layout):
            return parent

        label = (
            landmark if landmark and not is_suspect else ".".join([tag, *sorted(names)])
        )
        parent.style[label] += 1
        node_id = stable_hash(
            f"{parent.node}/{label}/{min(parent.style[label], MAX_ORDINAL)}"
        )
        element = LayoutElement(
            node_id,
            parent,
            landmark or parent.landmark,
            is_boilerplate,
            is_suspect,
            landmark == "article",
        )
        self.branches.append(element)
        return element


def stable_hash(text: str) -> int:
    """Return a deterministic hash that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode()) >> 1


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits exceeds the int parsing limit and is not a valid code point.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", text))


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(raw_attrs)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
