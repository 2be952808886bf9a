"""Tests for main text extraction with site style trees. All pages and hosts are synthetic."""

from __future__ import annotations

import math
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paycohort.llm.dom import ParsedPage
from paycohort.llm.style_tree import (
    extract_main_text,
    get_main_text,
    build_site_style_trees,
)
from tests.llm.support import make_df, random_text, add_conflicting_columns
from tests.support import assert_rows_equal, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_text_by_markup(html: str) -> str:
    return get_main_text(ParsedPage("", html), {}, 0.35)


def make_article(seed: object, n_words: int = 30) -> list[str]:
    return [
        random_text(f"title{seed}", 5),
        random_text(f"first{seed}", n_words),
        random_text(f"second{seed}", n_words),
    ]


def make_non_semantic_page(host: str, n: int, n_words: int = 30) -> str:
    """Build a page with no semantic markup to distinguish the article from the boilerplate."""
    title, first, second = make_article(f"{host}{n}", n_words)
    return (
        f"<body><div><div>{random_text(host + 'top', 25)}</div>"
        f"<div><h2>{title}</h2><p>{first}<div class=x>{random_text(host + 'inset', 12)}</div><p>{second}</div>"
        f"<div>{random_text(f'{host}offer{n % 2}', 20)}</div>"
        f"<div><div>{random_text(host + 'legal', 90)}</div><div>{random_text(n, 1)}</div></div>"
        f"<div>This page of our site was put together in {n} seconds</div></div>"
    )


@pytest.mark.parametrize("broadcast_nodes", [500_000, 0])
def test_entropy_alone_removes_host_boilerplate(spark, broadcast_nodes):
    hosts = [("a.example", 30), ("b.example", 6)]
    pages = [(host, n, n_words) for host, n_words in hosts for n in range(20)]
    rows = [
        (
            page_id,
            f"https://{page[0].upper()}:80/{page_id}",
            make_non_semantic_page(*page),
        )
        for page_id, page in enumerate(pages)
    ]
    expected = [
        (page_id, "\n\n".join(make_article(f"{host}{n}", n_words)))
        for page_id, (host, n, n_words) in enumerate(pages)
    ]
    # On a single-page host, the same markup has no repetition to identify it as boilerplate.
    single_page = make_non_semantic_page("a.example", 0)
    rows.append((99, "http://c.example", single_page))
    extracted_df = extract_main_text(
        make_df(spark, rows, PAGES_SCHEMA), broadcast_nodes=broadcast_nodes
    )
    assert to_sorted_tuples(extracted_df.select("page_id", "text")) == to_sorted_tuples(
        [*expected, (99, extract_text_by_markup(single_page))]
    )
    assert random_text("a.exampletop", 25) in extract_text_by_markup(single_page)


def test_removes_rotating_ads_on_large_host(spark):
    rows = [
        (
            n,
            "//a.example",
            f"<div>{random_text(n, 30)}</div><div>{random_text(f'ad{n % 25}', 20)}</div>",
        )
        for n in range(400)
    ]
    extracted_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
    assert to_sorted_tuples(extracted_df.select("page_id", "text")) == to_sorted_tuples(
        (n, random_text(n, 30)) for n in range(400)
    )


@pytest.mark.parametrize("broadcast_nodes", [500_000, 0])
def test_preserves_all_bodies_when_long_article_is_duplicated(spark, broadcast_nodes):
    articles = [
        (random_text(f"title{n}", 14), random_text(f"body{n}", 500)) for n in range(300)
    ]
    articles += [
        (random_text("copied title", 14), random_text("copied body", 20_000))
    ] * 16
    layouts = {
        "exact.example": "<article><h1>{}</h1><div class=entry-content>{}</div></article>",
        "stamped.example": "<nav>{n}</nav><article><h1>{}</h1><div class=entry-content>{}</div></article>",
        "unmarked.example": "<nav>{n}</nav><div>{}</div><div>{}</div><div>All rights reserved</div>",
    }
    rows = [
        (n, host, html.format(*article, n=n))
        for host, html in layouts.items()
        for n, article in enumerate(articles)
    ]
    extracted_rows = (
        extract_main_text(
            make_df(spark, rows, PAGES_SCHEMA), broadcast_nodes=broadcast_nodes
        )
        .drop("html")
        .collect()
    )
    assert len(extracted_rows) == len(rows)
    assert not {
        row.url
        for row in extracted_rows
        if row.text != "\n\n".join(articles[row.page_id])
    }


def test_removes_repeated_block_but_keeps_unique_text_in_same_node(spark):
    texts = [
        (random_text(f"lead{n}", 200), random_text(f"end{n}", 20)) for n in range(20)
    ]
    html = "<div>{}</div><div><p>{}<p>" + random_text("legal", 400) + "</div>"
    extracted_df = extract_main_text(
        make_df(
            spark,
            [(n, "//a.example", html.format(*texts[n])) for n in range(20)],
            PAGES_SCHEMA,
        )
    )
    assert to_sorted_tuples(extracted_df.select("page_id", "text")) == to_sorted_tuples(
        enumerate(map("\n\n".join, texts))
    )


def test_duplicate_pages_count_once(spark):
    def extract_texts(page_ids) -> set[tuple]:
        rows = [
            (n, f"//a.example/{i}", make_non_semantic_page("a.example", n))
            for i, n in enumerate(page_ids)
        ]
        return set(
            to_sorted_tuples(
                extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).select(
                    "page_id", "text"
                )
            )
        )

    assert extract_texts([*range(5), *[0] * 40]) == extract_texts(range(5))


def test_entropy_counts_all_pages_of_large_host(spark):
    rows = [
        (n, "//a.example", f"{n}<div>{random_text(n % 5, 20)}</div>")
        for n in range(100)
    ]
    assert_rows_equal(
        build_site_style_trees(make_df(spark, rows, PAGES_SCHEMA)).select("content"),
        [(1.0,), (1 - math.log(20, 100),)],
    )


def test_node_importance_equals_entropy(spark):
    bodies = [
        "<div>same</div><div>one</div>",
        "<div>same</div><div>one</div>",
        "<div>same</div><div>two</div>",
    ]
    bodies.append("<div>same</div><div>three</div><section>rare</section>")
    trees_df = build_site_style_trees(
        make_df(spark, [(0, "//a.example", body) for body in bodies], PAGES_SCHEMA)
    )
    layout_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    assert_rows_equal(
        trees_df.drop("node"), [(4, layout_entropy, 1.0), (4, 0.0, 0.0), (4, 0.0, 0.75)]
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;\n c &#x1F600; &lt;p&gt; &copy</p>",
            "a &amp; b c 😀 <p> ©",
        ),
        (
            "<p>un<b>br</b>oken<br>line<p>next<ul><li>one<li>two</ul>end",
            "unbroken line\n\nnext\n\none\n\ntwo\n\nend",
        ),
        (
            '<title>t</title><style>p{}</style><SCRIPT>x="</p>"</SCRIPT ><!-- <p>c --><p title="a>b">x < y',
            "x < y",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>text<aside>s</aside><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            '<div class="cookie-notice">c</div><p hidden>h<p style="display: none">h<p class=lead>text',
            "text",
        ),
        (
            "<article><header><h1>Title</h1></header><p>text<footer>tags</footer></article>more",
            "Title\n\ntext",
        ),
        (
            '<main><article><p>text</article><section id="comments"><article><p>a long comment</section></main>',
            "text",
        ),
        (
            '<body class="has-sidebar"><div class="layout-sidebar"><p>text</p><div class="sidebar">s</div></div>',
            "text",
        ),
        (
            '<form id="page"><h1>Title</h1><p>the whole page is a form</form>',
            "Title\n\nthe whole page is a form",
        ),
        (
            "<div><a href=/>Home</a> | <a>About</a></div><div>see <a href=/c>this</a> for more",
            "see this for more",
        ),
        ('<pre>x = 1 <span class="comment"># kept</span></pre>', "x = 1 # kept"),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></b>d<script>never closed",
            "a\n\nb\n\nc\n\nd",
        ),
        ("&#" + "9" * 5000 + "; x", "� x"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_markup_like_a_browser(html, text):
    assert extract_text_by_markup(html) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;#!-x", *"<p> </p> <li> <td> <article> <a <nav> <h1>".split()]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_text_by_markup("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<b><p>", "<a x='", "<!--", "<script ", "</q>", "<", "<li><i>"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_by_markup(piece * 100_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("broadcast_nodes", [500_000, 0])
def test_handles_edge_case_rows_and_conflicting_columns(spark, broadcast_nodes):
    long_article = [random_text(n, 50) for n in range(4000)]
    duplicated_article = make_article("copied")
    rows = [
        (1, None, None),
        (None, "", ""),
        (2, "not a url", "bare"),
        (3, "http://long.example", "<p>".join(long_article)),
    ]
    duplicate_rows = [
        (
            4,
            "http://copies.example",
            f"<nav>{n}</nav><div>{'<p>'.join(duplicated_article)}</div>",
        )
        for n in (1, 1, 2, 3)
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, rows + duplicate_rows, PAGES_SCHEMA)
    ).withColumnRenamed("kept", "text")
    extracted_df = extract_main_text(pages_df, broadcast_nodes=broadcast_nodes)
    assert extracted_df.columns == pages_df.columns
    expected = [(1, ""), (None, ""), (2, "bare"), (3, "\n\n".join(long_article))] + [
        (4, "\n\n".join(duplicated_article))
    ] * 4
    assert to_sorted_tuples(
        extracted_df.filter("host = 'theirs'").select("page_id", "text")
    ) == to_sorted_tuples(expected)


def test_preserves_repeated_article_when_surrounding_text_varies(spark):
    article = make_article("story")
    rows = [
        (
            n,
            "//a.example",
            f"<article>{'<p>'.join(article)}<p class=x>{random_text(n, 40)}</article>",
        )
        for n in range(9)
    ]
    extracted_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
    assert all(
        row.text.startswith("\n\n".join(article)) for row in extracted_df.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).count() == 0


BODY = random_text("body", 60)
REMARK = random_text("remark", 90)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            f"<div><h1>Title</h1><p>{BODY}</div><div><h3>2 Comments</h3><div>{REMARK}</div><div>Yes</div></div>",
            [],
        ),
        (
            f"<div><h1>Title</h1><p>{BODY}</div><div><h3 class=t>Related posts</h3><ul><li>{REMARK}</ul></div>",
            [],
        ),
        (
            f"<article><h1>Title</h1><p>{BODY}<article><p>{REMARK}</article></article>",
            [],
        ),
        (
            f"<article><h1>Title</h1><p>{BODY}</article><section><article><p>{REMARK}</article></section>",
            [],
        ),
        (f"<article><h1>Title</h1><article><p>{BODY}</article></article>", []),
        (
            f"<div><h1>Title</h1><p>{BODY}<section><h2>Comments</h2><p>{REMARK}</section></div>",
            ["Comments", REMARK],
        ),
    ],
    ids=[
        "comments",
        "teasers",
        "nested",
        "beside",
        "nested body",
        "section on comments",
    ],
)
def test_detects_comments_and_teasers_without_class_or_id_hints(html, expected):
    assert get_main_text(ParsedPage("host.example", html), {}, 0.35).split("\n\n") == [
        "Title",
        BODY,
        *expected,
    ]
