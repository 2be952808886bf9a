"""Tests for quote-based message threading. All chat messages are synthetic."""

from __future__ import annotations

import random
import textwrap

from pyspark.sql.classic.dataframe import DataFrame

from paycohort.llm import quotations
from paycohort.llm.quotations import thread_messages, build_transcripts
from tests.llm.support import make_df, random_text, add_conflicting_columns
from tests.support import get_physical_plan, to_sorted_tuples

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"

CHAT = [
    "How do I sort a list? It holds a few numbers.",
    "Is the office open on Friday?",
    "Someone wrote:\n> How do I sort a list? It holds a few numbers.\n\nCall sorted:\n```\n>>> sorted(x)\n```",
    "> IS THE OFFICE\r\n> OPEN ON FRIDAY\r\nYes, until noon.",
    "> > Is the office open on Friday?\n> Yes, until noon.\nThanks!",
    "Which kind?\n> It holds a few numbers.\nWhole ones?",
    "> A line from some book or other.\nNice, no?",
    ">> Is the office open on Friday?\n> A reply that was lost.\nAgreed.",
]


def test_threads_replies_under_quoted_messages(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(CHAT)] + [
        (2, 9, "user", CHAT[3])
    ]
    threaded = thread_messages(make_df(spark, rows, MESSAGES_SCHEMA)).orderBy(
        "conv_id", "position"
    )
    assert [
        row[:]
        for row in threaded.select(
            "position", "turn", "thread", "reply_to", "depth", "text"
        ).collect()
    ] == [
        (0, 0, 0, None, 0, CHAT[0]),
        (1, 2, 0, 0, 1, "Call sorted:\n```\n>>> sorted(x)\n```"),
        (2, 5, 0, 0, 1, "Which kind?\nWhole ones?"),
        (3, 1, 1, None, 0, CHAT[1]),
        (4, 3, 1, 1, 1, "Yes, until noon."),
        (5, 7, 1, 1, 1, "Agreed."),
        (6, 4, 1, 3, 2, "Thanks!"),
        (7, 6, 6, None, 0, "Nice, no?"),
        (0, 9, 9, None, 0, "Yes, until noon."),
    ]


def test_reconstructs_random_reply_trees(spark, spread_out):
    rng, rows, expected = random.Random(6), [], []
    for conv_id, size in enumerate([300, 20, 20, 1]):
        messages, roots_and_depths = [], []
        for turn in range(size):
            body = f"{random_text(1000 * conv_id + turn, 12)}."
            parent = (
                rng.randrange(max(turn - 3, 0), turn)
                if turn and rng.random() < 0.97
                else None
            )
            quote = (
                ""
                if parent is None
                else textwrap.indent(
                    "\n".join(messages[parent].splitlines()[-4:]), "> "
                )
                + "\n"
            )
            messages.append(quote + body)
            roots_and_depths.append(
                (turn, 0)
                if parent is None
                else (roots_and_depths[parent][0], roots_and_depths[parent][1] + 1)
            )
            rows.append((conv_id, turn, "user", messages[-1]))
            expected.append((conv_id, *roots_and_depths[-1], turn, parent, body))
    rng.shuffle(rows)
    threaded = thread_messages(make_df(spark, rows, MESSAGES_SCHEMA)).orderBy(
        "conv_id", "position"
    )
    actual = threaded.select(
        "conv_id", "thread", "depth", "turn", "reply_to", "text"
    ).collect()
    assert [row[:] for row in actual] == sorted(expected)


def test_prefers_full_message_match_over_earlier_partial_match(spark):
    texts = [
        "The build is broken. Help?",
        "The build is broken.",
        "...",
        "> The build is broken.\nFixed.",
        "> ?!",
    ]
    threaded = thread_messages(
        make_df(
            spark,
            [(1, turn, "user", text) for turn, text in enumerate(texts)],
            MESSAGES_SCHEMA,
        )
    )
    assert to_sorted_tuples(threaded.where("depth > 0").select("turn", "reply_to")) == [
        (3, 1)
    ]


def test_segments_only_conversations_with_partial_quotes(spark, monkeypatch):
    captured_dfs = []
    original_units = quotations._units
    monkeypatch.setattr(
        quotations,
        "_units",
        lambda passages: captured_dfs.append(passages) or original_units(passages),
    )
    rows = [
        (1, 0, "a", CHAT[0]),
        (1, 1, "b", CHAT[2]),
        (2, 0, "a", CHAT[0]),
        (2, 1, "b", CHAT[5]),
    ]
    threaded = thread_messages(make_df(spark, rows, MESSAGES_SCHEMA))
    assert to_sorted_tuples(
        threaded.where("depth > 0").select("conv_id", "reply_to")
    ) == [(1, 0), (2, 0)]
    assert to_sorted_tuples(captured_dfs[0].select("id.conv_id").distinct()) == [(2,)]


def test_splits_long_transcripts_into_parts(spark):
    rows = [
        (1, 0, "user", "Hello"),
        (1, 1, None, "Other"),
        (1, 2, "assistant", "> Hello\nHi"),
    ]
    transcripts = build_transcripts(
        thread_messages(make_df(spark, rows, MESSAGES_SCHEMA)), 2, "%s: %s\n"
    )
    assert to_sorted_tuples(transcripts) == [
        (1, 0, 2, 1, "0,2>0", "user: Hello\nassistant: Hi\n"),
        (1, 1, 1, 0, "1", "unknown: Other\n"),
    ]


def test_threading_handles_edge_case_rows(spark):
    long_text = "\n".join(f"{random_text(n, 8)}." for n in range(20_000))
    rows = [
        (None, None, None, None),
        (None, 5, "a", ""),
        (None, 5, "a", ""),
        (None, 6, "a", "x"),
        (None, 7, "a", ">x"),
    ]
    rows += [
        (1, 0, "a", long_text),
        (1, None, "b", textwrap.indent(long_text, "> ") + "\nok"),
    ]
    rows += [
        (2, 0, "a", "> later\n> own\nown"),
        (2, 1, "a", "later"),
        (2, 1, "b", "later"),
    ]
    threaded = thread_messages(
        add_conflicting_columns(make_df(spark, rows, MESSAGES_SCHEMA))
    )
    assert to_sorted_tuples(
        threaded.select("conv_id", "position", "turn", "reply_to", "text")
    ) == to_sorted_tuples(
        [
            (None, 0, 5, None, ""),
            (None, 1, 6, None, "x"),
            (None, 2, 7, 6, ""),
            (None, 3, None, None, ""),
        ]
        + [(1, 0, 0, None, long_text), (1, 1, None, 0, "ok")]
        + [(2, 0, 0, None, "own"), (2, 1, 1, None, "later"), (2, 2, 1, None, "later")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        build_transcripts(thread_messages(make_df(spark, [], MESSAGES_SCHEMA))).count()
        == 0
    )


def test_threading_avoids_python_udfs_rdds_and_cross_joins(
    spark, spread_out, monkeypatch
):
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_scratch_table = quotations.scratch_table
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        quotations,
        "scratch_table",
        lambda df: plans.append(get_physical_plan(df)) or original_scratch_table(df),
    )
    monkeypatch.setattr(DataFrame, "rdd", None)
    messages = make_df(
        spark,
        [(1, turn, "user", text) for turn, text in enumerate(CHAT)],
        MESSAGES_SCHEMA,
    )
    plans.append(get_physical_plan(build_transcripts(thread_messages(messages))))
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
