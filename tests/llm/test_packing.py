from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paycohort.llm.packing import (
    RoundRobinScheduler,
    pack_documents,
    assemble_sequences,
)
from paycohort.llm.tokens import DEFAULT_TOKENIZER, TokenEncoder
from tests.llm.support import make_df, random_text, add_conflicting_columns


@cache
def both_ways(name: str = DEFAULT_TOKENIZER) -> tuple[Tokenizer, TokenEncoder]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), TokenEncoder(path, 0)


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return [*both_ways(name)[0].encode(text or "", add_special_tokens=False).ids, 0]


def assert_packed(pieces: list, rows: list[tuple], window: int) -> None:
    """Assert that the pieces reconstruct every row's token IDs and fill the context windows without gaps."""
    ids_by_doc, n_packed = defaultdict(list), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            n_packed, window
        ) and 0 < piece.length <= window - piece.offset
        n_packed += piece.length
        ids = ids_by_doc[
            piece.doc_id, piece.doc_tokens, piece.source, piece.queue_start
        ]
        assert piece.start == len(ids) and len(piece.ids) == 4 * piece.length
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    expected = Counter(
        (doc_id, len(ids), *ids)
        for doc_id, _, text in rows
        for ids in [reference_token_ids(text)]
    )
    assert Counter((*key[:2], *ids) for key, ids in ids_by_doc.items()) == expected


EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "​",
    "'s",
    "'",
    "é",
    "😀",
    "7",
    "<|endoftext|>",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    for name in (DEFAULT_TOKENIZER, "word_bpe_49k.json"):
        ids, offsets = both_ways(name)[1].encode(pa.array(["cut off", *texts])[1:])
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            reference_token_ids(text, name) for text in texts
        ]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 90), st.integers(1, 40)), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_closed_form_schedule_matches_deficit_round_robin(queues, min_turn):
    # Use quanta in eighths of a token so they are exact in floating point.
    sizes, quanta = zip(*queues, strict=True)
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    accrued = [0] * len(sizes)
    expected = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            accrued[queue] += quantum
            if accrued[queue] >= 8 * min_turn:
                n = min(deficits[queue] // 8, remaining[queue])
                expected += [queue] * n
                remaining[queue], deficits[queue], accrued[queue] = (
                    remaining[queue] - n,
                    deficits[queue] - 8 * n,
                    0,
                )

    scheduler = RoundRobinScheduler.of(sizes, quanta, sum(quanta) / 8, min_turn)
    turns = scheduler.serve(
        np.arange(len(sizes)), np.zeros(len(sizes), int), np.array(sizes)
    )
    assert [
        queue
        for queue, _, n in sorted(zip(*turns), key=lambda turn: turn[1])
        for _ in range(n)
    ] == expected


def test_windows_preserve_source_proportions_across_partitions(spark, spread_out):
    rows = [(n, "aaabbc"[n % 6], random_text(n, 3 + n * 11 % 90)) for n in range(150)]
    pieces = pack_documents(make_df(spark, rows).repartition(5), window=128).collect()
    assert_packed(pieces, rows, 128)
    totals = Counter()
    window_counts = defaultdict(Counter)
    for piece in pieces:
        totals[piece.source] += piece.length
        window_counts[piece.sequence_id][piece.source] += piece.length
    for sequence_id in range(len(window_counts) - 2):
        assert all(
            abs(window_counts[sequence_id][source] - 128 * n / totals.total()) <= 3
            for source, n in totals.items()
        )


def test_explicit_weights_apply_until_queue_is_exhausted(spark):
    rows = [(1, "a", "x" + " x" * 58), (2, "b", "y" + " y" * 38)]
    docs = make_df(spark, rows)
    pieces = pack_documents(docs, {"a": 3, "b": 1}, window=16, min_turn=1)
    assert_packed(pieces.collect(), rows, 16)
    windows = assemble_sequences(pieces, window=16).orderBy("sequence_id").collect()
    assert [window.offsets for window in windows[:5]] == [[0, 12]] * 5
    assert [(window.n_tokens, len(window.ids)) for window in windows] == [
        (16, 64)
    ] * 6 + [(4, 16)]
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(docs, {"a": 1})


def test_pads_partial_window(spark):
    (window,) = assemble_sequences(
        pack_documents(make_df(spark, [(1, "a", "x x")]), window=8), window=8, pad_id=7
    ).collect()
    assert (
        np.frombuffer(window.ids, "<u4").tolist()
        == reference_token_ids("x x") + [7] * 5
    )


def test_packing_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, None, ""),
        (None, None, "no id"),
        (3, "a", "twice"),
        (3, "a", "twice"),
    ]
    rows.append((4, "b", random_text(4, 200_000)))
    assert_packed(
        pack_documents(add_conflicting_columns(make_df(spark, rows))).collect(),
        rows,
        1024,
    )


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(make_df(spark, []))).count() == 0
