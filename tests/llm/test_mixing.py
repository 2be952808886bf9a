from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from paycohort.llm import corpus
from paycohort.llm.mixing import (
    MixPlan,
    MixConfig,
    compute_capped_targets,
    assign_blocks_to_shards,
    sample_hypergeometric,
)
from tests.llm.support import make_df, random_text, add_conflicting_columns
from tests.support import get_physical_plan, to_sorted_tuples

RECIPE = MixConfig(weights=(3, 1, 2), budget=1.5, block_words=16, shard_blocks=8)


def test_redistributes_shortfall_from_capped_sources():
    assert compute_capped_targets([100, 100, 100], [3, 1, 2], MixConfig(())) == [
        150,
        50,
        100,
    ]
    # 1,500-word budget: the first source is capped at 20, then the third at 600; the second gets the remainder.
    assert compute_capped_targets([10, 690, 300], [3, 1, 2], RECIPE) == [20, 880, 600]
    assert compute_capped_targets([10, 0, 90], [1, 1, 0], RECIPE) == [20, 0, 0]


def test_sampling_follows_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    counts = np.array([5, 3, 2])
    frequencies = Counter(
        tuple(sample_hypergeometric(counts, 4, rng)) for _ in range(20_000)
    )
    for sample, frequency in frequencies.items():
        probability = math.prod(map(math.comb, counts, sample)) / math.comb(10, 4)
        assert sum(sample) == 4 and frequency / 20_000 == pytest.approx(
            probability, abs=0.01
        )


def test_sampling_handles_trillions_of_blocks():
    sample = sample_hypergeometric(
        np.array([3 * 10**12, 10**12, 1]), 2 * 10**12, np.random.default_rng(1)
    )
    assert sample.sum() == 2 * 10**12 and sample[0] == pytest.approx(1.5e12, rel=1e-5)


def test_assigns_each_block_once_and_balances_shards(spark):
    quotas = [600, 0, 1, 299]
    assignments = assign_blocks_to_shards(spark, quotas, RECIPE).collect()
    assert sorted(row[:2] for row in assignments) == [
        (i, block) for i, n in enumerate(quotas) for block in range(n)
    ]
    shard_sizes = Counter(row.shard for row in assignments)
    assert sorted(shard_sizes) == list(range(113)) and set(shard_sizes.values()) == {
        7,
        8,
    }
    first_half_sources = [row.source_index for row in assignments if row.shard < 56]
    assert first_half_sources.count(0) / len(first_half_sources) == pytest.approx(
        2 / 3, abs=0.07
    )


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, spread_out
):
    sources = ["b", "b", "b", "Z", None, "é", "b", "a"]
    rows = [(n, sources[n % 8], random_text(n, 5 + n * 7 % 60)) for n in range(160)]
    docs = make_df(spark, rows)
    mix = MixPlan.plan(docs, RECIPE)
    summary = mix.summary().collect()

    source_order = ["Z", "a", "b", "é", None]
    sizes = [
        sum(len(text.split()) for _, source, text in rows if source == name)
        for name in source_order
    ]
    for name, size, target in zip(
        source_order,
        sizes,
        compute_capped_targets(sizes, [3, 1, 2, 3, 1], RECIPE),
        strict=True,
    ):
        source_rows = [row for row in summary if row.source == name]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, target)
        }
        assert sum(row.taken for row in source_rows) == round(target)
        assert (
            all(row.taken <= 2 * row.size for row in source_rows)
            and sum(row.taken % row.size > 0 for row in source_rows) <= 1
        )
    assert to_sorted_tuples(
        MixPlan.plan(make_df(spark, rows[::-1]).repartition(3), RECIPE).summary()
    ) == to_sorted_tuples(summary)

    sampled_words = Counter()
    for doc in mix.documents().collect():
        assert f"{rows[doc.doc_id][2]} ".startswith(f"{doc.text} ")
        sampled_words[doc.doc_id] += len(doc.text.split())
    assert sampled_words == {row.doc_id: row.taken for row in summary if row.taken}


def test_block_join_uses_sort_merge_instead_of_broadcast(spark):
    mix = MixPlan.plan(make_df(spark, [(1, "a", "word " * 500)]), RECIPE)
    assert re.search(
        r"SortMergeJoin \[source_index\S+ block", get_physical_plan(mix.draws)
    )


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \t\n"),
        (None, "a", "x\x0by z"),
        (3, "a", "p q"),
        (3, "a", "p q"),
        (3, "a", "r"),
    ]
    mix = MixPlan.plan(
        add_conflicting_columns(make_df(spark, rows)), MixConfig({"a": 1}, budget=2)
    )
    expected = [(1, 0, 0), (2, 0, 0), (None, 3, 6), (3, 2, 4), (3, 1, 2)]
    assert to_sorted_tuples(
        mix.summary().select("doc_id", "size", "taken")
    ) == to_sorted_tuples(expected)
    mixed = mix.documents().select("text", "shard", "epoch", "size")
    assert to_sorted_tuples(mixed) == to_sorted_tuples(
        (text, 0, epoch, "theirs")
        for text in ("x\x0by z", "p q", "r")
        for epoch in (0, 1)
    )


def test_truncates_long_text_at_word_boundary(spark):
    mixed = MixPlan.plan(
        make_df(spark, [(1, None, "word\n" * 400_000)]), MixConfig([1], budget=0.75)
    ).documents()
    assert mixed.first().text == ("word\n" * 300_000).strip()


def test_empty_input_returns_empty_mix(spark):
    mix = MixPlan.plan(make_df(spark, []), RECIPE)
    assert mix.summary().count() == mix.documents().count() == 0


def test_raises_instead_of_collecting_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        MixPlan.plan(make_df(spark, [(n, str(n), "x") for n in range(3)]), RECIPE)
