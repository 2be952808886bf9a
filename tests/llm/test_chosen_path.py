from __future__ import annotations

import random
from itertools import combinations

import pytest

from paycohort.llm.chosen_path import (
    drop_near_duplicates,
    jaccard_join,
    compute_required_runs,
)
from paycohort.llm.links import connected_components
from tests.llm.support import (
    make_df,
    expected_components,
    random_text,
    add_conflicting_columns,
    random_words,
)
from tests.support import to_sorted_tuples


def brute_force(
    texts: dict[int, str], threshold: float = 0.8
) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= threshold
    )
    return expected_components(texts, pairs)


def cluster_texts(
    spark, texts: dict[int, str], *threshold: float, **options
) -> dict[int, tuple[int, int]]:
    rows = jaccard_join(
        make_df(spark, texts.items(), "doc_id long, text string"), *threshold, **options
    ).collect()
    assert len(rows) == len(texts) and all(
        row.kept == (row.doc_id == row.class_id) for row in rows
    )
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> str:
    edit_indices = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if index in edit_indices else word
        for index, word in enumerate(words)
    )


def assign_random_ids(texts: list[str]) -> dict[int, str]:
    return dict(
        zip(random.Random(0).sample(range(-5000, 5000), len(texts)), texts, strict=True)
    )


def test_matches_brute_force_on_duplicates_clusters_chains_and_shared_passages(
    spark, spread_out
):
    chain_words = random_words("stream", 700)
    passage = random_text("passage", 60)
    texts = [random_text(n, 40) for n in range(40)] + [random_text("copied", 50)] * 60
    texts += [
        apply_random_edits(random_words("family", 150), n, n % 4) for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 6)]
    texts += [f"{passage} {random_text(f'own{n}', 25)}" for n in range(120)] + [
        f"{passage} {random_text('own0', 24)}"
    ]
    texts = assign_random_ids(texts)
    assert cluster_texts(spark, texts, bucket_rows=8, block_rows=32) == brute_force(
        texts
    )


def test_meets_recall_at_threshold_without_false_positives(spark):
    # A 94-word text has 90 n-grams. A 10-word shift gives a Jaccard similarity of 80/100; 11 gives 79/101.
    texts = {}
    for n in range(600):
        shift, words = 10 + n % 2, random_words(n, 105)
        texts |= {
            2 * n: " ".join(words[:94]),
            2 * n + 1: " ".join(words[shift : shift + 94]),
        }
    actual = cluster_texts(spark, texts)
    assert sum(actual[4 * n][0] for n in range(300)) >= 297 and not any(
        actual[4 * n + 2][0] for n in range(300)
    )


def test_links_large_near_duplicate_cluster_without_all_pairs_comparison(
    spark, compared_rows
):
    base_words = random_words("family", 120)
    texts = {n: apply_random_edits(base_words, n, 1) for n in range(6000)} | {
        -1: " ".join(base_words[:104])
    }
    actual = cluster_texts(spark, texts)
    truncated_doc_matches = {
        n for n in range(6000) if brute_force({n: texts[n], -1: texts[-1]})[n][0]
    }
    assert actual == {
        n: (5999 + (n in truncated_doc_matches), -1) for n in range(6000)
    } | {-1: (len(truncated_doc_matches), -1)}
    assert 0 < len(truncated_doc_matches) < 6000 and compared_rows[0] < 3 * len(texts)


def test_matches_brute_force_with_custom_threshold(spark):
    texts = assign_random_ids(
        [apply_random_edits(random_words(n % 5, 80), n, n % 7) for n in range(60)]
    )
    assert cluster_texts(spark, texts, 0.5) == brute_force(texts, 0.5)


def test_higher_recall_or_lower_threshold_requires_more_runs():
    assert (
        compute_required_runs(0.99, 1.0)
        == 1
        < compute_required_runs(0.9, 0.8)
        < compute_required_runs(0.99, 0.8)
        < compute_required_runs(0.99, 0.6)
    )


def test_handles_edge_case_rows(spark):
    prefix = random_text("head", 60_000)
    texts = [None, None, "", " \n", "two words", "Two\tWORDS", "two words more"]
    texts += [
        f"{prefix} end",
        f"{prefix} other end",
        f"{prefix} {random_text('tail', 60_000)}",
    ]
    rows = [(n, None, text) for n, text in enumerate(texts)] + [
        (4, None, "two words"),
        (None, None, "two words"),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, [*rows, (20, "a", "one text"), (20, "b", "and another")])
    )
    expected_links = {
        4: (4, 1, True),
        5: (4, 1, False),
        7: (7, 1, True),
        8: (7, 1, False),
    }
    assert to_sorted_tuples(jaccard_join(docs_df)) == to_sorted_tuples(
        (n, *expected_links.get(n, (n, 0, True))) for n in [*range(10), 20]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df.select("doc_id", "kept")) == to_sorted_tuples(
        (n, "theirs") for n in [0, 1, 2, 3, 4, 6, 7, 9, 20, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_df(spark, [])).count() == 0


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_df(spark, []), 0)


def test_connected_components_on_random_graph_with_hub_and_long_path(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1200), 200)
    pairs = [tuple(rng.sample(range(400), 2)) for _ in range(220)] + list(
        zip(path, path[1:])
    )
    pairs += [(900, spoke) for spoke in range(500, 800)]
    edges_df = make_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "id long, root long"
    )
    expected = {
        node: root
        for node, (_, root) in expected_components(range(1200), pairs).items()
        if node != root
    }
    assert to_sorted_tuples(connected_components(edges_df)) == to_sorted_tuples(
        expected.items()
    )
