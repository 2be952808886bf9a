from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from paycohort.llm import neighbours, pruned_graph
from paycohort.llm.neighbours import GraphIndex
from paycohort.llm.projection_forest import build_forest, find_near_duplicate_vectors
from paycohort.llm.vectors import normalize_rows
from tests.llm.support import (
    VECTORS_SCHEMA,
    make_df,
    expected_components,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def table(spark, matrix: np.ndarray):
    return make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)


def make_vectors_at_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(points.shape)
    orthogonal = normalize_rows(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def make_point_cloud(kind: str) -> np.ndarray:
    rng = np.random.default_rng(3)
    points = normalize_rows(rng.standard_normal((4000, 48)))
    if kind == "lengths":
        return points * rng.lognormal(0, 1, (len(points), 1))
    if kind == "clusters":
        return normalize_rows(
            points[rng.integers(40, size=len(points))] + 0.15 * points
        )
    if kind == "heavy":
        points[:700], points[700:1400] = points[0], normalize_rows(
            points[700] + 0.05 * points[700:1400]
        )
    return rng.permutation(points)


@pytest.mark.parametrize("kind", ["plain", "lengths", "clusters", "heavy"])
def test_graph_search_has_high_recall(spark, kind):
    points = make_point_cloud(kind)
    vectors = table(spark, points)
    result_df = GraphIndex.build(vectors, shard_rows=2000).search(
        vectors.filter("vec_id % 20 = 0"), 20
    )
    rows = result_df.orderBy("query_id", "rank").collect()
    hits = 0
    assert [(row.query_id, row.rank) for row in rows] == list(
        product(range(0, 4000, 20), range(1, 21))
    )
    for query in range(0, 4000, 20):
        query_rows, scores = rows[query : query + 20], (points * points[query]).sum(
            axis=1
        )
        assert [(-row.score, row.vec_id) for row in query_rows] == sorted(
            {(-scores[row.vec_id], row.vec_id) for row in query_rows}
        )
        scores[query] = -np.inf
        hits += len(
            {row.vec_id for row in query_rows}
            & set(np.argsort(-scores, kind="stable")[:20])
        )
    assert hits / len(rows) >= 0.95


def test_blockwise_brute_force_is_exact_and_measures_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 10)
    points = make_point_cloud("plain")[:600]
    vectors = table(spark, points)
    index = GraphIndex.build(vectors, shard_rows=250, degree=4)
    queries = vectors.filter("vec_id < 30")
    scores = points[:30] @ points.T - 9 * np.eye(30, 600)
    expected = [
        (query, rank + 1, int(np.argsort(-scores[query])[rank]))
        for query in range(30)
        for rank in range(5)
    ]
    assert to_sorted_tuples(
        index.brute_force(queries, 5).drop("score")
    ) == to_sorted_tuples(expected)
    assert index.recall(queries, 5, width=6) < 0.9 < index.recall(queries, 5, width=200)


def test_robust_prune_drops_occluded_candidates_unless_relaxed():
    angles = np.radians([0, 10, 20, -30, 100])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[4, 3, 2, 1, 5]])
    assert pruned_graph.robust_prune(
        points, np.array([0]), candidates, 4, 1.0
    ).tolist() == [[1, 3, 5, 5]]
    assert pruned_graph.robust_prune(
        points, np.array([0]), candidates, 4, 1.2
    ).tolist() == [[1, 3, 4, 5]]


def test_search_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, None),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0]),
        (None, [9.0]),
    ]
    vectors = add_conflicting_columns(
        make_df(spark, [*rows, *enumerate(INVALID_VECTORS, start=10)], VECTORS_SCHEMA)
    )
    result_df = GraphIndex.build(vectors).search(
        vectors.filter("vec_id IN (1, 2) OR vec_id >= 10 OR vec_id IS NULL"), 20
    )
    assert to_sorted_tuples(result_df) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -1),
        (2, 1, 3, 5),
        (2, 2, 1, 2),
        (2, 3, 4, -2),
    ]


def test_search_without_candidates_or_queries(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_df = make_df(spark, [(0, [1.0])], VECTORS_SCHEMA)
    index = GraphIndex.build(single_df)
    assert (
        GraphIndex.build(empty_df).search(single_df, 3).count()
        == index.search(empty_df, 3).count()
        == 0
    )
    assert index.search(single_df, 3).count() == 0


def test_forest_matches_brute_force_on_dense_clusters_and_chain(spark, spread_out):
    rng = np.random.default_rng(4)
    chain = [normalize_rows(rng.standard_normal((1, 48)))]
    for _ in range(40):
        chain.append(make_vectors_at_cosine(chain[-1], 0.94, rng))
    points = rng.permutation(np.vstack([make_point_cloud("heavy")[:1500], *chain]))
    expected = expected_components(
        range(len(points)), np.argwhere(np.triu(points @ points.T >= 0.9, 1)).tolist()
    )
    scaled = points * rng.integers(1, 3, (len(points), 1))
    result_df = find_near_duplicate_vectors(
        table(spark, scaled), leaf_rows=64, block_rows=100
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (vec_id, n, root, vec_id == root) for vec_id, (n, root) in expected.items()
    )


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(5)
    points = make_point_cloud("plain")[:1000]
    paired_vectors = [
        make_vectors_at_cosine(points[:500], 0.9 + 1e-9, rng),
        make_vectors_at_cosine(points[500:], 0.9 - 1e-9, rng),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, np.vstack([points, *paired_vectors])), leaf_rows=16, recall=0.99
    )
    linked_ids = [
        row.vec_id
        for row in result_df.filter("n_links > 0 AND vec_id < 1000").collect()
    ]
    assert len(linked_ids) >= 490 and max(linked_ids) < 500


def test_links_large_cluster_without_all_pairs_comparison(spark, compared_rows):
    points = 1 + 0.02 * np.random.default_rng(7).standard_normal((20_000, 16))
    result_df = find_near_duplicate_vectors(table(spark, points))
    assert to_sorted_tuples(result_df.groupBy("n_links", "component_id").count()) == [
        (19_999, 0, 20_000)
    ]
    assert compared_rows[0] < len(points)


def test_dense_cluster_is_not_replicated_at_every_split():
    points = make_point_cloud("heavy")[:2000]
    forest = build_forest(points, 8, 0.125, 0.9, 0.999, seed=0)
    assert np.mean([len(tree.leaves(points)[0]) for tree in forest]) < 3.5 * len(points)


def test_deduplication_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300]),
        (3, [1e-300, 0.0]),
        (4, [-1.0, 0.0]),
        (None, [1.0]),
    ]
    vectors = add_conflicting_columns(
        make_df(
            spark, [*rows, *enumerate(INVALID_VECTORS * 2, start=10)], VECTORS_SCHEMA
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [4, *range(10, 22)]]
    linked = [(vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)]
    assert to_sorted_tuples(find_near_duplicate_vectors(vectors)) == to_sorted_tuples(
        linked + singletons
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_deduplication_handles_empty_or_single_row_input(spark, rows):
    assert to_sorted_tuples(
        find_near_duplicate_vectors(make_df(spark, rows, VECTORS_SCHEMA))
    ) == [(1, 0, 1, True)] * len(rows)
