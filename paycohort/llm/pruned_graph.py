"""Batched construction and search of a single shard's nearest neighbour graph (Subramanya et al., 2019).

A graph of n points is stored as a matrix with one row of out-neighbours per point, padded with the sentinel n.
"""

from __future__ import annotations

import numpy as np

N_ENTRY_POINTS = 32
BATCH_POINTS = 512
STEP_NODES = 4


def build(points: np.ndarray, degree: int, width: int, alpha: float) -> np.ndarray:
    """Build a graph over unit vectors, inserting them in batches.

    A greedy search of the current graph finds each point's candidate neighbours, pruning keeps up to `degree`
    diverse ones, and each of those is considered for a back edge. An extra edge from each point to the next
    keeps all points reachable and lets the search escape tight clusters.
    """
    n = len(points)
    edges = np.full((n, degree + 1), n, np.int32)
    n_inserted = 1
    while n_inserted < n:
        new_nodes = np.arange(
            n_inserted, min(n_inserted + min(n_inserted, BATCH_POINTS), n)
        )
        candidates = search(
            points, edges, points[new_nodes], width, min(n_inserted, N_ENTRY_POINTS)
        )
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, alpha
        )
        _add_back_edges(points, edges[:, :degree], new_nodes, alpha)
        edges[new_nodes - 1, degree] = new_nodes
        n_inserted += len(new_nodes)
    return edges


def search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    width: int,
    n_entries: int = N_ENTRY_POINTS,
) -> np.ndarray:
    """Find each query's top `width` points by inner product, using beam search from the first `n_entries` points."""
    n = len(points)
    visited = np.zeros((len(queries), n + 1), bool)
    visited[:, n] = True
    beam = np.full((len(queries), width), n, np.int32)
    scores = np.full(beam.shape, -np.inf, points.dtype)
    unexpanded = np.zeros(beam.shape, bool)

    active = np.arange(len(queries))
    candidates = np.tile(
        np.arange(min(n_entries, n), dtype=np.int32), (len(queries), 1)
    )
    while len(active):
        candidates.sort(axis=1)
        is_new = ~visited[active[:, None], candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        visited[active[:, None], candidates] = True
        new_scores = np.where(
            is_new,
            _compute_inner_products(points, candidates, queries[active]),
            -np.inf,
        )

        all_scores = np.hstack([scores[active], new_scores])
        top_indices = (
            np.arange(len(active))[:, None],
            np.argsort(-all_scores, axis=1, kind="stable")[:, :width],
        )
        scores[active] = all_scores[top_indices]
        beam[active] = np.hstack([beam[active], candidates])[top_indices]
        unexpanded[active] = np.hstack([unexpanded[active], is_new])[top_indices]

        active = active[unexpanded[active].any(axis=1)]
        to_expand = (
            active[:, None],
            np.argsort(~unexpanded[active], axis=1, kind="stable")[:, :STEP_NODES],
        )
        candidates = np.where(
            unexpanded[to_expand][..., None],
            edges.take(beam[to_expand], axis=0, mode="clip"),
            n,
        )
        candidates = candidates.reshape(
            len(active), candidates.shape[1] * candidates.shape[2]
        )
        unexpanded[to_expand] = False
    return beam


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Repeatedly select the nearest candidate and drop those at least `alpha` times closer to it than to the node."""
    n, rows = len(points), np.arange(len(nodes))
    # Half the squared distance between unit vectors is one minus their inner product.
    distance = np.where(
        candidates < n,
        1 - _compute_inner_products(points, candidates, points[nodes]),
        np.inf,
    )
    vectors = points.take(candidates, axis=0, mode="clip")
    pairwise_similarity = vectors @ vectors.transpose(0, 2, 1)
    neighbours = np.full((len(nodes), degree), n, np.int32)
    for slot in range(degree):
        nearest = distance.argmin(axis=1)
        neighbours[:, slot] = np.where(
            distance[rows, nearest] < np.inf, candidates[rows, nearest], n
        )
        distance[alpha**2 * (1 - pairwise_similarity[rows, nearest]) <= distance] = (
            np.inf
        )
        distance[rows, nearest] = np.inf
    return neighbours


def _add_back_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, alpha: float
) -> None:
    """Add edges back to the new nodes, up to `degree` per neighbour at a time, and prune nodes that exceed `degree`."""
    n, degree = edges.shape
    targets = edges[new_nodes].ravel()
    order = np.argsort(targets, kind="stable")[: np.count_nonzero(targets < n)]
    targets = targets[order]
    sources = new_nodes[order // degree]
    round_index, slot = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), degree
    )
    for in_round in (round_index == i for i in range(round_index.max() + 1)):
        nodes, row = np.unique(targets[in_round], return_inverse=True)
        back_edges = np.full((len(nodes), degree), n, np.int32)
        back_edges[row, slot[in_round]] = sources[in_round]
        candidates = np.sort(np.hstack([edges[nodes], back_edges]), axis=1)
        edges[nodes] = candidates[:, :degree]
        overflow_rows = np.flatnonzero(candidates[:, degree] < n)
        for start in range(0, len(overflow_rows), BATCH_POINTS):
            batch = overflow_rows[start : start + BATCH_POINTS]
            edges[nodes[batch]] = robust_prune(
                points, nodes[batch], candidates[batch], degree, alpha
            )


def _compute_inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the points in its row of `nodes`, in batches that fit the CPU cache."""
    batch_size = max(2**18 // (nodes.shape[1] * points.shape[1]), 1)
    slices = (
        slice(start, start + batch_size) for start in range(0, len(nodes), batch_size)
    )
    products = [
        points.take(nodes[batch], axis=0, mode="clip") @ queries[batch, :, None]
        for batch in slices
    ]
    return np.vstack(products)[..., 0]
