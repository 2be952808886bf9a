"""Near-duplicate detection for embeddings using a forest of random-projection spill trees."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.llm.links import (
    compare_within_groups,
    annotate_exact_duplicates,
    summarize_links,
)
from paycohort.llm.vectors import as_matrix, normalize_rows, prepare_vectors
from paycohort.runtime import materialise_and_coalesce

MIN_DEPTH = 2
# Deeper nodes have too few samples to fit their own splits, so they share the splits of their ancestor at this depth.
FITTED_DEPTH = 5


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    leaf_rows: int = 512,
    spill: float = 0.125,
    block_rows: int = 1536,
    sample_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link embeddings (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    Returns one row per vector: `vec_id`, `n_links` (number of other vectors linked directly), `component_id`
    (the smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`).

    Each tree bisects the distinct vectors along random directions until leaves have about `leaf_rows` rows.
    Vectors within `spill` standard deviations of a split go to both children. Splits are fitted on at most
    `sample_rows` vectors, and trees are added until a pair exactly at the threshold shares a leaf with
    probability `recall`. Every vector is routed through every tree, and all pairs in a leaf are compared in
    blocks of about `block_rows`. Pairs below the threshold are never linked; identical vectors always are.

    Null, empty and zero vectors, and vectors with a null or non-finite component, are never linked.
    Shorter vectors are treated as zero-padded. Rows with a null id are dropped, and the rest are
    deduplicated by id. Other columns are ignored, and empty input produces no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    digest = F.struct(
        F.xxhash64("vector"),
        F.xxhash64(F.lit(1), "vector"),
        F.when(F.isnull("vector"), F.col("id")),
    )
    annotated = annotate_exact_duplicates(
        materialise_and_coalesce(
            prepare_vectors(embeddings).withColumn("digest", digest)
        )
    )
    distinct_vectors = (
        annotated.filter("id = original")
        .select("id", "copies", F.col("vector").alias("payload"))
        .dropna()
    )

    n_vectors, n_dims = distinct_vectors.agg(
        F.count("*"), F.max(F.size("payload"))
    ).first()
    sample = (
        distinct_vectors.orderBy(F.xxhash64(F.lit(seed), "id"))
        .limit(sample_rows)
        .toArrow()["payload"]
    )
    depth = max(MIN_DEPTH, math.ceil(math.log2(max(n_vectors / leaf_rows, 1))))
    forest = (
        build_forest(
            normalize_rows(as_matrix(sample, n_dims)),
            depth,
            spill,
            threshold,
            recall,
            seed,
        )
        if n_vectors
        else []
    )

    leaf_assignments = materialise_and_coalesce(
        distinct_vectors.mapInArrow(
            partial(_assign_to_leaves, forest=forest), "id long, group long"
        )
    )
    weighted_assignments = leaf_assignments.withColumn("load", F.lit(1 / block_rows))
    link_stats = compare_within_groups(
        weighted_assignments, distinct_vectors, _CosineSimilarity(threshold)
    )
    return summarize_links(annotated, link_stats).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("root").alias("component_id"),
        (F.col("id") == F.col("root")).alias("kept"),
    )


@dataclass(frozen=True)
class SpillTree:
    """A spill tree storing, per level, a projection axis, the overlap half-width and the nodes' split thresholds."""

    axes: np.ndarray
    margins: np.ndarray
    cuts: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator
    ) -> SpillTree:
        axes = rng.standard_normal((depth, sample.shape[1]))
        projections, node, splits = axes @ sample.T, np.zeros(len(sample), np.int64), []
        for level, projection in enumerate(projections):
            node_projections = (
                projection[node == node_id]
                for node_id in range(2 ** min(level, FITTED_DEPTH))
            )
            splits.append(
                np.array(
                    [
                        np.median(values) if len(values) > 1 else 0.0
                        for values in node_projections
                    ]
                )
            )
            if level < FITTED_DEPTH:
                node = 2 * node + (projection >= splits[-1][node])
        return cls(axes, spill * projections.std(axis=1), splits)

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and leaf ids, with one entry for each leaf a point reaches."""
        point = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        for level, projection in enumerate(self.axes @ points.T):
            offset = (
                projection[point]
                - self.cuts[level][node >> max(level - FITTED_DEPTH, 0)]
            )
            left = offset < self.margins[level]
            right = offset >= -self.margins[level]
            point = np.r_[point[left], point[right]]
            node = np.r_[2 * node[left], 2 * node[right] + 1]
        return point, node


def build_forest(
    sample: np.ndarray,
    depth: int,
    spill: float,
    threshold: float,
    recall: float,
    seed: int,
) -> list[SpillTree]:
    """Fit trees until `recall` is met, estimated on synthetic pairs at the threshold around the sampled unit vectors."""
    rng = np.random.default_rng(seed)
    # Drop near-duplicates from the sample; otherwise every split would pass through a large cluster and double it.
    sample = sample[~np.triu(sample @ sample.T >= threshold, 1).any(axis=0)]
    probes = sample[rng.integers(len(sample), size=2000)]
    noise = rng.standard_normal(probes.shape)
    orthogonal = noise - probes * (noise * probes).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    neighbours = threshold * probes + math.sqrt(1 - threshold**2) * orthogonal

    forest, miss_prob = [], 1.0
    while miss_prob > 1 - recall:
        forest.append(tree := SpillTree.fit(sample, depth, spill, rng))
        leaf_assignments = [
            point << depth | leaf
            for point, leaf in map(tree.leaves, (probes, neighbours))
        ]
        miss_prob *= 1 - len(np.unique(np.intersect1d(*leaf_assignments) >> depth)) / (
            len(probes) + 1
        )
    return forest


def _assign_to_leaves(
    batches: Iterable[pa.RecordBatch], forest: Sequence[SpillTree]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        depth, n_dims = forest[0].axes.shape
        points = normalize_rows(as_matrix(batch["payload"], n_dims))
        for tree_index, tree in enumerate(forest):
            point, leaf = tree.leaves(points)
            yield pa.record_batch(
                {"id": batch["id"].take(point), "group": tree_index << depth | leaf}
            )


@dataclass(frozen=True)
class _CosineSimilarity:
    """Exact cosine similarity. Angular distance is a metric, so the triangle inequality applies."""

    threshold: float

    def linked(self, payloads: pa.Array, left: slice, right: slice) -> np.ndarray:
        points = normalize_rows(as_matrix(payloads))
        return points[left] @ points[right].T >= self.threshold

    def central(self, payloads: pa.Array, reference_payloads: pa.Array) -> np.ndarray:
        centre = np.median(normalize_rows(as_matrix(reference_payloads)), axis=0)
        projections = (
            normalize_rows(as_matrix(payloads, len(centre)))[:, : len(centre)] @ centre
        )
        # The epsilon prevents rounding error from accepting a pair just below the similarity threshold.
        return (
            projections
            > np.linalg.norm(centre) * math.cos(math.acos(self.threshold) / 2) + 1e-12
        )
