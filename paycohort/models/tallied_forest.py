"""A histogram-based random forest for large training sets.

The algorithm follows MLlib's random forest: up to 31 thresholds per feature, a row subsample per tree,
sqrt(n_features) candidate features per node, and the split with the largest decrease in weighted impurity.
MLlib passes each row through all trees and caches kilobytes per row. Here each row is packed into 20 bytes,
and a block of rows is processed one tree at a time.

Each tree level is one Spark job. Tasks compute class counts for their block per node, feature and bin, and
these histograms are shuffled by tree and summed to select splits. Counts are integers and rows are sampled
by id, so the forest is independent of both the partitioning and the cluster.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.models.features import slice_numeric_features
from paycohort.models.sampling import sample
from paycohort.runtime import (
    materialise,
    get_parallelism,
    scratch_table,
    compute_num_tasks,
)
from paycohort.schema import HCP_ID, LABEL, NUMERIC_FEATURES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BLOCK = 125_000

# As in MLlib, bin edges are computed from a sample and then applied to every row.
_BINS, _ROWS_FOR_EDGES = 32, 10_000
# Maximum nodes split per tree in one job. Their indices, plus a sentinel for all other rows, fit in a byte.
_NODES_PER_BATCH = 128
# That byte and the row's index within its block are packed into 32 bits.
_ROW_BITS = 24
_HISTOGRAMS_PER_TASK = 1000
# Features from this index onwards are one-hot specialty indicators; at most one is set per row.
_FIRST_INDICATOR_INDEX = len(NUMERIC_FEATURES)

# A node's children are at `left` and `left + 1`. `rows` holds its class counts (lost, retained).
_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("bin", "i4"),
        ("left", "i4"),
        ("depth", "i4"),
        ("open", "?"),
        ("rows", "i8", 2),
    ]
)
_SPLIT_FIELDS = ["feature", "bin", "left"]


class _BinnedBlock:
    """The binned rows of one task, sorted by the composite key `kinds` (2 * indicator + label).

    `cells` holds each row's histogram cell index per feature (2 * bin + label).
    """

    def __init__(self, packed: dict) -> None:
        self.keys = np.frombuffer(packed["keys"], np.uint32)
        self.labels = np.frombuffer(packed["labels"], np.uint8)
        self.bins = np.frombuffer(packed["bins"], np.uint8).reshape(
            _FIRST_INDICATOR_INDEX, -1
        )
        self.indicators = np.frombuffer(packed["indicators"], np.int32)
        self.cells, self.kinds = (
            2 * self.bins + self.labels,
            2 * self.indicators.astype(np.intp) + self.labels,
        )
        self.numbers = np.arange(len(self.keys), dtype=np.uint32)
        self._sides: dict[tuple[int, int], np.ndarray] = {}

    def places(
        self, nodes: np.ndarray, pending_nodes: np.ndarray, sample_mask: np.ndarray
    ) -> np.ndarray:
        """Return the 1-based index in `pending_nodes` of the node each sampled row reaches, or 0 for all other rows.

        During traversal, each node's rows are tracked as a bitset.
        """
        node_bitsets = {0: np.packbits(sample_mask)}
        splits = np.flatnonzero(nodes["feature"] >= 0)
        for node, (feature, split_bin, left) in zip(
            splits.tolist(), nodes[_SPLIT_FIELDS][splits].tolist(), strict=True
        ):
            node_bitsets[left + 1] = node_bitsets[node] & self._goes_right(
                feature, split_bin
            )
            node_bitsets[left] = node_bitsets.pop(node) ^ node_bitsets[left + 1]

        positions = np.zeros(len(sample_mask), np.uint8)
        for bit in reversed(range(len(pending_nodes).bit_length())):
            bitsets = (
                node_bitsets[node]
                for position, node in enumerate(pending_nodes.tolist(), start=1)
                if position >> bit & 1
            )
            positions += positions
            positions += np.unpackbits(
                reduce(np.bitwise_or, bitsets), count=len(sample_mask)
            )
        return positions

    def count(self, places: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count rows per node, candidate feature and histogram cell, given 1-based node indices in `places`."""
        # Sorting by node and row index makes each (node, indicator, label) group contiguous, so its bounds give its size.
        sort_keys = places.astype(np.uint32)
        sort_keys <<= _ROW_BITS
        sort_keys |= self.numbers
        sort_keys.sort()
        start_keys = np.arange(1, len(candidates) + 2, dtype=np.uint32) << _ROW_BITS
        node_offsets = sort_keys.searchsorted(start_keys).tolist()
        group_offsets = self.kinds.searchsorted(
            2 * candidates[..., None] + np.arange(3)
        ).astype(np.uint32)
        indicator_counts = np.diff(
            sort_keys.searchsorted(start_keys[:-1, None, None] + group_offsets)
        )

        counts = np.zeros((*candidates.shape, 2 * _BINS), np.int32)
        class_counts = np.zeros((len(candidates), 1, 2), np.int32)
        sort_keys &= 2**_ROW_BITS - 1
        for node_index, features in enumerate(candidates.tolist()):
            row_indices = sort_keys[
                node_offsets[node_index] : node_offsets[node_index + 1]
            ].astype(np.intp)
            for position, feature in enumerate(features):
                if feature < _FIRST_INDICATOR_INDEX:
                    counts[node_index, position] = np.bincount(
                        self.cells[feature].take(row_indices), minlength=2 * _BINS
                    )
            if min(features) >= _FIRST_INDICATOR_INDEX:
                n_retained = np.count_nonzero(self.labels.take(row_indices))
                class_counts[node_index] = len(row_indices) - n_retained, n_retained

        # Summing any numeric feature's histogram over its bins gives the node's class counts.
        by_label = np.stack(
            [counts[..., label::2].sum(axis=2) for label in (0, 1)], axis=2
        )
        class_counts = class_counts + by_label.max(axis=1, keepdims=True)
        is_indicator = candidates >= _FIRST_INDICATOR_INDEX
        counts[is_indicator, :4] = np.concatenate(
            [class_counts - indicator_counts, indicator_counts], axis=2
        )[is_indicator]
        return counts

    def _goes_right(self, feature: int, split_bin: int) -> np.ndarray:
        """Return a bitset of the rows that go right. Cached because the trees share a few hundred thresholds."""
        if (feature, split_bin) not in self._sides:
            is_right = (
                self.bins[feature] > split_bin
                if feature < _FIRST_INDICATOR_INDEX
                else self.indicators == feature
            )
            self._sides[feature, split_bin] = np.packbits(is_right)
        return self._sides[feature, split_bin]


@dataclass(frozen=True)
class TreeGrowthPolicy:
    """Row sampling, feature sampling and split selection rules shared by all trees."""

    n_features: int
    class_weights: tuple[float, float]
    row_share: float
    min_leaf_rows: int
    min_gain: float
    max_depth: int
    seed: int

    def drawn(self, tree_id: int, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the rows sampled for a tree. A per-tree odd multiplier permutes the hashed ids."""
        multiplier = self._chance(tree_id).integers(2**32, dtype=np.uint32) | 1
        return keys * multiplier < round(self.row_share * 2**32)

    def candidates(
        self, tree_id: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next batch of nodes to split and the candidate features for each."""
        pending_nodes = np.flatnonzero(nodes["open"])[:_NODES_PER_BATCH]
        random_keys = self._chance(tree_id, pending_nodes[0]).random(
            (len(pending_nodes), self.n_features)
        )
        return (
            pending_nodes,
            random_keys.argsort(axis=1)[:, : math.ceil(math.sqrt(self.n_features))],
        )

    def tally(self, tree_id: int, nodes: np.ndarray, block: _BinnedBlock) -> np.ndarray:
        """Return a flattened histogram of a block's sampled rows by pending node, candidate feature and valid cell."""
        pending_nodes, candidates = self.candidates(tree_id, nodes)
        node_positions = block.places(
            nodes, pending_nodes, self.drawn(tree_id, block.keys)
        )
        return block.count(node_positions, candidates)[_valid_cell_mask(candidates)]

    def split(
        self, tree_id: int, nodes: np.ndarray, histogram: np.ndarray
    ) -> np.ndarray:
        """Return the tree with each pending node split or made a leaf, using the histogram summed over all blocks."""
        pending_nodes, candidates = self.candidates(tree_id, nodes)
        counts = np.zeros((*candidates.shape, 2 * _BINS), np.int64)
        counts[_valid_cell_mask(candidates)] = histogram
        left = (
            counts.reshape(len(pending_nodes), -1, _BINS, 2)
            .cumsum(axis=2)
            .reshape(len(pending_nodes), -1, 2)
        )
        totals = left[:, -1:]
        right = totals - left
        gains = self.impurity(totals) - self.impurity(left) - self.impurity(right)
        min_child_rows = np.minimum(
            left[..., 0] + left[..., 1], right[..., 0] + right[..., 1]
        )
        gains[min_child_rows < self.min_leaf_rows] = 0
        has_gain = gains.max(axis=1) > self.min_gain * (
            totals[:, 0] @ self.class_weights
        )
        selected = np.flatnonzero(
            has_gain & (nodes["depth"][pending_nodes] < self.max_depth)
        )
        best_splits = gains[selected].argmax(axis=1)
        parents = pending_nodes[selected]

        children = _create_leaves(2 * len(selected))
        children["rows"][0::2], children["rows"][1::2] = (
            left[selected, best_splits],
            right[selected, best_splits],
        )
        children["depth"] = nodes["depth"][parents].repeat(2) + 1
        children["open"] = (children["depth"] < self.max_depth) & children["rows"].all(
            axis=1
        )

        updated = np.concatenate([nodes, children])
        updated["open"][pending_nodes], updated["rows"][pending_nodes] = (
            False,
            totals[:, 0],
        )
        updated["feature"][parents], updated["bin"][parents] = (
            candidates[selected, best_splits // _BINS],
            best_splits % _BINS,
        )
        updated["left"][parents] = np.arange(len(nodes), len(updated), 2)
        return updated

    def impurity(self, rows: np.ndarray) -> np.ndarray:
        """Return the label variance times the total row weight. `rows` holds class counts on its last axis."""
        lost, retained = (
            rows[..., label] * weight for label, weight in enumerate(self.class_weights)
        )
        return lost * retained / np.maximum(lost + retained, np.finfo(float).tiny)

    def _chance(self, *spawn_key: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed % 2**64, spawn_key=spawn_key)
        )


@dataclass(frozen=True)
class HistogramForest:
    """A trained forest with one row per node: its split, the split's `gain`, and training `weight` and `weight_retained`."""

    nodes: DataFrame

    @classmethod
    def fit(
        cls, encoded: DataFrame, n_rows: int, n_trees: int, policy: TreeGrowthPolicy
    ) -> HistogramForest:
        """Train the forest on all `n_rows` encoded profiles."""
        sampled = sample(
            encoded.select(HCP_ID, slice_numeric_features().alias("numbers")),
            _ROWS_FOR_EDGES,
            policy.seed,
        )
        edges = [
            _compute_bin_edges(values)
            for values in _to_feature_matrix(sampled.toArrow())
        ]
        blocks, n_blocks = _build_blocks(encoded, n_rows, edges)

        root = _create_leaves(1)
        root["open"] = True
        trees = dict.fromkeys(range(n_trees), root)
        while active_trees := {
            tree_id: nodes for tree_id, nodes in trees.items() if nodes["open"].any()
        }:
            trees |= _grow_trees(blocks, n_blocks, active_trees, policy)
        return cls(
            scratch_table(
                encoded.sparkSession.createDataFrame(
                    _build_node_table(trees, edges, policy)
                )
            )
        )

    def importances(self, n_features: int) -> list[float]:
        """Return each feature's normalised impurity decrease, averaged over trees with at least one split."""
        splits = (
            self.nodes.where(F.col("feature").isNotNull())
            .select("tree_id", "feature", "gain")
            .toArrow()
        )
        tree_id, feature, gain = (column.to_numpy() for column in splits.columns)
        normalised_gains = gain / np.bincount(tree_id, gain)[tree_id]
        return (
            np.bincount(feature, normalised_gains, n_features)
            / max(len(np.unique(tree_id)), 1)
        ).tolist()


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, or an equal-frequency subset if there are too many."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    cumulative_counts = counts.cumsum()
    if len(midpoints) < _BINS:
        return midpoints
    edge_indices, start, n_binned = [], 0, 0
    while len(edge_indices) < _BINS - 1 and start < len(midpoints):
        target = n_binned + (cumulative_counts[-1] - n_binned) / (
            _BINS - len(edge_indices)
        )
        edge_indices.append(
            start + np.abs(cumulative_counts[start:-1] - target).argmin()
        )
        start = edge_indices[-1] + 1
        n_binned = cumulative_counts[edge_indices[-1]]
    return midpoints[edge_indices]


def _build_blocks(
    encoded: DataFrame, n_rows: int, edges: list[np.ndarray]
) -> tuple[DataFrame, int]:
    """Bin and pack the rows into one block per task. Return the blocks and the block count.

    The count is rounded up to fill whole task waves. With fewer blocks than cores, each block is replicated
    `teams` times and the trees are divided among its replicas.
    """
    n_cores = get_parallelism(encoded.sparkSession)
    n_blocks = math.ceil(n_rows / ROWS_PER_BLOCK)
    n_replicas = max(n_cores // n_blocks, 1)
    n_blocks += -n_blocks % (n_cores // n_replicas)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(filter(len, batches)):
            table = pa.Table.from_batches(batches)
            arrays = {
                name: table[name].to_numpy()
                for name in ("keys", "labels", "indicators")
            }
            arrays["bins"] = np.array(
                list(map(np.searchsorted, edges, _to_feature_matrix(table))), np.uint8
            )
            sort_order = np.lexsort([arrays["labels"], arrays["indicators"]])
            yield pa.record_batch(
                {
                    name: [array.take(sort_order, axis=-1).tobytes()]
                    for name, array in arrays.items()
                }
            )

    label = F.when(F.col(LABEL).isin(0, 1), F.col(LABEL)).otherwise(
        F.raise_error(f"{LABEL} must be 0 or 1")
    )
    training_df = encoded.select(
        F.hash(HCP_ID).alias("keys"),
        label.cast("byte").alias("labels"),
        F.coalesce("specialty_position", F.lit(0)).cast("int").alias("indicators"),
        slice_numeric_features().alias("numbers"),
    )
    blocks = training_df.repartition(n_blocks).mapInArrow(
        pack_partition, "keys binary, labels binary, indicators binary, bins binary"
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    replicated = blocks.withColumns(
        {"block": F.spark_partition_id(), "teams": F.lit(n_replicas)}
    ).withColumn("team", replica_id)
    return (
        materialise(
            replicated.repartitionById(
                n_blocks * n_replicas, F.expr("block * teams + team")
            )
        ),
        n_blocks,
    )


def _grow_trees(
    blocks: DataFrame,
    n_blocks: int,
    trees: dict[int, np.ndarray],
    policy: TreeGrowthPolicy,
) -> dict[int, np.ndarray]:
    """Run one training pass over the blocks and return the updated trees."""
    spark = blocks.sparkSession
    broadcast_trees = spark.sparkContext.broadcast(trees)

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed in _iter_records(batches):
            block = _BinnedBlock(packed)
            for tree_id, nodes in broadcast_trees.value.items():
                if tree_id % packed["teams"] == packed["team"]:
                    yield _to_tree_batch(tree_id, policy.tally(tree_id, nodes, block))

    def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_id, histograms in groupby(
            _iter_records(batches), lambda row: row["tree_id"]
        ):
            counts = sum(
                np.frombuffer(row["content"], np.int32).astype(np.int64)
                for row in histograms
            )
            yield _to_tree_batch(
                tree_id, policy.split(tree_id, broadcast_trees.value[tree_id], counts)
            )

    schema = "tree_id long, content binary"
    n_tasks = compute_num_tasks(spark, n_blocks * len(trees), _HISTOGRAMS_PER_TASK)
    by_tree = blocks.mapInArrow(compute_histograms, schema).repartition(
        min(n_tasks, len(trees)), "tree_id"
    )
    updated_trees = (
        by_tree.sortWithinPartitions("tree_id")
        .mapInArrow(split_nodes, schema)
        .toArrow()
    )
    broadcast_trees.destroy()
    return {
        row["tree_id"]: np.frombuffer(row["content"], _NODE_DTYPE)
        for row in updated_trees.to_pylist()
    }


def _valid_cell_mask(features: np.ndarray) -> np.ndarray:
    """Return a mask of each feature's valid histogram cells. Indicators use two bins, so the rest need not be shuffled."""
    return (features < _FIRST_INDICATOR_INDEX)[..., None] | (np.arange(2 * _BINS) < 4)


def _build_node_table(
    trees: dict[int, np.ndarray], edges: list[np.ndarray], policy: TreeGrowthPolicy
) -> pa.Table:
    nodes = np.concatenate(list(trees.values()))
    sizes = list(map(len, trees.values()))
    node_ids = np.concatenate(list(map(np.arange, sizes)))
    is_leaf = nodes["feature"] < 0
    impurity = policy.impurity(nodes["rows"])
    left = np.arange(len(nodes)) - node_ids + nodes["left"]
    # The last row holds the threshold shared by all indicator features.
    thresholds = pd.DataFrame([*map(list, edges), [0.5]]).to_numpy(float)
    splits = {
        "feature": nodes["feature"],
        "threshold": thresholds[nodes["feature"].clip(0, len(edges)), nodes["bin"]],
        "left_child": nodes["left"],
        "right_child": nodes["left"] + 1,
        "gain": impurity - impurity[left] - impurity.take(left + 1, mode="clip"),
    }
    return pa.table(
        {
            "tree_id": np.repeat(list(trees), sizes),
            "node": node_ids,
            **{
                name: pa.array(values.copy(), mask=is_leaf)
                for name, values in splits.items()
            },
            "weight": (nodes["rows"] * policy.class_weights).sum(axis=1),
            "weight_retained": nodes["rows"][:, 1] * policy.class_weights[1],
        }
    )


def _create_leaves(size: int) -> np.ndarray:
    leaves = np.zeros(size, _NODE_DTYPE)
    leaves["feature"] = -1
    return leaves


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["numbers"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1)
        .T.astype(float)
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_tree_batch(tree_id: int, content: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"tree_id": [tree_id], "content": [content.tobytes()]})
