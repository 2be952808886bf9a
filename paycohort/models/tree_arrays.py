"""Executor-side prediction and SHAP values for a broadcast forest over Arrow batches of feature vectors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CoverFractions = dict[int, float]
PerFeature = np.ndarray | dict[int, np.ndarray]

# A subtree is small if one bit per split, plus one per feature on the path to it, fits in this many bits.
_BRANCH_BITS = 16
# Each forest traversal has a fixed overhead, so Arrow batches are buffered up to this size per traversal.
_BLOCK_BYTES = 48 * 2**20


@dataclass(frozen=True)
class TreeArrays:
    """A forest stored as parallel arrays with one element per node. A leaf has feature -1 and is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    weight: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes: pd.DataFrame, value: pd.Series) -> TreeArrays:
        """Build the arrays from one row per node. Rows must be sorted by tree and then by `node` index."""
        node_indices = np.arange(len(nodes))
        root = node_indices - nodes["node"].to_numpy()
        is_leaf = nodes["feature"].isna().to_numpy()
        return cls(
            roots=np.unique(root),
            feature=nodes["feature"].astype(float).fillna(-1).to_numpy(int),
            threshold=nodes["threshold"].to_numpy(float),
            left=np.where(is_leaf, node_indices, root + nodes["left_child"]).astype(
                int
            ),
            right=np.where(is_leaf, node_indices, root + nodes["right_child"]).astype(
                int
            ),
            weight=nodes["weight"].to_numpy(),
            value=value.to_numpy(),
        )

    def predictions(
        self, numeric_features: np.ndarray, indicator: np.ndarray
    ) -> np.ndarray:
        """Compute `probabilities` for `numeric_features` followed by a one-hot vector set at index `indicator`.

        The one-hot vector is never materialised, and splits shared by several trees are evaluated once.
        """
        n_numeric, n_profiles = numeric_features.shape
        numeric_features = numeric_features.astype(float)
        splits = np.flatnonzero(self.feature >= 0)
        condition_ids = np.zeros(len(self.feature), int)
        _, threshold_ids = np.unique(self.threshold[splits], return_inverse=True)
        split_keys = self.feature[splits] * len(splits) + threshold_ids
        _, unique_indices, condition_ids[splits] = np.unique(
            split_keys, return_index=True, return_inverse=True
        )
        goes_right = np.empty((len(unique_indices), (n_profiles + 7) // 8), np.uint8)
        for bits, split in zip(goes_right, splits[unique_indices], strict=True):
            feature = self.feature[split]
            threshold = self.threshold[split]
            bits[:] = np.packbits(
                numeric_features[feature] > threshold
                if feature < n_numeric
                else indicator == feature
            )

        value_sums = np.zeros(n_profiles)
        for root in self.roots:
            leaves, leaf_bitsets = self._leaf_members(root, goes_right, condition_ids)
            assigned_leaf = np.zeros(n_profiles, np.min_scalar_type(len(leaves)))
            leaf_indices = np.arange(len(leaves))
            for bit in reversed(range((len(leaves) - 1).bit_length())):
                assigned_leaf += assigned_leaf
                assigned_leaf += np.unpackbits(
                    np.bitwise_or.reduce(leaf_bitsets[leaf_indices >> bit & 1 == 1]),
                    count=n_profiles,
                )
            value_sums += self.value[leaves].take(assigned_leaf)
        return value_sums / len(self.roots)

    def _leaf_members(
        self, root: int, goes_right: np.ndarray, condition_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tree's leaves and, for each leaf, a bitset of the profiles that reach it."""
        level = np.array([root])
        node_bitsets = np.full((1, goes_right.shape[1]), 255, np.uint8)
        leaves, leaf_bitsets = [], []
        while len(level):
            is_leaf = self.feature[level] < 0
            leaves.append(level[is_leaf])
            leaf_bitsets.append(node_bitsets[is_leaf])
            level = level[~is_leaf]
            node_bitsets = node_bitsets[~is_leaf]
            right = node_bitsets & goes_right[condition_ids[level]]
            level = np.concatenate([self.left[level], self.right[level]])
            node_bitsets = np.concatenate([node_bitsets ^ right, right])
        return np.concatenate(leaves), np.concatenate(leaf_bitsets)

    def probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Return each profile's mean leaf value across trees. `columns` has shape (n_features, n_profiles)."""
        profiles = np.arange(columns.shape[1])
        value_sums = np.zeros(len(profiles))
        for root in self.roots:
            node = np.full(len(profiles), root)
            while ((feature := self.feature[node]) >= 0).any():
                node = np.where(
                    columns[feature, profiles] <= self.threshold[node],
                    self.left[node],
                    self.right[node],
                )
            value_sums += self.value[node]
        return value_sums / len(self.roots)

    def shapley_values(self, columns: np.ndarray) -> np.ndarray:
        """Return exact path-dependent SHAP values (Lundberg, Erion and Lee, 2018) with shape (n_features, n_profiles).

        Profiles on the same side of every threshold have identical values, so they are deduplicated first.
        """
        trees, ranks = self._ranked(columns)
        if not len(ranks):
            return np.zeros(columns.shape)
        row_keys = (
            np.ascontiguousarray(ranks.T)
            .view(f"V{len(ranks) * ranks.itemsize}")
            .ravel()
        )
        _, unique_indices, inverse_indices = np.unique(
            row_keys, return_index=True, return_inverse=True
        )
        return trees._credit(ranks.take(unique_indices, axis=1)).take(
            inverse_indices, axis=1
        )

    def _ranked(self, columns: np.ndarray) -> tuple[TreeArrays, np.ndarray]:
        """Encode trees and profiles as compact ranks among each feature's thresholds, preserving split outcomes."""
        splits = np.flatnonzero((self.feature >= 0) & ~np.isnan(self.threshold))
        by_feature = {
            feature: splits[self.feature[splits] == feature]
            for feature in np.unique(self.feature[splits])
        }
        edges = {
            feature: np.unique(self.threshold[feature_splits])
            for feature, feature_splits in by_feature.items()
        }
        dtype = np.min_scalar_type(max(map(len, edges.values()), default=0) + 1)
        threshold = np.zeros(len(self.threshold), dtype)
        ranks = np.ones(columns.shape, dtype)
        for feature, feature_splits in by_feature.items():
            threshold[feature_splits] = (
                edges[feature].searchsorted(self.threshold[feature_splits]) + 1
            )
            ranks[feature] = edges[feature].searchsorted(columns[feature]) + 1
        return replace(self, threshold=threshold), ranks

    def _credit(self, columns: np.ndarray) -> np.ndarray:
        shap_values = np.zeros(columns.shape)
        n_profiles = columns.shape[1]
        splits = self._splits_below()

        def is_small_subtree(node: int, covers: CoverFractions) -> bool:
            return len(covers) + len(splits[node]) <= _BRANCH_BITS

        for root in self.roots:
            for node, covers, off_path in self._descend(
                columns, root, {}, np.zeros(n_profiles, np.uint8), is_small_subtree
            ):
                if is_small_subtree(node, covers):
                    self._credit_by_kind(
                        shap_values, columns, node, covers, off_path, splits[node]
                    )
                else:
                    self._credit_leaves(shap_values, columns, node, covers, off_path)
        return shap_values / len(self.roots)

    def _splits_below(self) -> dict[int, list[int]]:
        """Map each node to the splits in its subtree, truncating each list once it exceeds the small-subtree limit."""
        is_split = (self.feature >= 0).tolist()
        left = self.left.tolist()
        right = self.right.tolist()
        nodes, splits = self.roots.tolist(), {}
        for node in nodes:
            if is_split[node]:
                nodes += left[node], right[node]
        for node in reversed(nodes):
            subtree_splits = (
                [node, *splits[left[node]], *splits[right[node]]]
                if is_split[node]
                else []
            )
            splits[node] = subtree_splits[: _BRANCH_BITS + 1]
        return splits

    def _descend(
        self,
        columns: PerFeature,
        node: int,
        covers: CoverFractions,
        off_path: np.ndarray,
        should_stop: Callable | None = None,
    ) -> Iterator[tuple[int, CoverFractions, np.ndarray]]:
        """Traverse depth-first, yielding at each leaf or at the first node where `should_stop` is true.

        For each feature on the path, `covers` tracks the fraction of training weight that passes its
        splits. `off_path` is a bitmask per profile, with a feature's bit set if any of those splits
        routes the profile off the path.
        """
        stack = [(node, covers, off_path)]
        while stack:
            node, covers, off_path = stack.pop()
            feature = int(self.feature[node])
            if feature < 0 or (should_stop and should_stop(node, covers)):
                yield node, covers, off_path
                continue
            bit = 1 << [*covers, feature].index(feature)
            bit = np.min_scalar_type(bit).type(bit)
            goes_left = (columns[feature] <= self.threshold[node]) * bit
            for child, child_off_path in (
                (self.left[node], goes_left ^ bit),
                (self.right[node], goes_left),
            ):
                cover = (
                    covers.get(feature, 1.0) * self.weight[child] / self.weight[node]
                )
                stack.append(
                    (child, covers | {feature: cover}, off_path | child_off_path)
                )

    def _credit_leaves(
        self,
        shap_values: PerFeature,
        columns: PerFeature,
        node: int,
        covers: CoverFractions,
        off_path: np.ndarray,
    ) -> None:
        """For each leaf in a subtree, add the contributions of its path features to `shap_values` in place."""
        for leaf, path, leaf_off_path in self._descend(columns, node, covers, off_path):
            if path:
                contribs = _compute_leaf_shap(
                    self.value[leaf],
                    np.fromiter(path.values(), float),
                    leaf_off_path.astype(np.int64),
                )
                for feature, contrib in zip(path, contribs, strict=True):
                    shap_values[feature] += contrib

    def _credit_by_kind(
        self,
        shap_values: np.ndarray,
        columns: np.ndarray,
        node: int,
        covers: CoverFractions,
        off_path: np.ndarray,
        splits: list[int],
    ) -> None:
        """Apply `_credit_leaves` to a small subtree, evaluating each of its few distinct decision patterns once."""
        patterns = off_path.astype(np.uint16)
        for position, split in enumerate(splits, start=len(covers)):
            patterns |= (
                columns[self.feature[split]] <= self.threshold[split]
            ) * np.uint16(1 << position)
        patterns = patterns.astype(np.intp)
        profile_by_pattern = np.full(2 ** (len(covers) + len(splits)), -1, np.int32)
        profile_by_pattern[patterns] = np.arange(len(patterns), dtype=np.int32)
        observed_patterns = np.flatnonzero(profile_by_pattern >= 0)
        unique_indices = profile_by_pattern[observed_patterns]
        features = {*covers, *self.feature[splits].tolist()}

        contribs = {feature: np.zeros(len(unique_indices)) for feature in features}
        deduplicated_columns = {
            feature: columns[feature].take(unique_indices) for feature in features
        }
        self._credit_leaves(
            contribs, deduplicated_columns, node, covers, off_path[unique_indices]
        )
        contrib_by_pattern = np.empty(len(profile_by_pattern))
        for feature, contrib in contribs.items():
            contrib_by_pattern[observed_patterns] = contrib
            shap_values[feature] += contrib_by_pattern.take(patterns, mode="wrap")


# Gauss-Legendre points and weights on [0, 1]. The rule at index n is exact for a path with n features.
_QUADRATURE = [
    ((x + 1) / 2, w / 2)
    for x, w in (np.polynomial.legendre.leggauss(n // 2 + 1) for n in range(63))
]


def _compute_leaf_shap(
    value: float, covers: np.ndarray, off_path: np.ndarray
) -> np.ndarray:
    """Return the SHAP values of one leaf's term in the expected output, with shape (n_path_features, n_profiles).

    The term is the leaf value times one factor per feature: its cover fraction if unknown, or 1 or 0 if
    known. A feature's Shapley value is the integral of the product's partial derivative along the
    straight line from "none known" to "all known" (Owen, 1972).
    """
    # Profiles with the same bitmask have the same values, so use a lookup table for short paths.
    use_lookup = 2 ** len(covers) < len(off_path)
    patterns = np.arange(2 ** len(covers)) if use_lookup else off_path
    points, weights = _QUADRATURE[len(covers)]
    slopes = (1 - covers[:, None]) - (patterns >> np.arange(len(covers))[:, None] & 1)
    factors = covers[:, None] + slopes * points[:, None, None]
    weighted_products = (
        factors.prod(axis=1, keepdims=True) * (value * weights)[:, None, None]
    )
    contribs = slopes * (weighted_products / factors).sum(axis=0)
    return contribs.take(off_path, axis=1, mode="wrap") if use_lookup else contribs


def predict_probability(trees: Broadcast, vector: Column) -> Column:
    @F.arrow_udf("double")
    def forest_probability(vectors: pa.Array) -> pa.Array:
        return pa.array(
            TreeArrays(**trees.value).probabilities(_to_feature_matrix(vectors))
        )

    return forest_probability(vector)


def predict_label(
    trees: Broadcast, numeric_features: Column, indicator: Column
) -> Column:
    @F.arrow_udf("double")
    def forest_prediction(vectors: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(
            TreeArrays(**trees.value).predictions(
                _to_feature_matrix(vectors), positions.fill_null(-1).to_numpy()
            )
        )

    return forest_prediction(numeric_features, indicator)


def shapley_values(
    trees: Broadcast, df: DataFrame, key: str, vector: Column
) -> DataFrame:
    """Return the `key` column and a `shap_values` array for each row."""

    def forest_shapley_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _group_batches(batches):
            shap_values = TreeArrays(**trees.value).shapley_values(
                np.hstack([_to_feature_matrix(batch[1]) for batch in block])
            )
            end_offsets = np.cumsum([len(batch) for batch in block])
            for batch, batch_shap in zip(
                block, np.hsplit(shap_values, end_offsets[:-1]), strict=True
            ):
                values = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * len(batch_shap), batch_shap.T.ravel()
                )
                yield pa.record_batch([batch[0], values], [key, "shap_values"])

    vectors = df.select(key, vector.cast("array<double>").alias("vector"))
    return vectors.mapInArrow(
        forest_shapley_values, vectors.withColumnRenamed("vector", "shap_values").schema
    )


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    block, n_bytes = [], 0
    for batch in filter(len, batches):
        block.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BLOCK_BYTES:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(vectors), len(values) // max(len(vectors), 1)).T
    )
