"""Tests that the histogram-based forest for large training sets follows MLlib semantics. All profiles are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from paycohort.models import retention, tallied_forest
from paycohort.models.retention import (
    MLLIB_ROWS_SETTING,
    ForestSettings,
    RetentionModel,
)
from paycohort.models.tallied_forest import TreeGrowthPolicy
from paycohort.runtime import materialise
from paycohort.schema import HCP_ID, LABEL, NUMERIC_FEATURES
from tests.support import SMALL_FOREST, assert_rows_equal, pairwise_roc_auc, settings
from tests.test_models import make_labelled_profiles, make_profiles

NO_MLLIB_SETTINGS = {MLLIB_ROWS_SETTING: "0"}


@pytest.fixture
def no_mllib(monkeypatch):
    def fail_on_fit(*_):
        raise AssertionError("MLlib was asked to fit a large training set")

    monkeypatch.setattr(RandomForestRegressor, "fit", fail_on_fit)


@pytest.fixture
def tallied(spark, no_mllib):
    """Force small training sets to use the histogram-based trainer normally reserved for large ones."""
    with settings(spark, NO_MLLIB_SETTINGS):
        yield


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic profiles where retention increases with payment count and is lower for dentists."""
    rng = random.Random(0)

    def generate_profile() -> dict:
        specialty = rng.choice(["Doctors", "Nurses", "Dentists"])
        n_payments = rng.randint(1, 20)
        retention_proba = 1 / (
            1 + math.exp((8 + 6 * (specialty == "Dentists") - n_payments) / 2)
        )
        noise = {
            "median_amount": rng.choice([None, *range(9)]),
            "n_natures": rng.randint(1, 5),
        }
        return {
            "specialty": specialty,
            "n_payments": n_payments,
            LABEL: int(rng.random() < retention_proba),
        } | noise

    return materialise(make_profiles(spark, [generate_profile() for _ in range(1500)]))


@pytest.fixture(scope="module")
def model(spark, planted):
    with settings(spark, NO_MLLIB_SETTINGS):
        return RetentionModel.fit(planted, SMALL_FOREST)


def make_labelled_range(spark, n_rows: int, label_expr: str):
    feature_exprs = (
        f"double(pmod(hash(id, '{name}'), 1000)) AS {name}" for name in NUMERIC_FEATURES
    )
    df = spark.range(n_rows).selectExpr(
        f"string(id) AS {HCP_ID}", "'A' AS specialty", *feature_exprs
    )
    return df.selectExpr("*", f"int({label_expr}) AS {LABEL}")


def test_histogram_forest_uses_entire_large_training_set_and_reaches_max_depth(
    spark, no_mllib
):
    train_df = make_labelled_range(
        spark, 30_000, f"n_payments + n_natures + pmod(xxhash64({HCP_ID}), 2000) > 2000"
    )
    nodes_pdf = RetentionModel.fit(
        train_df, ForestSettings(n_trees=3, max_depth=10)
    ).nodes.toPandas()
    for _, tree_pdf in nodes_pdf.groupby("tree_id"):
        tree_pdf = tree_pdf.set_index("node")
        level_nodes = [0]
        level_widths = []
        assert tree_pdf["weight"][0] == pytest.approx(
            30_000 * retention.SUBSAMPLING_RATE, rel=0.02
        )
        assert tree_pdf["weight"][tree_pdf["feature"].isna()].sum() == pytest.approx(
            tree_pdf["weight"][0]
        )
        while len(level_nodes):
            level_widths.append(len(level_nodes))
            level_nodes = (
                tree_pdf.loc[level_nodes, ["left_child", "right_child"]]
                .dropna()
                .to_numpy(int)
                .ravel()
            )
        assert (
            len(level_widths) == 11
            and max(level_widths) > 2 * tallied_forest._NODES_PER_BATCH
        )


def test_every_split_maximises_gain_over_candidate_features(spark, planted, model):
    rows = (
        model.encoder.transform(planted)
        .selectExpr("features", LABEL, f"hash({HCP_ID}) AS key")
        .collect()
    )
    feature_matrix = np.array([row.features.toArray() for row in rows])
    labels = np.array([row[LABEL] for row in rows])
    keys = np.array([row.key for row in rows]).astype(np.uint32)
    class_weights = len(rows) / (2 * np.bincount(labels))
    policy = TreeGrowthPolicy(
        feature_matrix.shape[1],
        tuple(class_weights),
        retention.SUBSAMPLING_RATE,
        5,
        0.0,
        8,
        SMALL_FOREST.seed,
    )

    def compute_impurity(indices: np.ndarray) -> float:
        return (
            class_weights[labels[indices]]
            @ (
                labels[indices]
                - np.average(labels[indices], weights=class_weights[labels[indices]])
            )
            ** 2
        )

    def compute_gain(indices: np.ndarray, feature: int, threshold: float) -> float:
        child_indices = (
            indices[feature_matrix[indices, feature] <= threshold],
            indices[feature_matrix[indices, feature] > threshold],
        )
        return (
            compute_impurity(indices) - sum(map(compute_impurity, child_indices))
            if min(map(len, child_indices)) >= 5
            else 0.0
        )

    nodes = {(row.tree_id, row.node): row for row in model.nodes.collect()}
    tree_importances = []
    for tree_id in range(SMALL_FOREST.n_trees):
        level_nodes, feature_gains = {
            0: np.flatnonzero(policy.drawn(tree_id, keys))
        }, np.zeros(feature_matrix.shape[1])
        for depth in range(9):
            state = tallied_forest._create_leaves(2**9)
            state["open"][
                [
                    node_id
                    for node_id, indices in level_nodes.items()
                    if depth < 8 and np.ptp(labels[indices])
                ]
            ] = True
            candidates = (
                dict(zip(*policy.candidates(tree_id, state), strict=True))
                if state["open"].any()
                else {}
            )
            parents, level_nodes = level_nodes, {}
            for node_id, indices in parents.items():
                node = nodes.pop((tree_id, node_id))
                assert node.weight == pytest.approx(
                    class_weights[labels[indices]].sum()
                )
                assert node.lift + retention.CLASS_PRIOR == pytest.approx(
                    labels[indices].sum() * class_weights[1] / node.weight
                )
                candidate_gains = [
                    compute_gain(indices, feature, threshold)
                    for feature in candidates.get(node_id, [])
                    for threshold in set(feature_matrix[indices, feature])
                ]
                assert (node.gain or 0.0) == pytest.approx(
                    max(candidate_gains, default=0.0), abs=1e-9
                )
                if node.feature is not None:
                    assert (
                        0
                        < node.gain
                        == pytest.approx(
                            compute_gain(indices, node.feature, node.threshold)
                        )
                    )
                    feature_gains[node.feature] += node.gain
                    left_mask = feature_matrix[indices, node.feature] <= node.threshold
                    level_nodes |= {
                        node.left_child: indices[left_mask],
                        node.right_child: indices[~left_mask],
                    }
        tree_importances += (
            [feature_gains / feature_gains.sum()] if feature_gains.any() else []
        )
    assert not nodes
    expected = zip(
        model.encoder.names, np.mean(tree_importances, axis=0).tolist(), strict=True
    )
    assert_rows_equal(
        model.importances(spark).select("feature", "importance"), expected
    )


def test_roc_auc_is_close_to_mllib(planted, model):
    scores_pdf, mllib_scores_pdf = (
        fitted_model.score(planted).toPandas()
        for fitted_model in (model, RetentionModel.fit(planted, SMALL_FOREST))
    )
    assert pairwise_roc_auc(scores_pdf[LABEL], scores_pdf["proba"]) == pytest.approx(
        pairwise_roc_auc(mllib_scores_pdf[LABEL], mllib_scores_pdf["proba"]), abs=0.01
    )


def test_forest_is_independent_of_partitioning_and_block_size(
    planted, model, tallied, monkeypatch
):
    monkeypatch.setattr(tallied_forest, "ROWS_PER_BLOCK", 400)
    assert_rows_equal(
        RetentionModel.fit(planted.repartition(5), SMALL_FOREST).nodes, model.nodes
    )


@pytest.mark.parametrize(("sizes", "proba"), [((30, 0), 1.0), ((0, 30), 0.0)])
def test_single_class_training_set_gives_constant_model(spark, tallied, sizes, proba):
    model = RetentionModel.fit(make_labelled_profiles(spark, *sizes), SMALL_FOREST)
    assert model.score(make_labelled_profiles(spark, 1, 0)).first().proba == proba
    assert {row.importance for row in model.importances(spark).collect()} == {0}


def test_binning_isolates_frequent_value_and_balances_remaining_bins():
    values = np.concatenate([np.zeros(5000), np.arange(1.0, 3101)])
    assert (
        np.bincount(
            np.searchsorted(tallied_forest._compute_bin_edges(values), values)
        ).tolist()
        == [5000] + [100] * 31
    )


def test_histograms_are_exact_and_scan_rows_only_for_numeric_features(monkeypatch):
    rng = np.random.default_rng(0)
    n_numeric = len(NUMERIC_FEATURES)
    indicators, labels = np.divmod(
        np.sort(rng.choice([0, 1, *range(2 * n_numeric, 70)], 3000)), 2
    )
    keys = rng.integers(2**32, size=3000, dtype=np.uint32)
    bins = rng.integers(32, size=(n_numeric, 3000))
    arrays = {
        "labels": labels.astype("u1"),
        "indicators": indicators.astype("i4"),
        "bins": bins.astype("u1"),
    }
    block = tallied_forest._BinnedBlock(
        {name: array.tobytes() for name, array in (arrays | {"keys": keys}).items()}
    )
    binned_features = np.vstack([bins, indicators == np.arange(n_numeric, 60)[:, None]])
    policy = TreeGrowthPolicy(60, (1.0, 1.0), retention.SUBSAMPLING_RATE, 5, 0.0, 8, 0)
    original_bincount = np.bincount
    scanned_row_counts = []

    def bincount_spy(cell_ids, **kwargs):
        scanned_row_counts.append(len(cell_ids))
        return original_bincount(cell_ids, **kwargs)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    for tree_id in range(5):
        nodes = tallied_forest._create_leaves(1)
        nodes["open"] = True
        while nodes["open"].any():
            indices_by_node = {0: np.flatnonzero(policy.drawn(tree_id, keys))}
            for node_id in np.flatnonzero(nodes["feature"] >= 0):
                node = nodes[node_id]
                indices = indices_by_node[node_id]
                left_mask = binned_features[node["feature"], indices] <= node["bin"]
                indices_by_node |= {
                    node["left"]: indices[left_mask],
                    node["left"] + 1: indices[~left_mask],
                }
            candidates = zip(*policy.candidates(tree_id, nodes), strict=True)
            histogram_inputs = [
                (
                    (2 * binned_features[feature] + labels)[indices_by_node[leaf_id]],
                    feature < n_numeric,
                )
                for leaf_id, features in candidates
                for feature in features
            ]
            expected = [
                original_bincount(cell_ids, minlength=64 if is_numeric else 4)
                for cell_ids, is_numeric in histogram_inputs
            ]

            scanned_row_counts.clear()
            histogram = policy.tally(tree_id, nodes, block)
            assert histogram.tolist() == np.concatenate(expected).tolist()
            assert sum(scanned_row_counts) == sum(
                len(cell_ids) for cell_ids, is_numeric in histogram_inputs if is_numeric
            )
            nodes = policy.split(tree_id, nodes, histogram)
