"""Tests for splitting, feature encoding, the random forest and segmentation on synthetic profiles with a known signal."""

from __future__ import annotations

import math
import random
from itertools import product
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from paycohort.models import evaluation, retention, sampling, segments
from paycohort.models.explain import BroadcastForest
from paycohort.models.features import (
    Z_COLUMNS,
    FeatureEncoder,
    Scaling,
    with_cluster_features,
)
from paycohort.models.retention import ForestSettings, RetentionModel
from paycohort.runtime import materialise, get_parallelism, create_small_df
from paycohort.schema import (
    HCP_ID,
    LABEL,
    NUMERIC_FEATURES,
    PROFILES_SCHEMA,
    TRACKED_NATURES,
)
from tests.support import (
    SMALL_FOREST,
    assert_rows_equal,
    get_physical_plan,
    pairwise_roc_auc,
)


def make_profiles(spark, overrides: list[dict]):
    """Build a DataFrame with one profile per dict of column overrides, using defaults for the other columns."""
    defaults = {
        "n_payments": 1,
        "total_amount": 10.0,
        "mean_amount": 10.0,
        "median_amount": 10.0,
        "n_manufacturers": 1,
    }
    defaults |= {
        "n_natures": 1,
        "specialty": "A",
        "state": "WV",
        LABEL: 1,
    } | dict.fromkeys(TRACKED_NATURES, 0.0)
    rows = [
        {HCP_ID: str(i)} | defaults | override for i, override in enumerate(overrides)
    ]
    return create_small_df(
        spark,
        [[row[name] for name in PROFILES_SCHEMA.names] for row in rows],
        PROFILES_SCHEMA,
    )


def make_labelled_profiles(spark, n_retained: int, n_churned: int):
    return make_profiles(spark, [{LABEL: 1}] * n_retained + [{LABEL: 0}] * n_churned)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic profiles where retention increases with payment count, except for dentists, whose labels are random."""
    rng = random.Random(0)

    def generate_profile() -> dict:
        specialty = rng.choice(["Doctors", "Doctors", "Nurses", "Dentists"])
        n_payments = rng.randint(1, 20)
        retention_proba = (
            0.5 if specialty == "Dentists" else 1 / (1 + math.exp((8 - n_payments) / 2))
        )
        median = rng.choice([None, rng.uniform(1, 50)])
        return {
            "specialty": specialty,
            "n_payments": n_payments,
            "median_amount": median,
            LABEL: int(rng.random() < retention_proba),
        }

    return materialise(make_profiles(spark, [generate_profile() for _ in range(1200)]))


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        (
            (80, 20),
            [
                (1, "test", 0.625, 20),
                (0, "test", 2.5, 5),
                (1, "train", 0.625, 60),
                (0, "train", 2.5, 15),
            ],
        ),
        ((2, 2), [(1, "test", 1.5, 1), (1, "train", 1.5, 1), (0, "train", 0.75, 2)]),
        ((1, 1), [(1, "test", None, 1), (0, "train", 0.5, 1)]),
        ((0, 0), []),
    ],
)
def test_stratified_split_sizes_and_class_weights(spark, sizes, expected):
    split_df = sampling.stratified_split(make_labelled_profiles(spark, *sizes))
    assert_rows_equal(
        split_df.groupBy(LABEL, "split", "class_weight").count(), expected
    )


@pytest.mark.parametrize("draw", [sampling.stratified_split, sampling.sample])
def test_sampling_depends_on_seed_but_not_partitioning(
    spark, spread_out, planted, draw
):
    assert_rows_equal(draw(planted.repartition(7)), draw(planted.coalesce(1)))
    assert not draw(planted, seed=1).exceptAll(draw(planted)).isEmpty()


def test_sample_has_exact_size_and_is_representative(spark, planted):
    sample_pdf = sampling.sample(planted).toPandas()
    population_pdf = planted.toPandas()
    assert sample_pdf[HCP_ID].nunique() == len(sample_pdf) == 500
    assert sample_pdf[LABEL].mean() == pytest.approx(
        population_pdf[LABEL].mean(), abs=0.06
    )
    assert (
        sample_pdf[HCP_ID] < sorted(population_pdf[HCP_ID])[600]
    ).mean() == pytest.approx(0.5, abs=0.06)
    assert sampling.sample(make_labelled_profiles(spark, 2, 1)).count() == 3


def test_each_class_is_split_into_five_contiguous_folds(spark, spread_out):
    folds = (
        sampling.assign_stratified_folds(make_labelled_profiles(spark, 12, 3))
        .orderBy(HCP_ID)
        .collect()
    )
    assert [row.fold for row in folds if row.retenu] == [
        0,
        0,
        0,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        4,
    ]
    assert [row.fold for row in folds if not row.retenu] == [0, 1, 3]


def test_encoder_groups_infrequent_specialties_and_ignores_unseen_ones(spark):
    train_rows = [{"n_payments": 1, "specialty": "A"}] * 20
    train_rows += [{"n_payments": 3, "specialty": name} for name in "B" * 19 + "C"]
    encoder = FeatureEncoder.fit(make_profiles(spark, train_rows))
    encoded_df = encoder.transform(
        make_profiles(
            spark,
            [
                {"specialty": name, "n_payments": 3, "mean_amount": None}
                for name in "ABCD"
            ],
        )
    )
    assert encoder.names[11:] == ["cat__specialty_A", "cat__specialty_infrequent"]
    expected_numeric = [1.0] + [0.0] * 10
    vectors = [
        row.features.toArray().tolist() for row in encoded_df.orderBy(HCP_ID).collect()
    ]
    assert vectors == [
        expected_numeric + one_hot for one_hot in ([1, 0], [0, 1], [0, 1], [0, 0])
    ]


def test_high_cardinality_specialty_produces_sparse_vectors(spark):
    profiles_df = make_profiles(spark, [{"specialty": str(n)} for n in range(300)])
    vector = (
        FeatureEncoder.fit(profiles_df, min_frequency=1)
        .transform(profiles_df)
        .first()
        .features
    )
    assert (vector.size, len(vector.indices)) == (311, 1)


@pytest.mark.parametrize("n_partitions", [3, 8, 13])
def test_constant_features_scale_to_zero_despite_rounding_error(spark, n_partitions):
    for base_value in (0.1, 7.7, 1234.56):
        constants = {
            name: F.lit(base_value * (n + 1)) for n, name in enumerate(NUMERIC_FEATURES)
        }
        df = materialise(
            spark.range(3907).repartition(n_partitions, "id").withColumns(constants)
        )
        assert Scaling.fit(df).transform(df).select(Z_COLUMNS).first()[:] == (0.0,) * 11


def test_all_null_training_feature_scales_to_zero(spark):
    encoder = FeatureEncoder.fit(make_profiles(spark, [{"mean_amount": None}]))
    assert (
        encoder.transform(make_profiles(spark, [{"mean_amount": 500.0}]))
        .first()
        .z_mean_amount
        == 0
    )


@pytest.mark.parametrize(
    ("cases", "auc", "average_precision"),
    [
        ([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], 0.75, 5 / 6),
        ([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.2), (1, 0.2)], 2 / 3, 34 / 45),
        ([(1, 0.3)], None, 1.0),
        ([(0, 0.3)], None, None),
    ],
)
def test_ranking_metrics(spark, spread_out, cases, auc, average_precision):
    score_counts_df = evaluation.aggregate_by_score(
        spark.createDataFrame(cases, "retenu int, proba double")
    )
    assert_rows_equal(
        evaluation.ranking_metrics(score_counts_df).select(
            "roc_auc", "average_precision"
        ),
        [(auc, average_precision)],
    )


def test_fairness_report_drops_single_class_specialty_without_replacing_it(spark):
    sizes = dict(zip("ABCDEFG", [100, 90, 80, 70, 60, 55, 52], strict=True))
    rows = [
        (name, 1 if name == "C" else i % 2, 0.5)
        for name, size in sizes.items()
        for i in range(size)
    ]
    report_df = evaluation.fairness_report(
        spark.createDataFrame(rows, "specialty string, retenu int, proba double")
    )
    assert_rows_equal(
        report_df.select("specialty", "roc_auc"), [(name, 0.5) for name in "ABDEF"]
    )


def test_baseline_predicts_training_majority_class(spark):
    assert_rows_equal(
        retention.majority_baseline(
            sampling.stratified_split(make_labelled_profiles(spark, 80, 20))
        ),
        [(1, 25, 0.8, 0.5, 0.8)],
    )
    assert_rows_equal(
        retention.majority_baseline(
            sampling.stratified_split(make_labelled_profiles(spark, 20, 80))
        ),
        [(0, 25, 0.8, 0.5, 0.2)],
    )


def test_forest_learns_signal_and_scores_identically_after_reload(
    spark, planted, tmp_path
):
    split_df = sampling.stratified_split(planted)
    model = RetentionModel.fit(split_df.where(sampling.TRAIN), SMALL_FOREST)
    holdout_pdf = model.score(split_df.where(sampling.TEST)).toPandas()
    assert pairwise_roc_auc(holdout_pdf[LABEL], holdout_pdf["proba"]) > 0.78
    assert (holdout_pdf["prediction"] == (holdout_pdf["proba"] >= 0.5)).all()

    importances = model.importances(spark).collect()
    assert importances[0].feature == "num__n_payments"
    assert sum(row.importance for row in importances) == pytest.approx(1)
    model.save(f"{tmp_path}/model")
    assert_rows_equal(
        RetentionModel.load(spark, f"{tmp_path}/model").score(planted),
        model.score(planted),
    )


def test_vectorised_scores_match_mllib_exactly(spark, planted):
    edge_cases = [
        {HCP_ID: "new", "specialty": "Vets"},
        {HCP_ID: "huge", "median_amount": 1e300},
        {HCP_ID: "none", "n_payments": None},
    ]
    model = RetentionModel.fit(planted, SMALL_FOREST)
    profiles_df = planted.unionByName(make_profiles(spark, edge_cases))
    mllib_predictions = (
        model.forest.transform(model.encoder.transform(profiles_df))
        .select(HCP_ID, "lift")
        .collect()
    )
    scores_df = model.score(profiles_df).select(HCP_ID, "proba")
    assert "ArrowEvalPython" in get_physical_plan(scores_df)
    assert dict(scores_df.collect()) == {
        hcp: max(0.0, min(lift + retention.CLASS_PRIOR, 1.0))
        for hcp, lift in mllib_predictions
    }


def test_fit_is_independent_of_partitioning(planted):
    single_partition_df, multi_partition_df = (
        RetentionModel.fit(planted.repartition(n), SMALL_FOREST).score(planted)
        for n in (1, 5)
    )
    assert_rows_equal(single_partition_df, multi_partition_df)


@pytest.mark.parametrize(
    ("sizes", "proba"), [((0, 0), 0.5), ((30, 0), 1.0), ((0, 30), 0.0)]
)
def test_empty_or_single_class_training_set_gives_constant_model(spark, sizes, proba):
    model = RetentionModel.fit(make_labelled_profiles(spark, *sizes), SMALL_FOREST)
    assert model.score(
        make_labelled_profiles(spark, 1, 0)
    ).first().proba == pytest.approx(proba)
    assert {row.importance for row in model.importances(spark).collect()} == {0}


def test_empty_training_set_is_logged_and_fits_no_forest(spark, caplog):
    assert (
        RetentionModel.fit(make_labelled_profiles(spark, 0, 0)).forest is None
        and "no training rows" in caplog.text
    )


@pytest.mark.parametrize("sizes", [(1, 0), (0, 2), (3, 1)])
def test_subsampling_applies_to_tiny_training_sets(spark, sizes):
    """Each tree predicts the class-weighted retention rate of its subsample, or 0.5 if the subsample is empty."""
    expected, rate = 0.0, retention.SUBSAMPLING_RATE
    for sample_counts in product(*(range(size + 1) for size in sizes)):
        sample_proba = (
            math.prod(map(math.comb, sizes, sample_counts))
            * rate ** sum(sample_counts)
            * (1 - rate) ** (sum(sizes) - sum(sample_counts))
        )
        retained_weight, churned_weight = (
            n and n / size for n, size in zip(sample_counts, sizes, strict=True)
        )
        expected += sample_proba * (
            retained_weight / (retained_weight + churned_weight)
            if any(sample_counts)
            else 0.5
        )
    model = RetentionModel.fit(make_labelled_profiles(spark, *sizes))
    proba = model.score(make_labelled_profiles(spark, 1, 0)).first().proba
    assert proba == pytest.approx(expected, abs=0.05)
    assert BroadcastForest.from_model(spark, model).base_value == pytest.approx(proba)


def test_every_leaf_has_at_least_five_training_rows(spark, planted):
    model = RetentionModel.fit(planted, SMALL_FOREST)
    trees = BroadcastForest.from_model(spark, model).trees.value
    feature_matrix = np.array(
        [row.features.toArray() for row in model.encoder.transform(planted).collect()]
    )
    stack = [(root, feature_matrix) for root in trees["roots"]]
    leaf_sizes = []
    while stack:
        node, samples = stack.pop()
        if trees["feature"][node] < 0:
            leaf_sizes.append(len(samples))
        else:
            left_mask = samples[:, trees["feature"][node]] <= trees["threshold"][node]
            stack += [
                (trees["left"][node], samples[left_mask]),
                (trees["right"][node], samples[~left_mask]),
            ]
    assert len(leaf_sizes) > 10 * SMALL_FOREST.n_trees and min(leaf_sizes) >= 5


def test_out_of_fold_scores_detect_random_labels_without_leakage(planted):
    scores_df = retention.out_of_fold_scores(planted, SMALL_FOREST)
    assert_rows_equal(scores_df.select(*planted.columns), planted)
    auc_by_specialty = {
        row.specialty: row.roc_auc
        for row in evaluation.fairness_report(scores_df).collect()
    }
    assert (
        auc_by_specialty["Dentists"] < 0.6
        and min(auc_by_specialty["Doctors"], auc_by_specialty["Nurses"]) > 0.85
    )

    fold_model = RetentionModel.fit(
        scores_df.where("fold <> 2").select(*planted.columns), SMALL_FOREST
    )
    flipped_labels_df = (
        scores_df.where("fold = 2")
        .select(*planted.columns)
        .withColumn(LABEL, 1 - F.col(LABEL))
    )
    assert_rows_equal(
        fold_model.score(flipped_labels_df).select(HCP_ID, "proba"),
        scores_df.where("fold = 2").select(HCP_ID, "proba"),
    )


def test_dedicated_model_is_selected_for_specialty_with_inverted_signal(spark):
    def make_specialty_rows(specialty: str, size: int, is_retained) -> list[dict]:
        return [
            {"specialty": specialty, "n_payments": i % 20, LABEL: int(is_retained(i))}
            for i in range(size)
        ]

    rows = make_specialty_rows(
        "usual", 600, lambda i: i % 20 > 9
    ) + make_specialty_rows("contrary", 80, lambda i: i % 20 < 9)
    split_df = sampling.stratified_split(
        make_profiles(
            spark,
            rows
            + make_specialty_rows("one lost", 60, bool)
            + make_specialty_rows("small", 49, bool),
        )
    )
    stump_settings = ForestSettings(n_trees=25, max_depth=1)
    results = {
        row.specialty: row
        for row in retention.compare_dedicated_models(
            split_df, stump_settings
        ).collect()
    }
    assert set(results) == {"usual", "contrary", "one lost"}
    assert (
        results["contrary"].shared_auc < 0.2
        and results["contrary"].dedicated_auc > 0.9
        and results["contrary"].use_dedicated
    )
    assert results["one lost"][-3:] == (None, None, False)


def test_segmentation_recovers_known_clusters_ordered_by_spend(spark):
    rng = random.Random(1)
    rows = [
        {
            "n_payments": 6 ** (i % 4),
            "total_amount": 20.0 ** (i % 4) * rng.uniform(9, 11),
        }
        for i in range(200)
    ]
    assignments_pdf = (
        segments.assign_segments(make_profiles(spark, rows))
        .toPandas()
        .set_index(HCP_ID)
    )
    assert (assignments_pdf["segment"] == assignments_pdf.index.astype(int) % 4).all()

    features_pdf = (
        with_cluster_features(make_profiles(spark, rows))
        .toPandas()
        .set_index(HCP_ID)
        .loc[assignments_pdf.index, Z_COLUMNS]
    )
    expected_squared_distances = (
        (
            features_pdf
            - features_pdf.groupby(assignments_pdf["segment"]).transform("mean")
        )
        ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(
        assignments_pdf["squared_distance"], expected_squared_distances, atol=1e-9
    )


def test_fewer_distinct_profiles_than_segments(spark, caplog):
    edge_cases = [{"total_amount": -7.0, "mean_amount": None}] * 2 + [{LABEL: 0}, {}]
    summary_df = segments.segment_summary(
        segments.assign_segments(make_profiles(spark, edge_cases))
    )
    assert_rows_equal(
        summary_df, [(0, 2, -7.0, 1.0, 1.0, 1.0), (1, 2, 10.0, 1.0, 1.0, 0.5)]
    )
    assert "2 profiles have a value of -1 or less" in caplog.text


def test_kmeans_restarts_reuse_vectors_and_distances_support_codegen(
    spark, monkeypatch
):
    original_fit, plans = segments.KMeans.fit, []

    def record_plan_and_fit(estimator, vectors_df):
        plans.append(vectors_df._jdf.queryExecution().executedPlan().toString())
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(segments.KMeans, "fit", record_plan_and_fit)
    profiles_df = make_profiles(
        spark, [{"n_payments": 1 + n % 9} for n in range(40)]
    ).repartition(2)
    assignments_df = segments.assign_segments(profiles_df, starts=2)
    assert len(plans) == 2 and not any("UDF" in plan for plan in plans)
    assert "lambdafunction" not in get_physical_plan(assignments_df)
    assert_rows_equal(
        assignments_df.select("segment").distinct(), [(0,), (1,), (2,), (3,)]
    )


def test_kmeans_restarts_run_concurrently_on_many_partitions_and_match_sequential_fit(
    spark, monkeypatch
):
    monkeypatch.setattr(segments, "_ROWS_PER_PARTITION", 5)
    profiles_df = make_profiles(
        spark, [{"n_payments": 1 + n % 13} for n in range(20 * get_parallelism(spark))]
    )
    with monkeypatch.context() as patch:
        patch.setattr(segments, "fits_at_once", lambda *_: 1)
        sequential_model = segments.Segmentation.fit(profiles_df, starts=3)
    original_fit = segments.KMeans.fit
    start_barrier = Barrier(3, timeout=10)

    def fit_after_barrier(estimator, vectors_df):
        start_barrier.wait()
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(segments.KMeans, "fit", fit_after_barrier)
    np.testing.assert_allclose(
        segments.Segmentation.fit(profiles_df, starts=3).centres,
        sequential_model.centres,
        atol=1e-12,
    )
