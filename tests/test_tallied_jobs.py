"""Tests for the modelling jobs using the histogram-based forest for large training sets. All payments are synthetic."""

from __future__ import annotations

import pytest

from paycohort.models import retention
from paycohort.plans import modeling
from paycohort.schema import HCP_ID, LABEL
from tests.support import (
    SMALL_FOREST,
    assert_rows_equal,
    create_data_dir,
    payment,
    settings,
)
from tests.test_models import make_profiles


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch):
    """Create payments for 200 HCPs where the higher-paid half is retained, and disable the MLlib estimator."""
    monkeypatch.delattr(retention, "_ForestLearner")
    payments = [payment(str(n), "900.00" if n % 2 else "50.00") for n in range(200)]
    payments += [
        payment(str(n), "900.00" if n % 4 == 1 else "50.00", "2023")
        for n in range(1, 200, 2)
    ]
    with settings(spark, {retention.MLLIB_ROWS_SETTING: "0"}):
        yield create_data_dir(tmp_path / "data", payments_raw=payments)


def test_every_fold_is_scored_and_large_folds_can_fit_concurrently(spark, data_dir):
    scores_df = modeling.out_of_fold_scores(spark, data_dir, forest=SMALL_FOREST)
    assert_rows_equal(
        scores_df.selectExpr(HCP_ID, LABEL, "int(proba >= 0.5)"),
        [(str(n), n % 2, n % 2) for n in range(200)],
    )
    assert (
        retention._max_concurrent_fits(spark.range(10**8))
        == retention._max_concurrent_fits(spark.range(10**5))
        > 1
    )


def test_fairness_is_evaluated_on_all_hcps(spark, data_dir):
    assert_rows_equal(
        modeling.fairness_check(spark, data_dir, forest=SMALL_FOREST),
        [("Doctors", 200, 0.5, 1.0)],
    )


def test_shap_values_are_additive_and_nonzero_only_for_amount_features(
    spark, data_dir, tmp_path
):
    summary = modeling.shap_summary(
        spark, data_dir, tmp_path / "out", forest=SMALL_FOREST
    ).collect()
    amount_features = {"num__total_amount", "num__mean_amount", "num__median_amount"}
    assert {row.feature for row in summary if row.mean_abs_shap} == amount_features
    assert all(
        row.n_profiles == 200 and row.max_additivity_error < 1e-12 for row in summary
    )


def test_shared_and_dedicated_forests_are_both_evaluated(spark, data_dir):
    comparison_df = modeling.specialty_models(spark, data_dir, forest=SMALL_FOREST)
    assert_rows_equal(comparison_df, [("Doctors", 200, 0.5, 50, 1.0, 1.0, False)])


def test_each_dedicated_forest_scans_profiles_once(spark):
    profiles_df = make_profiles(
        spark,
        [
            {"specialty": "ABC"[n % 3], "n_payments": n % 2, LABEL: n % 2}
            for n in range(300)
        ],
    )
    split_df = profiles_df.selectExpr(
        "*", f"IF(int({HCP_ID}) < 240, 'train', 'test') AS split"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with settings(spark, {retention.MLLIB_ROWS_SETTING: "0"}):
        comparison_df = retention.compare_dedicated_models(
            split_df.mapInArrow(count_rows, split_df.schema), SMALL_FOREST
        )
    assert_rows_equal(
        comparison_df, [(name, 100, 0.5, 20, 1.0, 1.0, False) for name in "ABC"]
    )
    # Allow four scans to select and count the specialties, six for the shared forest, and one per dedicated forest.
    assert 0 < rows_read.value <= (4 + 6 + 3) * 300


def test_reloaded_forest_matches_in_memory_forest_on_next_cohort(
    spark, data_dir, tmp_path
):
    scores_df = modeling.score_next_cohort(
        spark, data_dir, tmp_path / "out", forest=SMALL_FOREST
    )
    assert_rows_equal(
        scores_df.select(HCP_ID, "prediction"),
        [(str(n), int(n % 4 == 1)) for n in range(1, 200, 2)],
    )
    cohort_df, next_cohort_df = modeling.load_consecutive_cohorts(spark, data_dir, 2022)
    expected_df = retention.RetentionModel.fit(cohort_df, SMALL_FOREST).score(
        next_cohort_df
    )
    assert_rows_equal(
        scores_df.select(HCP_ID, "proba"), expected_df.select(HCP_ID, "proba")
    )


def test_dashboard_reports_roc_auc_and_feature_importances(spark, data_dir, tmp_path):
    dashboard_df = modeling.dashboard_refresh(
        spark, data_dir, tmp_path / "out", forest=SMALL_FOREST
    )
    assert_rows_equal(
        dashboard_df.select("segment_hcps", "segment_retention", "roc_auc"),
        [(100, 0.0, 1.0), (100, 1.0, 1.0)],
    )
    importances = spark.read.parquet(
        f"{tmp_path}/out/dashboard_importances/*"
    ).collect()
    assert sum(
        row.importance for row in importances if row.feature.endswith("_amount")
    ) == pytest.approx(1)
