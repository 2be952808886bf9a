"""End-to-end tests for the modelling jobs, covering holdout performance and consistency between jobs."""

from __future__ import annotations

import inspect

import numpy as np
import pandas as pd
import pytest

from paycohort.models import tree_arrays
from paycohort.plans import modeling
from paycohort.plans.catalogue import discover_jobs
from paycohort.plans.inputs import get_source_fingerprint, make_study_label
from paycohort.schema import SchemaError
from paycohort.sources.warehouse import Warehouse
from tests.support import SMALL_FOREST, assert_rows_equal, create_data_dir, payment


def test_model_trained_on_one_state_is_evaluated_on_every_state(spark, tmp_path):
    def make_cohort_payments(
        state: str | None, n_hcps: int, retained_amount: str
    ) -> list[tuple]:
        base_year_payments = [
            payment(f"{state}{i}", retained_amount if i % 2 else "50.00", state=state)
            for i in range(n_hcps)
        ]
        return base_year_payments + [
            payment(f"{state}{i}", year="2023") for i in range(1, n_hcps, 2)
        ]

    payments = (
        make_cohort_payments("WV", 80, "900.00")
        + make_cohort_payments("wv", 4, "900.00")
        + make_cohort_payments("", 1, "")
        + make_cohort_payments(None, 2, "900.00")
    )
    data_dir = create_data_dir(
        tmp_path, payments_raw=payments + make_cohort_payments("CA", 4, "50.00")
    )
    assert_rows_equal(
        modeling.revalidate_by_state(spark, data_dir, forest=SMALL_FOREST),
        [
            ("WV", 80, 0.5, 20, 1.0, 1.0, 0.0),
            ("wv", 4, 0.5, 4, 1.0, 1.0, 0.0),
            ("CA", 4, 0.5, 4, 0.5, 0.5, -0.5),
            ("", 1, 0.0, 1, None, None, None),
        ],
    )
    untrained_metrics = modeling.revalidate_by_state(
        spark, data_dir, "TX", forest=SMALL_FOREST
    ).collect()
    assert [(row.n_cases - row.n_hcps, *row[4:]) for row in untrained_metrics] == [
        (0, None, None, None)
    ] * 4


def test_modeling_run_validates_stored_profile_schema(spark, tmp_path):
    label = make_study_label(
        get_source_fingerprint(spark, create_data_dir(tmp_path)), 2022, 2023
    )
    Warehouse(spark, tmp_path).table("hcp_features").replace(spark.range(1), label)
    with pytest.raises(SchemaError, match="n_payments"):
        modeling.modeling_run(spark, tmp_path, tmp_path)


@pytest.mark.parametrize("n_hcps", [0, 1])
@pytest.mark.parametrize(
    "name",
    [
        "retention_scores",
        "out_of_fold_scores",
        "segments",
        "dashboard_refresh",
        "score_next_cohort",
    ],
)
def test_jobs_handle_zero_or_one_hcp(spark, tmp_path, name, n_hcps):
    data_dir = create_data_dir(
        tmp_path, payments_raw=[payment(amount=None), payment(year="2023")] * n_hcps
    )
    job = discover_jobs()[name]
    options = (
        {"forest": SMALL_FOREST}
        if "forest" in inspect.signature(job).parameters
        else {}
    )
    assert len(job(spark, data_dir, **options).collect()) == n_hcps


def test_modeling_run_and_comparison_jobs_handle_empty_profiles(spark, tmp_path):
    data_dir = create_data_dir(tmp_path)
    summary = modeling.modeling_run(spark, data_dir, forest=SMALL_FOREST).first()
    assert (
        summary.n_profiles,
        summary.n_test,
        summary.roc_auc,
        summary.n_fairness_groups,
    ) == (0, 0, None, 0)
    assert modeling.specialty_models(spark, data_dir, forest=SMALL_FOREST).isEmpty()
    assert modeling.segment_migration(
        spark, create_data_dir(tmp_path, payments_raw=[payment(year="2023")])
    ).isEmpty()


def test_scoring_evaluates_splits_shared_across_trees_once(monkeypatch):
    splits = [(0, 0.5, 1, 2), (2, 0.5, 3, 4)] + [(None,) * 4] * 3
    columns = ["node", "feature", "threshold", "left_child", "right_child"]
    nodes = pd.DataFrame(
        [(node, *split) for node, split in enumerate(splits)] * 20, columns=columns
    ).assign(weight=1.0)
    trees = tree_arrays.TreeArrays.of(nodes, nodes["node"] / 8)
    original_packbits, calls = np.packbits, []

    def packbits_spy(right_mask):
        calls.append(right_mask)
        return original_packbits(right_mask)

    monkeypatch.setattr(np, "packbits", packbits_spy)
    scores = trees.predictions(
        np.array([[0.6, 0.5, 0.5] * 3]), np.array([2, -1, 2] * 3)
    )
    assert scores.tolist() == [2 / 8, 3 / 8, 4 / 8] * 3 and len(calls) == 2
