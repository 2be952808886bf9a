"""Jobs for externally trained models, provided as logged scores or as a forest stored in a table.

For logged scores, the latest valid score per model and cohort HCP is evaluated against whether
that HCP was paid in the following year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycohort.models import evaluation, explain
from paycohort.operators import churn
from paycohort.operators.cohorts import build_retention_labels
from paycohort.plans.inputs import (
    read_cleaned_payments,
    read_payments_with_id,
    load_profiles,
)
from paycohort.runtime import materialise, run_concurrently
from paycohort.schema import HCP_ID, LABEL, PROFILE_YEAR, SPECIALTY, YEAR
from paycohort.sources.tables import read_table
from paycohort.sources.warehouse import Warehouse

MODEL_KEYS = ["model_name"]


def ranking_metrics(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Compute ROC AUC and average precision for each external model, without binning.

    `baseline_auc` and `prevalence` are the corresponding no-skill baselines.
    """
    return evaluation.ranking_metrics(
        _compute_score_levels(spark, data_dir, year), MODEL_KEYS
    )


def classification_report(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Compute classification metrics for each external model, predicting retained for scores >= 0.5.

    Returns four rows per model: `lost`, `retained`, and their `macro` and `weighted` averages.
    """
    return evaluation.classification_report(
        _load_labelled_scores(spark, data_dir, year), MODEL_KEYS
    )


def roc_curve(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Compute each external model's false and true positive rates at every distinct score."""
    return evaluation.roc_curve(
        _compute_score_levels(spark, data_dir, year), MODEL_KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR) -> DataFrame:
    """Compute each external model's precision and recall at every distinct score, for threshold selection."""
    return evaluation.pr_curve(_compute_score_levels(spark, data_dir, year), MODEL_KEYS)


def fairness_by_specialty(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Compute ROC AUC per external model and major specialty to find where each model underperforms."""
    return evaluation.fairness_report(
        _load_scores_with_specialty(spark, data_dir, year), MODEL_KEYS
    )


def score_confidence(
    spark: SparkSession,
    data_dir: str,
    year: int = PROFILE_YEAR,
    min_roc_auc: float = 0.7,
) -> DataFrame:
    """Flag logged scores as low confidence unless the model is shown to meet `min_roc_auc` in the HCP's specialty."""
    return evaluation.flag_low_confidence(
        _load_scores_with_specialty(spark, data_dir, year), MODEL_KEYS, min_roc_auc
    ).drop(LABEL)


def stored_forest_scores(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Score each HCP with the pretrained forest in `forest_trees`, averaging leaf values across trees."""
    forest, profiles = _load_forest_and_profiles(spark, data_dir, year)
    return forest.score(profiles, forest.unscaled_vector()).select(
        HCP_ID, "proba", "prediction"
    )


def stored_forest_shap(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Compute SHAP values for the stored forest, one row per HCP and feature.

    An HCP's score equals `base_value` plus the sum of their `shap_value`s.
    """
    forest, profiles = _load_forest_and_profiles(spark, data_dir, year)
    return forest.explain(profiles, forest.unscaled_vector())


def stored_forest_rankings(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Rank the stored forest's features by impurity importance and by SHAP value. The rankings should agree."""
    forest, profiles = _load_forest_and_profiles(spark, data_dir, year)
    importances = explain.impurity_importances(
        read_table(spark, data_dir, "forest_trees")
    )
    shap_df = forest.explain(profiles, forest.unscaled_vector())
    return explain.compare_rankings(importances, shap_df, len(forest.features))


def spend_at_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROFILE_YEAR,
) -> DataFrame:
    """Write an outreach plan, without HCP ids, of spend on HCPs that the stored forest predicts will churn.

    Returns one row per manufacturer and specialty. `priority` 1 marks each manufacturer's largest `amount_at_risk`.
    """
    forest, profiles = _load_forest_and_profiles(spark, data_dir, year)
    payments = read_cleaned_payments(spark, data_dir).filter(F.col(YEAR) == year)
    outreach_plan = churn.spend_at_risk(
        payments, forest.score(profiles, forest.unscaled_vector())
    )
    return Warehouse(spark, output_dir).replace("spend_at_risk", outreach_plan)


def _load_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_latest_scores(read_table(spark, data_dir, "model_scores"))


def _load_labelled_scores(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Join the latest logged scores to the retention labels of HCPs paid in `year`."""
    payments, _ = read_payments_with_id(spark, data_dir)
    return _load_latest_scores(spark, data_dir).join(
        build_retention_labels(payments, year, year + 1), HCP_ID
    )


def _load_scores_with_specialty(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    scored_profiles = _load_latest_scores(spark, data_dir).join(
        load_profiles(spark, data_dir, year), HCP_ID
    )
    return materialise(
        scored_profiles.select(*MODEL_KEYS, HCP_ID, SPECIALTY, LABEL, "proba")
    )


def _compute_score_levels(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return evaluation.aggregate_by_score(
        _load_labelled_scores(spark, data_dir, year), MODEL_KEYS
    )


def _load_forest_and_profiles(spark: SparkSession, data_dir: str, year: int) -> list:
    return run_concurrently(
        lambda: explain.BroadcastForest.from_table(
            read_table(spark, data_dir, "forest_trees")
        ),
        lambda: load_profiles(spark, data_dir, year),
    )
