"""Jobs that train, apply and explain the retention model, and that segment HCPs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycohort.models import evaluation, explain, features, retention, sampling
from paycohort.models import segments as segmentation
from paycohort.models.retention import DEFAULT_FOREST, ForestSettings, RetentionModel
from paycohort.models.sampling import TEST, TRAIN
from paycohort.operators.frames import combine_summaries
from paycohort.operators.profiles import engagement_kpis
from paycohort.plans.inputs import (
    profile_table,
    load_profiles,
    get_source_fingerprint,
    make_study_label,
    load_consecutive_cohorts,
)
from paycohort.runtime import materialise, run_concurrently
from paycohort.schema import HCP_ID, LABEL, PROFILE_YEAR, SPECIALTY, YEAR
from paycohort.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def stratified_split(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Return the stratified train/test split shared by all model jobs, with 25% of profiles in `test`.

    `class_weight` is the training weight of the row's class.
    """
    return _split_profiles(spark, data_dir, year).select(
        HCP_ID, LABEL, "split", "class_weight"
    )


def sample_profiles(
    spark: SparkSession,
    data_dir: str,
    year: int = PROFILE_YEAR,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Sample profiles for manual inspection. The sample is deterministic for a given `seed`."""
    return sampling.sample(load_profiles(spark, data_dir, year), size, seed)


def feature_matrix(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Return the classifier features (z-scores and one-hot specialty) for profiles in `year` and `year + 1`.

    The encoder is fitted on `year` only. Rare specialties share one indicator, and unseen ones have none.
    """
    cohort, next_cohort = load_consecutive_cohorts(spark, data_dir, year)
    encoder = features.FeatureEncoder.fit(cohort)
    encoded = encoder.transform(cohort.unionByName(next_cohort))
    n_features = F.lit(len(encoder.names)).alias("n_features")
    return encoded.select(
        HCP_ID,
        YEAR,
        *features.Z_COLUMNS,
        "specialty_position",
        "specialty_feature",
        n_features,
    )


def cluster_features(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Return the clustering features: eleven z-scores per profile, with counts and amounts log-transformed first."""
    return features.with_cluster_features(
        materialise(load_profiles(spark, data_dir, year))
    ).select(HCP_ID, *features.Z_COLUMNS)


def majority_baseline(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Evaluate the majority-class baseline that any retention model should outperform."""
    return retention.majority_baseline(_split_profiles(spark, data_dir, year))


def retention_scores(
    spark: SparkSession,
    data_dir: str,
    year: int = PROFILE_YEAR,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Predict each HCP's retention probability, `proba`, with a random forest fitted on the `train` rows.

    Use only the `test` rows to evaluate the model.
    """
    split = _split_profiles(spark, data_dir, year)
    model = RetentionModel.fit(split.filter(TRAIN), forest)
    return model.score(split).select(HCP_ID, LABEL, "split", "proba", "prediction")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    year: int = PROFILE_YEAR,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Return the retention model's feature importances, one row per encoded feature, summing to 1."""
    return RetentionModel.fit(
        _split_profiles(spark, data_dir, year).filter(TRAIN), forest
    ).importances(spark)


def shap_values(
    spark: SparkSession,
    data_dir: str,
    year: int = PROFILE_YEAR,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train the retention model and compute the SHAP value for each HCP and feature."""
    split = _split_profiles(spark, data_dir, year)
    return explain.explain_model(RetentionModel.fit(split.filter(TRAIN), forest), split)


def shap_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROFILE_YEAR,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Return the top ten features by mean absolute SHAP value across all HCPs.

    Per-HCP values are written to `shap_values`. Use `max_additivity_error` to verify that they sum to
    the scores.
    """
    split = _split_profiles(spark, data_dir, year)
    return _explain_model(
        RetentionModel.fit(split.filter(TRAIN), forest),
        split,
        Warehouse(spark, output_dir),
    )


def out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    year: int = PROFILE_YEAR,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compute out-of-fold scores for all HCPs using five-fold cross-validation."""
    scores = retention.out_of_fold_scores(load_profiles(spark, data_dir, year), forest)
    return scores.select(HCP_ID, SPECIALTY, LABEL, "fold", "proba")


def fairness_check(
    spark: SparkSession,
    data_dir: str,
    year: int = PROFILE_YEAR,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compute out-of-fold ROC AUC per major specialty to find where the retention model underperforms.

    A major specialty is one of the six largest that also has at least 50 HCPs and both classes.
    """
    return evaluation.fairness_report(out_of_fold_scores(spark, data_dir, year, forest))


def specialty_models(
    spark: SparkSession,
    data_dir: str,
    year: int = PROFILE_YEAR,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Check whether specialty-specific models outperform the shared model.

    Returns one row per major specialty with the test ROC AUC of the shared and the dedicated model.
    """
    return retention.compare_dedicated_models(
        _split_profiles(spark, data_dir, year), forest
    )


def segments(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR, k: int = 4
) -> DataFrame:
    """Assign each HCP a k-means `segment`, numbered in ascending order of mean spend."""
    return _segment_profiles(spark, data_dir, year, k).select(
        HCP_ID, "total_amount", "segment", "squared_distance"
    )


def segment_summary(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR, k: int = 4
) -> DataFrame:
    """Return each segment's size, retention rate, and mean spend, payment count and manufacturer count."""
    return segmentation.segment_summary(_segment_profiles(spark, data_dir, year, k))


def segment_migration(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR, k: int = 4
) -> DataFrame:
    """Compute HCP and spend transitions from `year` to `year + 1`, using segments fitted on `year`.

    Returns one row per observed segment pair. Segment -1 marks HCPs absent in that year (churned or new).
    """
    return segmentation.compute_segment_migration(
        *load_consecutive_cohorts(spark, data_dir, year), year, k
    )


def revalidate_by_state(
    spark: SparkSession,
    data_dir: str,
    home_state: str = "WV",
    year: int = PROFILE_YEAR,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train on `home_state` and return each state's ROC AUC and its `auc_gap` relative to the home state.

    The home state is evaluated on its test rows. No state is evaluated unless the training set has both classes.
    """
    return retention.revalidate_by_state(
        materialise(load_profiles(spark, data_dir, year)), home_state, forest
    )


def score_next_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROFILE_YEAR,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit the model on all of `year`, save and reload it, then score the next year as in production.

    Returns the written scores. Metrics for rows with known labels are written to `next_cohort_metrics`.
    """
    warehouse = Warehouse(spark, output_dir)
    cohort, next_cohort = load_consecutive_cohorts(spark, data_dir, year)
    model_path = warehouse.table("retention_model").publish(
        RetentionModel.fit(cohort, forest).save
    )

    predictions = RetentionModel.load(spark, model_path).transform(next_cohort)
    is_unseen_specialty = F.col("specialty_position").isNull().alias("unseen_specialty")
    scores = warehouse.replace(
        "next_cohort_scores",
        predictions.select(
            HCP_ID, SPECIALTY, is_unseen_specialty, LABEL, "proba", "prediction"
        ),
    )

    score_counts = evaluation.aggregate_by_score(
        scores.filter(F.col(LABEL).isNotNull())
    )
    metrics = warehouse.replace(
        "next_cohort_metrics", evaluation.ranking_metrics(score_counts)
    )
    log.info("ROC area on the cohort of %d: %s", year + 1, metrics.first().roc_auc)
    return scores


def modeling_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
    year: int = PROFILE_YEAR,
) -> DataFrame:
    """Train, evaluate and explain the retention model, segment HCPs and check fairness; return summary metrics.

    Uses the profile table in `output_dir`, rebuilding it first unless a preparation job has already
    written it for the same input and years.
    """
    warehouse = Warehouse(spark, output_dir)
    table = profile_table(warehouse)
    version_label = make_study_label(
        get_source_fingerprint(spark, data_dir), year, year + 1
    )
    if not table.is_at(version_label):
        table.replace(load_profiles(spark, data_dir, year), version_label)
    profiles = table.read()

    holdout_summary, fairness, _ = run_concurrently(
        lambda: _run_holdout_evaluation(profiles, forest, warehouse),
        lambda: warehouse.replace(
            "fairness",
            evaluation.fairness_report(retention.out_of_fold_scores(profiles, forest)),
        ),
        lambda: warehouse.replace(
            "segment_summary",
            segmentation.segment_summary(segmentation.assign_segments(profiles)),
        ),
    )
    return combine_summaries(
        holdout_summary,
        fairness.agg(F.count("*").cast("int").alias("n_fairness_groups")),
    )


def _run_holdout_evaluation(
    profiles: DataFrame, forest: ForestSettings, warehouse: Warehouse
) -> DataFrame:
    """Fit on the training split, write the evaluation and explainability tables, and return a one-row summary."""
    split = sampling.stratified_split(profiles)
    model = RetentionModel.fit(split.filter(TRAIN), forest)
    scores = warehouse.replace(
        "test_scores",
        model.score(split.filter(TEST)).select(HCP_ID, LABEL, "proba", "prediction"),
    )
    score_counts = evaluation.aggregate_by_score(scores)
    outputs = warehouse.replace_all(
        {
            "shap_summary": lambda: _explain_model(model, split, warehouse),
            "test_metrics": lambda: evaluation.ranking_metrics(score_counts),
            "classification_report": lambda: evaluation.classification_report(scores),
            "roc_curve": lambda: evaluation.roc_curve(score_counts),
            "pr_curve": lambda: evaluation.pr_curve(score_counts),
            "feature_importance": lambda: model.importances(warehouse.spark).filter(
                "position <= 12"
            ),
        }
    )
    return combine_summaries(
        split.agg(
            F.count("*").alias("n_profiles"),
            F.avg(LABEL).alias("base_rate"),
            F.count_if(F.expr(TRAIN)).alias("n_train"),
            F.count_if(F.expr(TEST)).alias("n_test"),
        ),
        outputs["test_metrics"].select(
            F.col("prevalence").alias("test_prevalence"),
            "baseline_auc",
            "roc_auc",
            "average_precision",
        ),
        outputs["classification_report"]
        .filter("row_label = 'macro'")
        .select("accuracy"),
        outputs["feature_importance"]
        .filter("position = 1")
        .select(F.col("feature").alias("top_feature")),
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROFILE_YEAR,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Overwrite the four `dashboard_` tables: KPIs, segments, test ROC AUC and top ten feature importances.

    Returns one row per segment, with the KPIs and ROC AUC repeated on each.
    """
    warehouse = Warehouse(spark, output_dir)
    profiles = materialise(load_profiles(spark, data_dir, year))

    def build_segment_summary() -> DataFrame:
        return segmentation.segment_summary(
            segmentation.assign_segments(profiles)
        ).select(
            "segment",
            F.col("n_hcps").alias("segment_hcps"),
            F.col("mean_total_amount").alias("segment_mean_amount"),
            F.col("mean_payments").alias("segment_mean_payments"),
            F.col("retention_rate").alias("segment_retention"),
        )

    def train_and_evaluate() -> DataFrame:
        split = sampling.stratified_split(profiles)
        model = RetentionModel.fit(split.filter(TRAIN), forest)
        warehouse.replace(
            "dashboard_importances", model.importances(spark).filter("position <= 10")
        )
        return evaluation.ranking_metrics(
            evaluation.aggregate_by_score(model.score(split.filter(TEST)))
        ).select("roc_auc")

    outputs = warehouse.replace_all(
        {
            "dashboard_kpis": lambda: engagement_kpis(profiles),
            "dashboard_segments": build_segment_summary,
            "dashboard_model": train_and_evaluate,
        }
    )
    overall_metrics = (
        combine_summaries(outputs["dashboard_kpis"], outputs["dashboard_model"])
        .select(F.struct("*"))
        .scalar()
    )
    segment_metrics = outputs["dashboard_segments"]
    return segment_metrics.withColumn("headline", overall_metrics).select(
        *segment_metrics.columns, "headline.*"
    )


def _split_profiles(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return sampling.stratified_split(materialise(load_profiles(spark, data_dir, year)))


def _segment_profiles(
    spark: SparkSession, data_dir: str, year: int, k: int
) -> DataFrame:
    return segmentation.assign_segments(
        materialise(load_profiles(spark, data_dir, year)), k
    )


def _explain_model(
    model: RetentionModel, profiles: DataFrame, warehouse: Warehouse
) -> DataFrame:
    shap_df = warehouse.replace("shap_values", explain.explain_model(model, profiles))
    return explain.shap_summary(shap_df, model.score(profiles))
