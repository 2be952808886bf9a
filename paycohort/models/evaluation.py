"""Exact evaluation metrics for retention scores, for one or more models.

Inputs have the label `retenu` and the score `proba`; `by` lists the grouping columns that identify
a model or group. MLlib's evaluators bin the scores, interpolate the precision-recall curve and
evaluate one model at a time, so the metrics are computed here from cumulative counts instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.functions.money import ratio
from paycohort.operators.ordering import add_running_totals, top_k
from paycohort.operators.skew import broadcast_if_small
from paycohort.runtime import materialise
from paycohort.schema import HCP_ID, LABEL, SPECIALTY

THRESHOLD = 0.5
MAIN_SPECIALTIES, MIN_GROUP_SIZE = 6, 50


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add `prediction`. A score of exactly 0.5 is classified as retained, whereas MLlib would predict lost."""
    return scores.withColumn("prediction", (F.col("proba") >= THRESHOLD).cast("int"))


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest probability for each model and HCP, ignoring scores outside [0, 1]."""
    valid_scores = score_log.filter(
        F.col("proba").between(0, 1) & F.col(HCP_ID).isNotNull()
    )
    return valid_scores.groupBy("model_name", HCP_ID).agg(
        F.max_by("proba", F.struct("scored_at", "score_id")).alias("proba")
    )


def aggregate_by_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `retained` and `lost` per distinct score, with overall totals and running totals by descending score."""
    score_counts = scores.groupBy(*by, "proba").agg(
        F.count_if(F.col(LABEL) == 1).alias("retained"),
        F.count_if(F.col(LABEL) == 0).alias("lost"),
    )
    measures = {
        "retained": F.col("retained"),
        "lost": F.col("lost"),
        "levels": F.lit(1),
    }
    return add_running_totals(score_counts, [F.desc("proba")], measures, by)


def ranking_metrics(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC (ties count half), step-wise average precision and baselines from `aggregate_by_score`."""
    retained, lost = F.col("retained"), F.col("lost")
    n_retained, n_lost = F.sum(retained), F.sum(lost)
    concordant_pairs = F.sum(lost * (F.col("running_retained") - retained / 2))
    return score_counts.groupBy(*by).agg(
        (n_retained + n_lost).alias("n_cases"),
        n_retained.alias("n_retained"),
        ratio(n_retained, n_retained + n_lost).alias("prevalence"),
        ratio(concordant_pairs, n_retained.cast("double") * n_lost).alias("roc_auc"),
        F.when((n_retained > 0) & (n_lost > 0), 0.5).alias("baseline_auc"),
        ratio(F.sum(retained * _precision()), n_retained).alias("average_precision"),
    )


def roc_curve(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the ROC curve from `aggregate_by_score`: point 0 at the origin, then one point per distinct score."""
    return _build_curve(
        score_counts,
        by,
        false_positive_rate=(0.0, _cumulative_share("lost")),
        true_positive_rate=(0.0, _cumulative_share("retained")),
    )


def pr_curve(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the PR curve from `aggregate_by_score`: point 0 (recall 0, precision 1), then one per distinct score."""
    return _build_curve(
        score_counts,
        by,
        recall=(0.0, _cumulative_share("retained")),
        precision=(1.0, _precision()),
    )


def _cumulative_share(outcome: str) -> Column:
    return ratio(f"running_{outcome}", f"overall_{outcome}")


def _precision() -> Column:
    return ratio("running_retained", F.col("running_retained") + F.col("running_lost"))


def _build_curve(
    score_counts: DataFrame, by: Sequence[str], **axes: tuple[float, Column]
) -> DataFrame:
    """Build curve points from an (initial value, expression) pair per axis. The top score also emits point 0."""
    score_rank = F.col("running_levels")
    points = score_counts.withColumn(
        "point",
        F.explode(
            F.sequence(F.when(score_rank > 1, score_rank).otherwise(0), score_rank)
        ),
    )
    has_threshold = F.col("point") > 0
    axis_columns = [
        F.when(has_threshold, value).otherwise(start).alias(name)
        for name, (start, value) in axes.items()
    ]
    return points.select(
        *by,
        "point",
        F.when(has_threshold, F.col("proba")).alias("threshold"),
        *axis_columns,
    )


def classification_report(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for `lost` and `retained`, plus their `macro` and `weighted` averages."""
    actual = F.col(LABEL)
    prediction = F.col("prediction")

    def build_class_counts(name: str, label: int) -> Column:
        return F.struct(
            F.lit(name).alias("outcome"),
            F.count_if(actual == label).alias("support"),
            F.count_if(prediction == label).alias("n_predicted"),
            F.count_if((actual == label) & (prediction == label)).alias("n_correct"),
        )

    class_counts = (
        with_prediction(scores)
        .groupBy(*by)
        .agg(
            F.avg((actual == prediction).cast("int")).alias("accuracy"),
            F.array(
                build_class_counts("lost", 0), build_class_counts("retained", 1)
            ).alias("classes"),
        )
        .filter(F.col("accuracy").isNotNull())
        .select(*by, "accuracy", F.inline("classes"))
    )
    # Explode each class into its own row and both averages, so every report row is a weighted mean of its classes.
    exploded = class_counts.withColumn(
        "row_label", F.explode(F.array("outcome", F.lit("macro"), F.lit("weighted")))
    )
    weight = F.when(F.col("row_label") == "weighted", F.col("support")).otherwise(1)
    metrics = {
        "precision": ratio("n_correct", "n_predicted"),
        "recall": ratio("n_correct", "support"),
        "f1": ratio(2 * F.col("n_correct"), F.col("n_predicted") + F.col("support")),
    }
    return exploded.groupBy(*by, "row_label").agg(
        *(F.sum(name).alias(name) for name in ("support", "n_predicted", "n_correct")),
        *(
            ratio(F.sum(weight * F.coalesce(value, F.lit(0.0))), F.sum(weight)).alias(
                name
            )
            for name, value in metrics.items()
        ),
        F.max("accuracy").alias("accuracy"),
    )


def select_main_specialties(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the six largest specialties, then drop small or single-class ones without replacing them."""
    specialty_stats = profiles.groupBy(*by, SPECIALTY).agg(
        F.count("*").alias("n_hcps"), F.avg(LABEL).alias("retention_rate")
    )
    largest = top_k(
        specialty_stats, MAIN_SPECIALTIES, [F.desc("n_hcps"), SPECIALTY], by
    ).drop("position")
    return largest.filter(
        (F.col("n_hcps") >= MIN_GROUP_SIZE) & ~F.col("retention_rate").isin(0.0, 1.0)
    )


def fairness_report(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report size, retention rate and ROC AUC per main specialty to show where scores are less reliable."""
    group_keys = [*by, SPECIALTY]
    specialty_auc = ranking_metrics(
        aggregate_by_score(scores, group_keys), group_keys
    ).select(*group_keys, "roc_auc")
    return select_main_specialties(scores, by).join(specialty_auc, group_keys)


def flag_low_confidence(
    scores: DataFrame, by: Sequence[str] = (), min_roc_auc: float = 0.7
) -> DataFrame:
    """Add `specialty_auc` and a `low_confidence` flag, set when the AUC is null or below `min_roc_auc`."""
    group_keys = [*by, SPECIALTY]
    specialty_auc = materialise(
        fairness_report(scores, by).select(
            *group_keys, F.col("roc_auc").alias("specialty_auc")
        )
    )
    is_reliable = (F.col("specialty_auc") >= min_roc_auc).eqNullSafe(True)
    return scores.join(
        broadcast_if_small(specialty_auc, specialty_auc.count()), group_keys, "left"
    ).select(*scores.columns, "specialty_auc", (~is_reliable).alias("low_confidence"))
