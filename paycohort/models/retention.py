"""The retention classifier: a random forest over encoded profiles.

Small training sets are fitted with MLlib; large ones use `tallied_forest`, which follows the same rules.

The MLlib forest is trained as a regressor on the 0/1 label. A binary label's variance is half its Gini
impurity, so the splits and importances match a classifier's, and a leaf's mean is its retained fraction.
MLlib's classifier would merge sibling leaves that predict the same class, coarsening the probabilities.
The label is centred on the class prior, so a tree with an empty subsample predicts the prior.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycohort.models import evaluation, tree_arrays
from paycohort.models.features import FeatureEncoder, slice_numeric_features
from paycohort.models.sampling import (
    TEST,
    TRAIN,
    count_by_class,
    class_weight,
    fits_at_once,
    repartition_deterministically,
    assign_stratified_folds,
    stratified_split,
)
from paycohort.models.tallied_forest import TreeGrowthPolicy, HistogramForest
from paycohort.operators.frames import scalar_aggregate, union_by_name
from paycohort.runtime import (
    map_concurrently,
    new_shared_path,
    materialise,
    create_small_df,
    run_concurrently,
)
from paycohort.schema import DOUBLE, INT, LABEL, SPECIALTY, TEXT, struct
from paycohort.sources.files import exists

log = logging.getLogger(__name__)

MLLIB_ROWS_SETTING = "spark.paycohort.mllibForestRows"

# Class weights are balanced, so the prior is uniform.
CLASS_PRIOR = 0.5
# Fraction of distinct rows in a bootstrap sample. Sampling without replacement keeps duplicates out of leaves.
SUBSAMPLING_RATE = 0.632

# Gains below this threshold are floating-point noise in a pure node.
_MIN_INFO_GAIN = 1e-12


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. `max_depth` was tuned on validation data; deeper trees overfit. MLlib's limit is 30."""

    n_trees: int = 300
    min_leaf_rows: int = 5
    max_depth: int = 8
    min_specialty_rows: int = 20
    seed: int = 0


DEFAULT_FOREST = ForestSettings()


class _FittedForest(RandomForestRegressionModel):
    """Model with `trees` disabled, since PySpark otherwise spends seconds wrapping the trees on model creation."""

    trees = None


class _ForestLearner(RandomForestRegressor):
    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return _FittedForest(java_model)


@dataclass(frozen=True)
class RetentionModel:
    """A fitted forest together with the scaling and the specialty vocabulary that it was fitted with."""

    encoder: FeatureEncoder
    forest: RandomForestRegressionModel | HistogramForest | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST
    ) -> RetentionModel:
        """Fit the encoder, balanced class weights and forest on `train_df` only.

        If it is empty, log a warning and return a model with no forest that scores every profile as `CLASS_PRIOR`.
        """
        class_counts, encoder = run_concurrently(
            lambda: count_by_class(train_df),
            lambda: FeatureEncoder.fit(train_df, settings.min_specialty_rows),
        )
        n_rows = sum(class_counts.values())
        if not n_rows:
            log.warning(
                "there are no training rows, so no forest is fitted and every profile scores %s",
                CLASS_PRIOR,
            )
            return cls(encoder, None)
        if n_rows > _get_mllib_row_limit(train_df):
            growth_policy = TreeGrowthPolicy(
                n_features=len(encoder.names),
                class_weights=tuple(
                    n_rows / (2 * max(class_counts[label], 1)) for label in (0, 1)
                ),
                row_share=SUBSAMPLING_RATE,
                min_leaf_rows=settings.min_leaf_rows,
                min_gain=_MIN_INFO_GAIN,
                max_depth=settings.max_depth,
                seed=settings.seed,
            )
            return cls(
                encoder,
                HistogramForest.fit(
                    encoder.transform(train_df), n_rows, settings.n_trees, growth_policy
                ),
            )
        examples = repartition_deterministically(
            encoder.transform(train_df), _training_partitions(n_rows)
        )
        examples = examples.withColumns(
            {
                "class_weight": class_weight(class_counts),
                "surprise": F.col(LABEL) - CLASS_PRIOR,
            }
        )
        estimator = _ForestLearner(
            labelCol="surprise",
            predictionCol="lift",
            weightCol="class_weight",
            numTrees=settings.n_trees,
            minInstancesPerNode=settings.min_leaf_rows,
            maxDepth=settings.max_depth,
            featureSubsetStrategy="sqrt",
            minInfoGain=_MIN_INFO_GAIN,
            bootstrap=False,
            subsamplingRate=SUBSAMPLING_RATE,
            cacheNodeIds=True,
            seed=settings.seed,
        )
        return cls(encoder, estimator.fit(examples))

    @cached_property
    def nodes(self) -> DataFrame:
        """One row per forest node. MLlib exposes node training weights only in the saved model."""
        if isinstance(self.forest, HistogramForest):
            lift = F.coalesce(
                F.try_divide("weight_retained", "weight") - CLASS_PRIOR, F.lit(0.0)
            )
            return self.forest.nodes.withColumn("lift", lift)
        spark = self.encoder.vocabulary.seen.sparkSession
        path = new_shared_path(spark)
        self.forest.save(path)
        saved_nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        return saved_nodes.select(
            F.col("treeID").alias("tree_id"),
            F.col("id").alias("node"),
            F.when(F.col("leftChild") >= 0, F.col("split.featureIndex")).alias(
                "feature"
            ),
            F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.col("leftChild").alias("left_child"),
            F.col("rightChild").alias("right_child"),
            F.get("impurityStats", 0).alias("weight"),
            (F.get("impurityStats", 1) + CLASS_PRIOR * F.get("impurityStats", 0)).alias(
                "weight_retained"
            ),
            F.col("prediction").alias("lift"),
        )

    @cached_property
    def _lift(self) -> Column:
        """The forest's prediction for encoded profiles, relative to the class prior.

        MLlib traverses all trees for each row, and the forest does not fit in the CPU cache. This scores
        a batch of rows one tree at a time instead, with the same result.
        """
        nodes = (
            self.nodes.toArrow()
            .to_pandas()
            .sort_values(["tree_id", "node"], ignore_index=True)
        )
        trees = self.nodes.sparkSession.sparkContext.broadcast(
            vars(tree_arrays.TreeArrays.of(nodes, nodes["lift"]))
        )
        return tree_arrays.predict_label(
            trees, slice_numeric_features(), F.col("specialty_position")
        )

    def transform(self, profiles: DataFrame) -> DataFrame:
        """Add the encoder's columns, `proba` (the probability of being paid again) and `prediction`."""
        encoded = self.encoder.transform(profiles)
        scored = encoded.withColumn("lift", self._lift if self.forest else F.lit(0.0))
        clipped_proba = F.greatest(
            F.lit(0.0), F.least(F.col("lift") + CLASS_PRIOR, F.lit(1.0))
        )
        return evaluation.with_prediction(
            scored.withColumn("proba", clipped_proba).drop("lift")
        )

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add only `proba` and `prediction`."""
        return self.transform(profiles).select(*profiles.columns, "proba", "prediction")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the normalised impurity-based importance of each encoded feature, in descending order."""
        names = self.encoder.names
        if isinstance(self.forest, HistogramForest):
            importances = self.forest.importances(len(names))
        else:
            importances = (
                self.forest.featureImportances.toArray().tolist()
                if self.forest
                else [0.0] * len(names)
            )
        ranked = sorted(
            zip(names, importances, strict=True), key=lambda pair: (-pair[1], pair[0])
        )
        rows = [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
        return create_small_df(
            spark, rows, struct(feature=TEXT, importance=DOUBLE, position=INT)
        )

    def save(self, path: str) -> None:
        run_concurrently(
            lambda: self.encoder.save(path), lambda: self._save_forest(path)
        )

    def _save_forest(self, path: str) -> None:
        if isinstance(self.forest, HistogramForest):
            self.forest.nodes.write.parquet(f"{path}/nodes")
        elif self.forest:
            self.forest.save(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RetentionModel:
        encoder = FeatureEncoder.load(spark, path)
        if exists(spark, f"{path}/nodes"):
            return cls(encoder, HistogramForest(spark.read.parquet(f"{path}/nodes")))
        was_trained = bool(encoder.vocabulary.indicators)
        return cls(
            encoder,
            RandomForestRegressionModel.load(f"{path}/forest") if was_trained else None,
        )


def _get_mllib_row_limit(train_df: DataFrame) -> int:
    return int(train_df.sparkSession.conf.get(MLLIB_ROWS_SETTING, "25000"))


def _training_partitions(n_rows: int) -> int:
    """Return a partition count: up to 8 for small inputs, otherwise targeting 100 MB of bagged rows per task."""
    return max(min(math.ceil(n_rows / 500), 8), math.ceil(n_rows / 75_000))


def _max_concurrent_fits(train_df: DataFrame) -> int:
    """Return the concurrency limit. Only MLlib fits cache their input, so the row count is capped at its limit."""
    return fits_at_once(
        train_df,
        _training_partitions(min(train_df.count(), _get_mllib_row_limit(train_df))),
    )


def majority_baseline(split: DataFrame) -> DataFrame:
    """Return test metrics for a baseline that always predicts the majority training class (lost on a tie)."""
    class_counts = count_by_class(split.where(TRAIN))
    majority = int(class_counts[1] > class_counts[0])
    score_counts = evaluation.aggregate_by_score(
        split.where(TEST).withColumn("proba", F.lit(float(majority)))
    )
    accuracy = F.col("prevalence") if majority else 1 - F.col("prevalence")
    return evaluation.ranking_metrics(score_counts).select(
        F.lit(majority).alias("prediction"),
        "n_cases",
        accuracy.alias("accuracy"),
        "roc_auc",
        "average_precision",
    )


def out_of_fold_scores(
    profiles: DataFrame, settings: ForestSettings = DEFAULT_FOREST, n_folds: int = 5
) -> DataFrame:
    """Add `fold` and score each fold with a model fitted on the remaining folds."""
    folds = materialise(assign_stratified_folds(profiles, n_folds))

    def score_fold(fold: int) -> DataFrame:
        model = RetentionModel.fit(folds.where(F.col("fold") != fold), settings)
        return materialise(model.score(folds.where(F.col("fold") == fold)))

    return union_by_name(
        map_concurrently(score_fold, range(n_folds), _max_concurrent_fits(folds))
    )


def compare_dedicated_models(
    split: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compare the test ROC AUC of the shared model and a specialty-specific model for each main specialty."""
    main_specialties = materialise(evaluation.select_main_specialties(split))
    train_df = split.where(TRAIN)
    trainable = (
        train_df.groupBy(SPECIALTY)
        .agg(F.count_distinct(LABEL).alias("n_classes"))
        .where("n_classes = 2")
    )
    names = [
        row[SPECIALTY]
        for row in main_specialties.join(trainable, SPECIALTY).take(
            evaluation.MAIN_SPECIALTIES
        )
    ]

    def fit_and_score(specialty: str | None) -> DataFrame:
        # Fitting scans its input several times, so materialise the specialty's rows to filter only once.
        subset = (
            split
            if specialty is None
            else materialise(split.where(F.col(SPECIALTY) == specialty))
        )
        model = RetentionModel.fit(subset.where(TRAIN), settings)
        scores = model.score(subset.where(TEST).where(F.col(SPECIALTY).isin(names)))
        return materialise(
            scores.select(
                SPECIALTY, LABEL, "proba", F.lit(specialty is None).alias("is_shared")
            )
        )

    scores = union_by_name(
        map_concurrently(fit_and_score, [None, *names], _max_concurrent_fits(train_df))
    )
    group_keys = [SPECIALTY, "is_shared"]
    specialty_auc = (
        evaluation.ranking_metrics(
            evaluation.aggregate_by_score(scores, group_keys), group_keys
        )
        .groupBy(SPECIALTY)
        .agg(
            F.max(F.when(F.col("is_shared"), F.col("roc_auc"))).alias("shared_auc"),
            F.max(F.when(~F.col("is_shared"), F.col("roc_auc"))).alias("dedicated_auc"),
        )
    )
    return (
        main_specialties.join(
            split.groupBy(SPECIALTY).agg(F.count_if(F.expr(TEST)).alias("n_test")),
            SPECIALTY,
        )
        .join(specialty_auc, SPECIALTY, "left")
        .withColumn(
            "use_dedicated",
            (F.col("dedicated_auc") > F.col("shared_auc")).eqNullSafe(True),
        )
    )


def revalidate_by_state(
    profiles: DataFrame, home_state: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Fit on the training split of `home_state` and report ranking metrics on held-out profiles per state."""
    is_home_state = F.col("state") == home_state
    split = stratified_split(materialise(profiles.where(is_home_state)))
    model = RetentionModel.fit(split.where(TRAIN), settings)
    holdout_df = (
        split.where(TEST)
        .select(profiles.columns)
        .unionByName(profiles.where(~is_home_state))
    )
    metrics = evaluation.ranking_metrics(
        evaluation.aggregate_by_score(model.score(holdout_df), ["state"]), ["state"]
    )

    has_both_classes = F.lit(all(count_by_class(split.where(TRAIN)).values()))
    metric_columns = (
        F.when(has_both_classes, F.col(name)).alias(name)
        for name in ("roc_auc", "average_precision")
    )
    state_metrics = materialise(metrics.select("state", "n_cases", *metric_columns))
    return (
        profiles.dropna(subset="state")
        .groupBy("state")
        .agg(F.count("*").alias("n_hcps"), F.avg(LABEL).alias("retention_rate"))
        .join(state_metrics, "state", "left")
        .fillna({"n_cases": 0})
        .withColumn(
            "auc_gap",
            F.col("roc_auc")
            - scalar_aggregate(state_metrics.where(is_home_state), F.max("roc_auc")),
        )
    )
