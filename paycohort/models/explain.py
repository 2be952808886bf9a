"""Scoring and SHAP explanations for random forests, either trained here or loaded from a table.

Both are normalised to one row per node. The forest is checked against a size limit and broadcast,
while the profiles stay distributed across the cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycohort.functions.money import ratio
from paycohort.models import tree_arrays
from paycohort.models.evaluation import with_prediction
from paycohort.models.features import unscaled_feature
from paycohort.models.retention import CLASS_PRIOR, RetentionModel
from paycohort.operators.frames import scalar_aggregate
from paycohort.operators.ordering import top_k
from paycohort.runtime import materialise, get_parallelism, compute_num_tasks
from paycohort.schema import HCP_ID

# About 250 MB of arrays.
MAX_NODES = 5_000_000
# SHAP costs far more per byte than Spark assumes when sizing tasks. However, larger tasks contain more
# similar profiles, which can share a single forest traversal.
PROFILES_PER_TASK = 120_000

_NODE_FIELDS = [
    "feature",
    "threshold",
    "left_child",
    "right_child",
    "weight",
    "weight_retained",
]


@dataclass(frozen=True)
class BroadcastForest:
    """A broadcast forest with its feature names and SHAP base value (expected output with no features known)."""

    trees: Broadcast
    features: list[str]
    base_value: float

    @classmethod
    def from_table(cls, trees: DataFrame) -> BroadcastForest:
        """Build from a table with one row per tree, whose `nodes` array references features by name."""
        nodes = trees.select(
            "tree_id", F.posexplode("nodes").alias("node", "fields")
        ).select("*", "fields.*")
        nodes_pdf = _collect_nodes(
            nodes.withColumn("weight", F.col("weight_lost") + F.col("weight_retained"))
        )
        features = sorted(nodes_pdf["feature"].dropna().unique())
        nodes_pdf["feature"] = nodes_pdf["feature"].map(
            {name: index for index, name in enumerate(features)}
        )
        return cls._broadcast(trees.sparkSession, nodes_pdf, features)

    @classmethod
    def from_model(cls, spark: SparkSession, model: RetentionModel) -> BroadcastForest:
        """Build from a fitted model. A model without a forest is represented as a single leaf."""
        if model.forest is None:
            leaf = dict.fromkeys(_NODE_FIELDS, np.nan) | {
                "node": 0,
                "weight": 0.0,
                "weight_retained": 0.0,
            }
            return cls._broadcast(spark, pd.DataFrame([leaf]), model.encoder.names)
        return cls._broadcast(spark, _collect_nodes(model.nodes), model.encoder.names)

    @classmethod
    def _broadcast(
        cls, spark: SparkSession, nodes: pd.DataFrame, features: list[str]
    ) -> BroadcastForest:
        trees = tree_arrays.TreeArrays.of(
            nodes, (nodes["weight_retained"] / nodes["weight"]).fillna(CLASS_PRIOR)
        )
        # A node's weight is the sum of its children's, so the root value equals the weighted mean of the leaves.
        return cls(
            spark.sparkContext.broadcast(vars(trees)),
            features,
            float(trees.value[trees.roots].mean()),
        )

    def unscaled_vector(self) -> Column:
        """Build the feature vector for a forest whose split thresholds are in unscaled units."""
        return F.array(*map(unscaled_feature, self.features)).cast("array<double>")

    def score(self, profiles: DataFrame, vector: Column) -> DataFrame:
        """Add `proba`, the mean over all trees, and `prediction`."""
        return with_prediction(
            profiles.withColumn(
                "proba", tree_arrays.predict_probability(self.trees, vector)
            )
        )

    def explain(self, profiles: DataFrame, vector: Column) -> DataFrame:
        """Return one `shap_value` per profile and feature. A profile's values plus `base_value` sum to its score."""
        profiles = materialise(profiles)
        spark = profiles.sparkSession
        # Round up to full task waves so that no cores sit idle during the last one.
        n_waves = math.ceil(
            compute_num_tasks(spark, profiles.count(), PROFILES_PER_TASK)
            / get_parallelism(spark)
        )
        repartitioned = profiles.repartition(n_waves * get_parallelism(spark), HCP_ID)
        shap_values = tree_arrays.shapley_values(
            self.trees, repartitioned, HCP_ID, vector
        ).select(HCP_ID, F.posexplode("shap_values"))
        return shap_values.select(
            HCP_ID,
            F.get(F.lit(self.features).cast("array<string>"), F.col("pos")).alias(
                "feature"
            ),
            F.col("col").alias("shap_value"),
            F.lit(self.base_value).alias("base_value"),
        )


def _collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    nodes_pdf = (
        nodes.select("tree_id", "node", *_NODE_FIELDS)
        .limit(MAX_NODES + 1)
        .toArrow()
        .to_pandas()
    )
    if not 0 < len(nodes_pdf) <= MAX_NODES:
        raise ValueError(
            f"a forest must have between 1 and {MAX_NODES} nodes to be sent to every executor"
        )
    return nodes_pdf.sort_values(["tree_id", "node"], ignore_index=True)


def explain_model(model: RetentionModel, profiles: DataFrame) -> DataFrame:
    """Compute a fitted model's SHAP values for every profile and encoded feature."""
    encoded = model.encoder.transform(profiles).select(HCP_ID, "features")
    return BroadcastForest.from_model(profiles.sparkSession, model).explain(
        encoded, vector_to_array(F.col("features"))
    )


def mean_absolute_shap(shap_values: DataFrame) -> DataFrame:
    return shap_values.groupBy("feature").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap")
    )


def shap_summary(shap_values: DataFrame, scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` features by mean absolute SHAP value, with the maximum additivity error."""
    shap_totals = shap_values.groupBy(HCP_ID, "base_value").agg(
        F.sum("shap_value").alias("moved")
    )
    additivity_check = F.struct(
        F.count("*").alias("n_profiles"),
        F.max("base_value").alias("base_value"),
        F.max(F.abs(F.col("base_value") + F.col("moved") - F.col("proba"))).alias(
            "max_additivity_error"
        ),
    )
    top_features = top_k(
        mean_absolute_shap(shap_values), k, [F.desc("mean_abs_shap"), "feature"]
    )
    summary = top_features.withColumn(
        "check",
        scalar_aggregate(
            shap_totals.join(scores.select(HCP_ID, "proba"), HCP_ID), additivity_check
        ),
    )
    return summary.select("position", "feature", "mean_abs_shap", "check.*")


def impurity_importances(trees: DataFrame) -> DataFrame:
    """Compute a stored forest's feature importances: weighted Gini decrease, normalised per tree and averaged."""

    def weighted_impurity(node: Column) -> Column:
        lost = node["weight_lost"]
        retained = node["weight_retained"]
        return 2 * lost * retained / (lost + retained)

    def compute_split_gain(node: Column) -> Column:
        left, right = (
            weighted_impurity(F.get("nodes", node[side]))
            for side in ("left_child", "right_child")
        )
        return F.struct(
            node["feature"].alias("feature"),
            (weighted_impurity(node) - left - right).alias("gain"),
        )

    splits = F.transform(
        F.filter("nodes", lambda node: node["feature"].isNotNull()), compute_split_gain
    )
    tree_gain = F.aggregate(
        F.col("splits.gain"), F.lit(0.0), lambda acc, gain: acc + gain
    )
    gains = trees.select(splits.alias("splits")).withColumn("tree_gain", tree_gain)
    has_gain = F.col("tree_gain") > 0
    normalised_gains = (
        gains.select("tree_gain", F.inline("splits"))
        .groupBy("feature")
        .agg(F.sum(F.when(has_gain, ratio("gain", "tree_gain"))).alias("shares"))
    )
    importance = F.coalesce(
        ratio("shares", scalar_aggregate(gains, F.count_if(has_gain))), F.lit(0.0)
    )
    return normalised_gains.select("feature", importance.alias("importance"))


def compare_rankings(
    importances: DataFrame, shap_values: DataFrame, n_features: int
) -> DataFrame:
    """Return each feature's importance and mean absolute SHAP value, with its rank by each metric."""
    rankings = materialise(
        importances.join(mean_absolute_shap(shap_values), "feature", "left")
    )
    for metric, rank_column in (
        ("importance", "importance_position"),
        ("mean_abs_shap", "shap_position"),
    ):
        rankings = top_k(
            rankings, n_features, [F.desc(metric), "feature"]
        ).withColumnRenamed("position", rank_column)
    return rankings
