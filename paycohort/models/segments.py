"""Engagement segments: k-means clustering on log-transformed, standardised profile features."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycohort.functions.money import ratio, round_half_even, total
from paycohort.models.features import (
    Z_COLUMNS,
    Scaling,
    with_cluster_features,
    fit_cluster_scaling,
)
from paycohort.models.sampling import fits_at_once, repartition_deterministically
from paycohort.runtime import map_concurrently, materialise
from paycohort.schema import HCP_ID, LABEL

NO_SEGMENT = -1

_ROWS_PER_PARTITION = 50_000
# A single k-means run's iterations are too short to keep the cores busy, and it caches only about 8 MB per partition.
_CACHED_PARTITIONS_PER_CORE = 50


@dataclass(frozen=True)
class Segmentation:
    """The fitted feature scaling and cluster centres, with centres ordered by ascending mean spend."""

    scaling: Scaling
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        profiles: DataFrame,
        k: int = 4,
        starts: int = 10,
        max_iterations: int = 300,
        seed: int = 0,
    ) -> Segmentation:
        scaling = fit_cluster_scaling(profiles)
        n_partitions = math.ceil(profiles.count() / _ROWS_PER_PARTITION)
        points = materialise(
            repartition_deterministically(
                with_cluster_features(profiles, scaling), n_partitions
            )
        )
        centres = _fit_best_centres(
            points, k, range(seed, seed + starts), max_iterations
        )
        spend = (
            _with_nearest_centre(points, centres)
            .groupBy("segment")
            .agg(_mean_spend().alias("spend"))
        )
        return cls(
            scaling,
            [centres[row.segment] for row in spend.orderBy("spend", "segment").take(k)],
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the nearest `segment` and the `squared_distance` to its centre. Ties go to the lowest segment."""
        assigned = _with_nearest_centre(
            with_cluster_features(profiles, self.scaling), self.centres
        )
        return assigned.select(*profiles.columns, "segment", "squared_distance")


def assign_segments(profiles: DataFrame, k: int = 4, **options) -> DataFrame:
    """Fit a segmentation on `profiles` and assign each profile to a segment."""
    return Segmentation.fit(profiles, k, **options).assign(profiles)


def _with_nearest_centre(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    distances = F.array(*map(_squared_distance, centres)).cast("array<double>")
    min_distance = F.array_min("distances")
    nearest = {
        "segment": (F.array_position("distances", min_distance) - 1).cast("int"),
        "squared_distance": min_distance,
    }
    return points.withColumn("distances", distances).withColumns(nearest)


def _fit_best_centres(
    points: DataFrame, k: int, seeds: range, max_iterations: int
) -> list[list[float]]:
    """Run k-means once per seed and return the lowest-cost centres, since each run finds only a local optimum."""
    coordinates = points.select(F.array(*Z_COLUMNS).alias("point"))
    # MLlib fails on fewer than `k` distinct points. Run the exact check only when the approximate count is low.
    if coordinates.agg(F.approx_count_distinct("point")).first()[0] <= 2 * k:
        distinct_points = sorted(
            row.point for row in coordinates.distinct().take(k + 1)
        )
        if len(distinct_points) <= k:
            return distinct_points

    # Each run scans the vectors more than once, so materialise them separately from the profiles.
    vectors = materialise(
        coordinates.select(array_to_vector("point").alias("features"))
    )
    # Each initialisation step adds at least one candidate centre, so `k` steps suffice even with many duplicates.
    estimators = [
        KMeans(k=k, seed=seed, maxIter=max_iterations, initSteps=k) for seed in seeds
    ]
    max_concurrency = fits_at_once(
        points, points.rdd.getNumPartitions(), _CACHED_PARTITIONS_PER_CORE
    )
    models = map_concurrently(
        lambda estimator: estimator.fit(vectors), estimators, max_concurrency
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _squared_distance(centre: list[float]) -> Column:
    """Build the squared distance term by term, as Spark compiles arithmetic but interprets higher-order functions."""
    deltas = (
        F.col(name) - coordinate
        for name, coordinate in zip(Z_COLUMNS, centre, strict=True)
    )
    return sum(delta * delta for delta in deltas)


def _mean_spend() -> Column:
    return ratio(total("total_amount")["value"], F.count("*"))


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and unscaled means, rounded to two decimal places."""
    summary = segmented.groupBy("segment").agg(
        F.count("*").alias("n_hcps"),
        round_half_even(_mean_spend(), 2).alias("mean_total_amount"),
        round_half_even(F.avg("n_payments"), 2).alias("mean_payments"),
        round_half_even(F.avg("n_manufacturers"), 2).alias("mean_manufacturers"),
        round_half_even(F.avg(LABEL), 2).alias("retention_rate"),
    )
    return summary.orderBy("segment")


def compute_segment_migration(
    cohort: DataFrame, next_cohort: DataFrame, year: int, k: int = 4
) -> DataFrame:
    """Aggregate HCP counts and spend per segment transition from `year` to the next, using segments fitted on `year`."""
    segmentation = Segmentation.fit(cohort, k)
    origin = f"segment_{year}"
    destination = f"segment_{year + 1}"
    spend_columns = [f"total_{year}", f"total_{year + 1}"]
    origin_df, destination_df = (
        segmentation.assign(profiles).select(
            HCP_ID,
            F.col("segment").alias(segment_column),
            F.col("total_amount").alias(spend_column),
        )
        for profiles, segment_column, spend_column in zip(
            (cohort, next_cohort), (origin, destination), spend_columns, strict=True
        )
    )
    transitions = (
        origin_df.join(
            destination_df, HCP_ID, "full" if segmentation.centres else "left"
        )
        .fillna(NO_SEGMENT, [origin, destination])
        .groupBy(origin, destination)
        .agg(
            F.count("*").alias("n_hcps"),
            *(total(name)["value"].alias(name) for name in spend_columns),
        )
    )
    share = ratio("n_hcps", F.sum("n_hcps").over(Window.partitionBy(origin)))
    return transitions.select(
        origin, destination, "n_hcps", share.alias("share_of_origin"), *spend_columns
    )
