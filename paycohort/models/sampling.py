"""Deterministic train/test splits, folds and samples with exact sizes.

Spark's `randomSplit` and `sampleBy` give approximate sizes that depend on partitioning. Splits and
samples here order profiles by a seeded hash of the ID, so the same input always gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.operators.ordering import add_running_totals
from paycohort.runtime import get_parallelism
from paycohort.schema import HCP_ID, LABEL

TRAIN, TEST = "split = 'train'", "split = 'test'"


def count_by_class(profiles: DataFrame) -> dict[int, int]:
    """Count the lost (0) and retained (1) profiles."""
    return dict(
        enumerate(
            profiles.agg(
                *(F.count_if(F.col(LABEL) == label) for label in (0, 1))
            ).first()
        )
    )


def class_weight(class_counts: Mapping[int, int]) -> Column:
    """Return each row's balanced class weight, or null if its class is absent from the training set."""
    n_rows = sum(class_counts.values())
    return _lookup_by_label(
        {label: n_rows / (2 * count) for label, count in class_counts.items() if count}
    ).cast("double")


def stratified_split(
    profiles: DataFrame, test_share: float = 0.25, seed: int = 0
) -> DataFrame:
    """Add `split` (`train` or `test`, stratified by label) and the training set's `class_weight`.

    Only the IDs are sorted to find each class's test cutoff, so full rows are not shuffled.
    The input is scanned three times, so it should be stored or materialised.
    """
    class_counts = count_by_class(profiles)
    n_profiles = sum(class_counts.values())
    n_test = math.ceil(n_profiles * test_share)
    n_test_retained = (2 * n_test * class_counts[1] + n_profiles) // max(
        2 * n_profiles, 1
    )
    test_counts = {0: n_test - n_test_retained, 1: n_test_retained}

    hashed_ids = profiles.select(LABEL, _seeded_hash(seed).alias("draw"), HCP_ID)
    cutoffs = _rank_within_class(hashed_ids, ["draw", HCP_ID]).filter(
        F.col("running_profiles") == _lookup_by_label(test_counts)
    )
    sort_key = F.struct(_seeded_hash(seed), HCP_ID)
    is_test = {
        row[LABEL]: sort_key <= F.struct(F.lit(row.draw), F.lit(row[HCP_ID]))
        for row in cutoffs.take(2)
    }
    return profiles.withColumns(
        {
            "split": F.when(
                _lookup_by_label(is_test).cast("boolean"), "test"
            ).otherwise("train"),
            "class_weight": class_weight(
                {
                    label: class_counts[label] - test_counts[label]
                    for label in class_counts
                }
            ),
        }
    )


def assign_stratified_folds(profiles: DataFrame, n_folds: int = 5) -> DataFrame:
    """Add `fold` by splitting each class, ordered by ID, into `n_folds` contiguous, evenly sized folds."""
    fold = F.expr(f"({n_folds} * (running_profiles - 1)) div overall_profiles")
    return _rank_within_class(profiles, [HCP_ID]).select(
        *profiles.columns, fold.cast("int").alias("fold")
    )


def sample(profiles: DataFrame, size: int = 500, seed: int = 0) -> DataFrame:
    """Return a uniform sample of exactly `size` profiles, or all profiles if there are fewer."""
    # Rehash so that the sample is independent of the test split made with the same seed.
    return profiles.orderBy(F.xxhash64(_seeded_hash(seed)), HCP_ID).limit(size)


def repartition_deterministically(profiles: DataFrame, n_partitions: int) -> DataFrame:
    """Partition and sort rows by ID for reproducible fits, since MLlib generates random numbers per partition."""
    return profiles.repartition(max(n_partitions, 1), HCP_ID).sortWithinPartitions(
        HCP_ID
    )


def fits_at_once(
    profiles: DataFrame, n_partitions: int, partitions_per_core: int = 5
) -> int:
    """Return how many fits to run concurrently: more small ones to use idle cores, fewer large ones to limit caching."""
    return max(
        partitions_per_core
        * get_parallelism(profiles.sparkSession)
        // max(n_partitions, 1),
        1,
    )


def _seeded_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), HCP_ID)


def _rank_within_class(profiles: DataFrame, order_by: list[str]) -> DataFrame:
    return add_running_totals(profiles, order_by, {"profiles": F.lit(1)}, by=[LABEL])


def _lookup_by_label(values: Mapping[int, Column | float]) -> Column:
    return F.when(F.col(LABEL) == 1, values.get(1)).otherwise(values.get(0))
