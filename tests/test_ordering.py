"""Tests that running totals and quantiles match results from a single sorted list, regardless of partitioning."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paycohort.operators.ordering import (
    add_cumulative_counts,
    rank_descending,
    quantile,
    add_running_totals,
)
from paycohort.operators.skew import (
    BROADCAST_ROWS_SETTING,
    HEAVY_KEY_ROWS_SETTING,
    split_heavy_keys,
)
from tests.support import assert_rows_equal, settings


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_running_totals_across_partitions(spark, spread_out, n_partitions):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), key, rng.randint(-5, 9))
        for key in range(300)
    ]
    expected = [
        (
            group,
            key,
            size,
            sum(s for g, k, s in rows if g == group and k >= key),
            sum(s for g, _, s in rows if g == group),
        )
        for group, key, size in rows
    ]
    df = spark.createDataFrame(rows, "group string, key long, size long").repartition(
        n_partitions
    )
    assert_rows_equal(
        add_running_totals(df, [F.desc("key")], {"size": F.col("size")}, by=["group"]),
        expected,
    )


def test_running_totals_distribute_large_group_across_tasks(spark, spread_out):
    totals_df = add_running_totals(
        spark.range(4000).withColumn("group", F.lit("all")),
        ["id"],
        {"rows": F.lit(1)},
        ["group"],
    )
    n_correct = F.count_if(F.col("running_rows") == F.col("id") + 1)
    partition_counts = (
        totals_df.groupBy(F.spark_partition_id()).agg(n_correct).collect()
    )
    assert sum(row[1] for row in partition_counts) == 4000
    assert max(row[1] for row in partition_counts) < 700


@pytest.mark.parametrize(
    "values",
    [[7.0], [1.0, 2.0], [1.0, 2.0, 3.0, 10.0], [5.0] * 40 + [i / 3 for i in range(61)]],
)
def test_quantiles_interpolate_like_numpy(spark, spread_out, values):
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    frequencies_df = spark.createDataFrame(
        list(Counter(values).items()), "value double, n long"
    )
    actual = (
        add_cumulative_counts(frequencies_df).agg(*map(quantile, probabilities)).first()
    )
    assert list(actual) == pytest.approx(np.quantile(values, probabilities))


def test_tied_ranks_leave_a_gap(spark, spread_out):
    assert_rows_equal(
        rank_descending(
            spark.createDataFrame([[5], [5], [3]], "size long"), "size", "rank"
        ),
        [(5, 1), (3, 3)],
    )


@pytest.mark.parametrize("broadcast_rows", ["0", "10"])
def test_splits_heavy_keys_with_and_without_broadcast(spark, broadcast_rows):
    df = spark.createDataFrame([[key] for key in "aaaabbbc"], "key string")
    with settings(
        spark, {HEAVY_KEY_ROWS_SETTING: "3", BROADCAST_ROWS_SETTING: broadcast_rows}
    ):
        non_skewed_df, skewed_df = split_heavy_keys(df, "key")
    assert_rows_equal(non_skewed_df, "bbbc")
    assert_rows_equal(skewed_df, "aaaa")
    assert split_heavy_keys(df, "key")[1] is None
