"""Exact running totals, ranks, quantiles and top-k lists that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from paycohort.runtime import checkpoint_to_shared_dir

SortOrder = Sequence[Column | str]


def add_running_totals(
    df: DataFrame,
    order: SortOrder,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<name>`, the sum up to and including each row, and `overall_<name>`, its group's sum.

    Rows are range-partitioned into slices of similar size, so a large group spans many. A window
    sums within each slice, then offsets from the group's other slices are added. Slice boundaries
    only affect load balancing. Input that fits in one partition is not repartitioned.
    `order` must have no ties within a group, and measures must not be null.
    """
    df, n_partitions = _checkpoint_with_partition_count(df)
    is_multi_partition = n_partitions > 1
    if is_multi_partition:
        sliced = _assign_range_slices(df, order, measures, by)
    else:
        sliced = df.withColumn("_slice", F.spark_partition_id())

    slice_window = Window.partitionBy("_slice", *by).orderBy(*order)
    frame_ends = {"running": Window.currentRow, "overall": Window.unboundedFollowing}
    sum_exprs = []
    for name, measure in measures.items():
        for prefix, end in frame_ends.items():
            local_sum = F.sum(measure).over(
                slice_window.rowsBetween(Window.unboundedPreceding, end)
            )
            group_sum = (
                F.coalesce(local_sum + F.col(f"_{prefix}_{name}"), local_sum)
                if is_multi_partition
                else local_sum
            )
            sum_exprs.append(group_sum.alias(f"{prefix}_{name}"))
    return sliced.select(*df.columns, *sum_exprs)


def _assign_range_slices(
    df: DataFrame, order: SortOrder, measures: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Add the range partition id `_slice` and, for multi-slice groups, sums over preceding and all other slices."""
    slice_keys = {"_slice": F.spark_partition_id(), "_group": F.struct(F.lit(0), *by)}
    # Checkpoint because range boundaries are sampled, and both uses below must see the same ones.
    sliced, n_slices = _checkpoint_with_partition_count(
        df.repartitionByRange(*by, *order).withColumns(slice_keys)
    )
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_totals.select(
        *slice_keys,
        F.count("*").over(all_slices).alias("_n_slices"),
        *(
            F.sum(name).over(preceding_slices).alias(f"_running_{name}")
            for name in measures
        ),
        *(
            (F.sum(name).over(all_slices) - F.col(name)).alias(f"_overall_{name}")
            for name in measures
        ),
    ).filter("_n_slices > 1")
    # Safe to broadcast: only a slice's first and last groups can span slices, giving at most two rows per slice.
    joined = sliced.join(F.broadcast(offsets), list(slice_keys), "left")
    # Use one task per slice. The window's hash partitioning would give some tasks several slices and others none.
    return joined.repartitionById(n_slices, "_slice")


def _checkpoint_with_partition_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return it with its partition count, ignoring trailing empty partitions."""
    observation = Observation()
    checkpointed = checkpoint_to_shared_dir(
        df.observe(observation, F.max(F.spark_partition_id()).alias("last"))
    )
    return checkpointed, (observation.get["last"] or 0) + 1


def add_cumulative_counts(frequencies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative counts in value order to a frequency table (`value`, `n`), as required by `quantile`."""
    return add_running_totals(frequencies, ["value"], {"n": F.col("n")}, by)


def quantile(level: float) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile of `add_cumulative_counts` output."""
    position = (F.col("overall_n") - 1) * level
    lower, upper = (
        F.min(F.when(F.col("running_n") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position % 1)


def rank_descending(df: DataFrame, measure: str, rank_col: str) -> DataFrame:
    """Rank each distinct value of `measure` in descending order. Ties leave a gap: 1, 1, 3."""
    value_counts = add_running_totals(
        df.groupBy(measure).count(), [F.desc(measure)], {"count": F.col("count")}
    )
    return value_counts.select(
        measure,
        (F.col("running_count") - F.col("count") + 1).cast("int").alias(rank_col),
    )


def top_k(df: DataFrame, k: int, order: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Return the first `k` rows, overall or per group, numbered from 1 in `position`.

    In both cases Spark limits each task to `k` rows (per group) before the shuffle.
    """
    if not by:
        return (
            df.orderBy(*order)
            .limit(k)
            .withColumn("position", F.row_number().over(Window.orderBy(*order)))
        )
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of a frequency table with one row per value. Ties go to the smallest."""
    return F.min(F.struct(-F.col(count_col), F.col(value_col).alias("value")))["value"]
