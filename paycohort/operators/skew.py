"""Data skew utilities: size-checked broadcasts, salted joins and heavy key detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.operators.frames import union_by_name
from paycohort.runtime import materialise, compute_num_tasks

BROADCAST_ROWS_SETTING = "spark.paycohort.broadcastRows"
HEAVY_KEY_ROWS_SETTING = "spark.paycohort.heavyKeyRows"

# Target rows per partition: about 100 MB of payments in a hash table.
ROWS_PER_SHARE = 400_000


def broadcast_if_small(keys: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if `n_rows` is within the limit. Larger tables use a shuffle join."""
    return F.broadcast(keys) if n_rows <= _get_broadcast_row_limit(keys) else keys


def prepare_lookup(keys: DataFrame) -> DataFrame:
    """Prepare a narrow lookup table for joining to a large table.

    A lookup within the broadcast limit is collected and broadcast to avoid shuffling the large table.
    A larger one stays distributed, and adaptive query execution splits the join's skewed partitions.
    """
    return _prepare_lookup_with_empty_flag(keys)[0]


def split_heavy_keys(
    rows: DataFrame, key: str, key_counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into those with light keys, which fit in a single task, and those with heavy keys.

    The second result is None when no key is heavy. Keys must not be null. Pass `key_counts`, with a
    `count` per key, to skip the counting pass.
    """
    key_counts = rows.groupBy(key).count() if key_counts is None else key_counts
    heavy_keys, is_empty = _prepare_lookup_with_empty_flag(
        key_counts.filter(F.col("count") > _get_task_row_limit(rows)).select(key)
    )
    if is_empty:
        return rows, None
    return rows.join(heavy_keys, key, "left_anti"), rows.join(
        heavy_keys, key, "left_semi"
    )


def apply_in_bounded_partitions(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` over partitions of bounded size. It must only combine rows with the same `key`.

    A high-cardinality aggregation, such as deduplication, would otherwise hold a whole input split in memory
    before its shuffle. Heavy keys are not repartitioned. See `split_heavy_keys` for `key` and `key_counts`.
    """
    light_rows, heavy_rows, n_rows = _split_heavy_keys_with_count(rows, key, key_counts)
    light_result = transform(
        light_rows.repartition(
            compute_num_tasks(rows.sparkSession, n_rows, ROWS_PER_SHARE), key
        )
    )
    return (
        light_result
        if heavy_rows is None
        else light_result.unionByName(transform(heavy_rows))
    )


def split_and_repartition(
    rows: DataFrame, key: str, by: Sequence[str], key_counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split as in `split_heavy_keys`, then repartition the light-key rows on `by` into partitions of bounded size.

    If the configured shuffle partitions are enough, adaptive query execution can still coalesce small ones.
    """
    light_rows, heavy_rows, n_rows = _split_heavy_keys_with_count(rows, key, key_counts)
    if n_rows <= ROWS_PER_SHARE * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return light_rows.repartition(*by), heavy_rows
    return (
        light_rows.repartition(
            compute_num_tasks(rows.sparkSession, n_rows, ROWS_PER_SHARE), *by
        ),
        heavy_rows,
    )


def add_salted_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row, like a window function but without sending a whole key to one task.

    Rows are salted by the column `salt_by`, which must vary within a heavy key. A key's aggregates are
    replicated only to the salts it uses, which avoids fanning out light keys. `rows` is read twice, and
    its keys must not be null.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)).cast("int")
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    key_aggregates = salted.groupBy(key).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    return salted.join(
        key_aggregates.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def salted_join_min(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Perform a salted left join to a lookup of `key` and one value column, taking the minimum value per key."""
    (value_col,) = set(lookup.columns) - {key}
    combined = union_by_name(
        [
            rows.withColumn("_asks", F.lit(True)),
            lookup.withColumnRenamed(value_col, "_offer"),
        ]
    )
    return (
        add_salted_group_aggregates(
            combined, key, salt_by, **{value_col: F.min("_offer")}
        )
        .filter("_asks")
        .drop("_asks", "_offer")
    )


def _split_heavy_keys_with_count(
    rows: DataFrame, key: str, key_counts: DataFrame | None
) -> tuple[DataFrame, DataFrame | None, int]:
    n_rows = (
        rows.count()
        if key_counts is None
        else key_counts.agg(F.sum("count")).first()[0] or 0
    )
    light_rows, heavy_rows = (
        split_heavy_keys(rows, key, key_counts)
        if n_rows > _get_task_row_limit(rows)
        else (rows, None)
    )
    return light_rows, heavy_rows, n_rows


def _prepare_lookup_with_empty_flag(keys: DataFrame) -> tuple[DataFrame, bool]:
    limit = _get_broadcast_row_limit(keys)
    collected = keys.limit(limit + 1).toArrow()
    if collected.num_rows > limit:
        return materialise(keys), False
    return (
        F.broadcast(keys.sparkSession.createDataFrame(collected, keys.schema)),
        collected.num_rows == 0,
    )


def _get_broadcast_row_limit(keys: DataFrame) -> int:
    return int(keys.sparkSession.conf.get(BROADCAST_ROWS_SETTING, "500000"))


def _get_task_row_limit(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HEAVY_KEY_ROWS_SETTING, "250000"))
