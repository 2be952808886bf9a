"""Tests for atomic table replacement and idempotent batch upserts into keyed tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paycohort.plans.corrections import merge_batch, versions_table
from paycohort.runtime import (
    STATE_PARTITIONS_SETTING,
    materialise_with_count,
    new_shared_path,
    materialise,
    get_parallelism,
    get_shared_dir,
)
from paycohort.schema import LONG, TEXT, struct
from paycohort.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, payment, get_physical_plan, settings, table


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "v1 of my.tables")


def test_table_can_be_replaced_from_itself(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert_rows_equal(table.read(), [(10,), (11,)])
    assert table.superseded() == [table.versions()[0].path]


def test_interrupted_write_preserves_existing_rows(spark, warehouse):
    def write_then_fail(path: str) -> None:
        spark.range(5).write.parquet(path)
        raise InterruptedError

    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(InterruptedError):
        table.publish(write_then_fail)
    assert_rows_equal(table.read(), [(0,)])
    table.replace(spark.range(7, 8))
    assert_rows_equal(table.read(), [(7,)])


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="absent"):
        warehouse.read("absent")


def test_replace_years_overwrites_only_requested_years_even_without_new_rows(
    spark, warehouse
):
    table = warehouse.yearly_table("yearly", struct(program_year=LONG, note=TEXT))
    table.replace(
        spark.createDataFrame(
            [(2022, "old"), (2023, "old"), (2024, "old"), (None, "old")], table.schema
        )
    )
    result_df = table.replace_years(
        spark.createDataFrame([(2022, "stray"), (2023, "new")], table.schema),
        [2023, 2024],
    )
    assert_rows_equal(result_df, [(2022, "old"), (2023, "new"), (None, "old")])
    with pytest.raises(ValueError, match="patches"):
        warehouse.read("yearly")


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upsert_applies_changes_and_skips_replayed_batches(
    spark, warehouse, compact_after
):
    table = warehouse.keyed_table("keyed", struct(key=LONG, note=TEXT), "key")
    table.compact_after = compact_after
    assert table.read().isEmpty()
    batches = [
        ("a", [(1, "first", None), (2, "first", False), (3, "first", False)]),
        ("b", [(1, "second", False), (2, None, True), (3, None, True)]),
        ("a", [(1, "repeated", False)]),
        ("c", [(3, "back", False), (4, "new", False)]),
        ("b", [(4, None, True)]),
        (None, [(5, "unnamed", False)]),
    ]
    for label, rows in batches:
        table.upsert(
            spark.createDataFrame(rows, "key long, note string, removed boolean"), label
        )
    assert_rows_equal(
        table.read(), [(1, "second"), (3, "back"), (4, "new"), (5, "unnamed")]
    )
    assert all(
        get_physical_plan(table.read([bucket])).count("FileScan") < 2 * compact_after
        for bucket in range(table.n_buckets)
    )


def test_small_batch_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    def make_changes(record_ids, day: int):
        timestamp = datetime(2022, 1, day)
        return table(
            spark,
            "payment_feed",
            [
                (day, record_id, "NEW", timestamp, timestamp, *payment())
                for record_id in record_ids
            ],
        )

    versions = versions_table(Warehouse(spark, tmp_path))
    versions.compact_after = 2
    merge_batch(versions, make_changes(range(200), 1), "load")
    merge_batch(versions, make_changes([7], 2), "first")
    (affected_bucket,) = tmp_path.glob("*/*.first/key_bucket=*")
    unaffected_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("*/*.load/*/*.parquet")
        if path.parent.name != affected_bucket.name
    }
    # Corrupt the other buckets' files so that any attempt to read them fails.
    for path in unaffected_files:
        path.write_bytes(b"not Parquet")

    merge_batch(versions, make_changes([7], 3), "second")
    assert len(unaffected_files) == 7 and [
        path.name for path in tmp_path.glob("*/*.whole.*/key_bucket=*")
    ] == [affected_bucket.name]
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    with settings(spark, {STATE_PARTITIONS_SETTING: "3"}):
        reopened = versions_table(Warehouse(spark, tmp_path))
        assert reopened.n_buckets == 8 and reopened.superseded() == [
            reopened.versions()[1].path
        ]
        assert_rows_equal(
            reopened.read().select("record_id", "change_id"),
            [(record_id, 3 if record_id == 7 else 1) for record_id in range(200)],
        )


def test_scratch_data_is_written_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir).rstrip("/")
    assert new_shared_path(spark).startswith(shared_dir) and new_shared_path(
        spark
    ) != new_shared_path(spark)
    assert b"ReliableCheckpointRDD" in materialise(spark.range(3)).rdd.toDebugString()


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialise(df.join(df.distinct(), "id"))
    assert (
        df.count() == 3
        and len(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())) <= 40
    )


@pytest.mark.parametrize("n_rows", [0, 5, 100_000])
def test_materialise_with_count_scales_partitions_to_row_count(spark, n_rows):
    df, row_count = materialise_with_count(
        spark.range(0, 100_000, numPartitions=60).filter(F.col("id") < n_rows),
        rows_per_task=2000,
    )
    assert row_count == df.count() == n_rows
    assert df.rdd.getNumPartitions() == min(
        max(n_rows // 2000, get_parallelism(spark)), 60
    )
