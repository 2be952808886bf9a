"""Tests that incremental merges and streams match a full rebuild regardless of batching, replays and interruptions."""

from __future__ import annotations

import json
import random
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from paycohort.plans import corrections, streams
from paycohort.runtime import STATE_PARTITIONS_SETTING
from paycohort.schema import HCP_ID
from paycohort.sources.warehouse import Table, Warehouse
from paycohort.streaming.arrivals import BatchLimits, create_streaming_session
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    payment,
    settings,
    run_reference_sql,
    to_sorted_tuples,
    write_parquet_file,
)

ONE_FILE_PER_BATCH = BatchLimits(batch_bytes=1)
STREAM_SOURCE_TABLES = {
    "stream_clean_payments": "payments_raw",
    "stream_hcp_engagement": "payments_raw",
    "stream_monthly_totals": "payment_feed",
    "stream_guard_counts": "model_replies",
}


@contextmanager
def stopping_after_write(number: int):
    """Simulate a job failure immediately after `number` table writes have been published."""
    original_publish = Table.publish
    publish_results = []

    def publish_and_interrupt(*args):
        publish_results.append(original_publish(*args))
        if len(publish_results) == number:
            raise InterruptedError("stopped by the test")
        return publish_results[-1]

    expect_interruption = pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped by"
    )
    with pytest.MonkeyPatch.context() as patch, expect_interruption:
        patch.setattr(Table, "publish", publish_and_interrupt)
        yield


def make_change_row(
    change_id: int,
    record_id: int,
    change_type: str,
    published_day: int,
    received_year: int,
    payload=(None,) * 9,
) -> tuple:
    return (
        change_id,
        record_id,
        change_type,
        datetime(2022, 1, published_day),
        datetime(received_year, 6, 1),
        *payload,
    )


def test_merge_restores_deleted_record_only_for_newer_change(spark, tmp_path):
    feed = [
        make_change_row(1, 1, "DELETED", 5, 2022),
        make_change_row(2, 1, "NEW", 1, 2023, payment("stale")),
        make_change_row(3, 2, "DELETED", 5, 2022),
        make_change_row(4, 2, "CHANGED", 6, 2024, payment("revived")),
        make_change_row(6, 3, "CHANGED", 5, 2022, payment("higher id")),
        make_change_row(5, 3, "CHANGED", 5, 2023, payment("lower id")),
    ]
    merged_df = corrections.merge_corrections(
        spark, create_data_dir(tmp_path, payment_feed=feed)
    )
    assert_rows_equal(
        merged_df.select("record_id", "change_id", HCP_ID),
        [(2, 4, "revived"), (3, 6, "higher id")],
    )


def test_incremental_refresh_updates_only_affected_hcps(spark, tmp_path):
    feed = [
        make_change_row(i, i, "NEW", 1, 2022, payment(hcp))
        for i, hcp in enumerate(["quiet", "moved from", "deleted", "retained"])
    ]
    feed += [
        make_change_row(11, 1, "CHANGED", 2, 2023, payment("moved to")),
        make_change_row(12, 2, "DELETED", 2, 2023),
        make_change_row(13, 9, "NEW", 2, 2024, payment("retained", year="2023")),
    ]
    refreshed_df = corrections.refresh_profiles(
        spark, create_data_dir(tmp_path / "data", payment_feed=feed), tmp_path / "out"
    )
    assert_rows_equal(
        refreshed_df.select(HCP_ID, "retenu"),
        [("quiet", 0), ("moved to", 0), ("retained", 1)],
    )
    table = corrections.live_profiles_table(Warehouse(spark, tmp_path / "out"))
    assert_rows_equal(
        table.batch(table.batches()[-1]).select(HCP_ID),
        [["moved from"], ["moved to"], ["deleted"], ["retained"]],
    )


def run_monthly_full_rebuilds(
    feed: list[tuple], data_dir
) -> tuple[list[tuple], list[tuple]]:
    """Run a full rebuild after each month of the feed and return the change history and final profiles."""
    history, previous_profiles = [], {}
    for month in sorted({date(row[4].year, row[4].month, 1) for row in feed}):
        cumulative_feed = [row for row in feed if row[4].date().replace(day=1) <= month]
        rebuilt = run_reference_sql(
            create_data_dir(data_dir, payment_feed=cumulative_feed), "refresh_profiles"
        )
        current_profiles = {row[0]: row[1:] for row in to_sorted_tuples(rebuilt)}
        for hcp in (
            hcp
            for hcp in {*previous_profiles, *current_profiles}
            if previous_profiles.get(hcp) != current_profiles.get(hcp)
        ):
            action = (
                "inserted"
                if hcp not in previous_profiles
                else "deleted" if hcp not in current_profiles else "updated"
            )
            history.append(
                (month, hcp, action, *current_profiles.get(hcp, [None] * 14))
            )
        previous_profiles = current_profiles
    return history, [(hcp, *profile) for hcp, profile in previous_profiles.items()]


def test_backlog_is_split_into_micro_batches_and_state_partitions_are_configurable(
    spark, tmp_path
):
    for file_index in range(8):
        write_parquet_file(
            path := tmp_path / "payments_raw.parquet" / f"{file_index}.parquet",
            "payments_raw",
            [payment(str(file_index))],
        )
    with settings(spark, {STATE_PARTITIONS_SETTING: "3"}):
        assert (
            create_streaming_session(spark).conf.get("spark.sql.shuffle.partitions")
            == "3"
        )
        batch_limits = BatchLimits(batch_bytes=2 * path.stat().st_size)
        assert (
            streams.stream_clean_payments(
                spark, tmp_path, tmp_path / "out", batch_limits
            ).count()
            == 8
        )
    assert len(list(tmp_path.glob("out/checkpoints/*/commits/[0-9]*"))) == 4
    assert len(list(tmp_path.glob("out/checkpoints/*/state/0/[0-9]*"))) == 3


def test_single_file_is_split_into_micro_batches_and_rerun_is_idempotent(
    spark, tmp_path
):
    data_dir = create_data_dir(
        tmp_path / "data", payments_raw=[payment(str(i % 7)) for i in range(40)]
    )
    output_dir = tmp_path / "out"
    original_conf = spark.conf.getAll
    for _ in range(2):
        assert (
            streams.stream_clean_payments(
                spark, data_dir, output_dir, BatchLimits(replay_batches=4)
            ).count()
            == 7
        )
    assert len(list(output_dir.glob("checkpoints/*/commits/[0-9]*"))) == 4
    assert spark.conf.getAll == original_conf
