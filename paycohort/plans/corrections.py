"""Jobs that incrementally update stored tables from the corrections feed, avoiding a full rebuild."""

from __future__ import annotations

import logging
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from paycohort.operators.corrections import (
    RECORD_ID,
    filter_active_records,
    compute_profile_changes,
    compute_profile_changes_by_batch,
    get_superseding_changes,
)
from paycohort.runtime import new_shared_path, create_small_df
from paycohort.schema import (
    HCP_ID,
    LONG,
    PAYMENT_COLUMNS,
    PROFILE_YEAR,
    PROFILES_SCHEMA,
    REMOVED,
    TEXT,
    UTC_TIME,
    struct,
)
from paycohort.sources.tables import read_table
from paycohort.sources.warehouse import KeyedTable, Table, Warehouse

log = logging.getLogger(__name__)

_VERSIONS_SCHEMA = struct(
    record_id=LONG,
    change_id=LONG,
    change_type=TEXT,
    published_at=UTC_TIME,
    **dict.fromkeys(PAYMENT_COLUMNS, TEXT),
    replaced=struct(**{HCP_ID: TEXT}),
)
_HISTORY_SCHEMA = StructType(
    [
        *struct(batch_month=DateType(), **{HCP_ID: TEXT}, action=TEXT),
        *PROFILES_SCHEMA[1:],
    ]
)


class _Batch(NamedTuple):
    """The changes received in one `period`. The `label` includes a fingerprint of those changes."""

    period: int
    label: str
    n_changes: int
    changes: DataFrame


def versions_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest version of every record, including tombstones."""
    return warehouse.keyed_table("payment_versions", _VERSIONS_SCHEMA, RECORD_ID)


def live_profiles_table(warehouse: Warehouse, year: int = PROFILE_YEAR) -> KeyedTable:
    return warehouse.keyed_table(f"live_profiles_{year}", PROFILES_SCHEMA, HCP_ID)


def monthly_profiles_table(
    warehouse: Warehouse, year: int = PROFILE_YEAR
) -> KeyedTable:
    return warehouse.keyed_table(f"monthly_profiles_{year}", PROFILES_SCHEMA, HCP_ID)


def merge_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into `payment_versions`, in one batch per calendar year of `received_at`.

    Returns the latest version of every record that is not deleted. Batches merged by a previous run are
    skipped.
    """
    versions = versions_table(Warehouse(spark, output_dir))
    for batch in _split_into_batches(
        read_table(spark, data_dir, "payment_feed"), F.year("received_at")
    ):
        merge_batch(versions, batch.changes, batch.label)
    return filter_active_records(versions.read()).select(
        RECORD_ID, "change_id", *PAYMENT_COLUMNS
    )


def refresh_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROFILE_YEAR,
) -> DataFrame:
    """Build profiles from the changes received by the end of `year`, then apply late-arriving changes.

    Profiles are recomputed only for HCPs who gained or lost a payment. Returns the stored table, which matches
    a full rebuild.
    """
    warehouse = Warehouse(spark, output_dir)
    versions = versions_table(warehouse)
    profiles = live_profiles_table(warehouse, year)
    is_late = (F.year("received_at") > year).cast("int")
    for batch in _split_into_batches(
        read_table(spark, data_dir, "payment_feed"), is_late
    ):
        merge_batch(versions, batch.changes, batch.label)
        refresh_stale_profiles(profiles, versions, year)
    return profiles.read()


def monthly_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROFILE_YEAR,
) -> DataFrame:
    """Update the stored profiles in monthly batches and return the change history.

    Returns one row per month and HCP whose profile was `inserted`, `updated` or `deleted`, with the resulting
    profile. A rerun resumes from the first month that is new or has received more changes.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = read_table(spark, data_dir, "payment_feed")
    profiles = monthly_profiles_table(warehouse, year)
    history = warehouse.table(f"profile_history_{year}", _HISTORY_SCHEMA)
    month = F.year("received_at") * 100 + F.month("received_at")
    applied_labels = set(profiles.batches())
    pending_batches = [
        batch
        for batch in accumulate(_split_into_batches(feed, month), _chain_batch_label)
        if batch.label not in applied_labels
    ]
    if pending_batches:
        first_period = pending_batches[0].period
        staging_path = new_shared_path(spark)
        profile_changes = compute_profile_changes_by_batch(
            feed.withColumn("step", month), first_period, year, year + 1
        )
        profile_changes.hint("rebalance", "step").write.partitionBy("step").parquet(
            staging_path
        )
        profile_changes = spark.read.schema(profile_changes.schema).parquet(
            staging_path
        )
        history.publish(
            _to_history_rows(profile_changes).write.parquet, "patch", str(first_period)
        )

        counts_by_period = dict(
            profile_changes.groupBy("step").count().take(len(pending_batches))
        )
        for batch in pending_batches:
            batch_updates = profile_changes.filter(F.col("step") == batch.period)
            profiles.upsert(
                batch_updates.select(
                    HCP_ID, "profile.*", F.isnull("profile").alias(REMOVED)
                ),
                batch.label,
            )
            metrics = {
                "changes_read": batch.n_changes,
                "profiles_written": counts_by_period.get(batch.period, 0),
            }
            warehouse.report("monthly_refresh", {"month": batch.period, **metrics})
    return _read_history(history)


def merge_batch(versions: KeyedTable, changes: DataFrame, label: str) -> None:
    """Upsert the changes that are newer than the stored versions. Idempotent, even under a different label."""
    if label in versions.batches():
        log.info("batch %s has been merged before", label)
        return
    superseding_changes = get_superseding_changes(
        changes.drop("received_at"), versions.read_around, remember=[HCP_ID]
    )
    versions.upsert(superseding_changes, label)


def refresh_stale_profiles(
    profiles: KeyedTable, versions: KeyedTable, year: int = PROFILE_YEAR
) -> None:
    """Recompute the profiles of HCPs affected by each merged batch not yet applied to `profiles`."""
    applied_labels = set(profiles.batches())
    for label in versions.batches():
        if label not in applied_labels:
            profiles.upsert(
                compute_profile_changes(
                    versions.batch(label), versions.read(), year, year + 1
                ),
                label,
            )


def _split_into_batches(feed: DataFrame, period: Column) -> list[_Batch]:
    """Split the feed into one batch per calendar `period` of arrival, oldest first.

    On restart, completed batches are identified by their label and skipped. A period that has since
    received more changes gets a new label and is merged again.
    """
    fingerprint = F.xxhash64(
        F.count("*"), F.sum(F.xxhash64("change_id").cast("decimal(20,0)"))
    )
    min_received_at = F.min("received_at").cast("string")
    max_received_at = F.max("received_at").cast("string")
    # Safe to collect: there is only one small row per calendar period.
    period_stats = (
        feed.groupBy(period)
        .agg(F.hex(fingerprint), F.count("*"), min_received_at, max_received_at)
        .collect()
    )
    # Filter on a timestamp range rather than the period expression so that Parquet can skip row groups.
    return [
        _Batch(
            period_id,
            f"{period_id}-{digest}",
            n_changes,
            feed.filter(F.col("received_at").between(start, end)),
        )
        for period_id, digest, n_changes, start, end in sorted(period_stats)
    ]


def _chain_batch_label(earlier: _Batch, batch: _Batch) -> _Batch:
    """Return `batch` with its label hash-chained to the previous one, since its result depends on earlier batches."""
    digest = blake2b(
        f"{earlier.label} {batch.label}".encode(), digest_size=8
    ).hexdigest()
    return batch._replace(label=f"{batch.period}-{digest}")


def _month_start_date(month: Column) -> Column:
    return F.make_date(F.floor(month / 100), month % 100, F.lit(1))


def _to_history_rows(profile_changes: DataFrame) -> DataFrame:
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.isnull("profile"), "deleted")
        .otherwise("updated")
    )
    changed = profile_changes.filter("NOT profile <=> before")
    return changed.select(
        _month_start_date(F.col("step")).alias("batch_month"),
        HCP_ID,
        action.alias("action"),
        "profile.*",
    )


def _read_history(history: Table) -> DataFrame:
    """Read the full history. Each version replaces the rows from the month in its label onwards."""
    rows = create_small_df(history.spark, [], _HISTORY_SCHEMA)
    for version in history.versions():
        earlier = rows.filter(
            F.col("batch_month") < _month_start_date(F.lit(int(version.label)))
        )
        rows = earlier.union(
            history.spark.read.schema(_HISTORY_SCHEMA).parquet(version.path)
        )
    return rows
