"""Resolve a change feed of declarations, corrections and deletions that may be late, duplicated or out of order.

A record's current version is its change with the latest `published_at`, then the highest
`change_id`. Deletions are retained as tombstones; otherwise a late-arriving older change
would restore the record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paycohort.operators.cleaning import (
    drop_missing_hcp_ids,
    tidy,
    cast_numeric_columns,
)
from paycohort.operators.frames import union_by_name
from paycohort.operators.profiles import (
    compute_engagement_features,
    build_labelled_profiles,
)
from paycohort.operators.skew import broadcast_if_small, salted_join_min
from paycohort.runtime import materialise
from paycohort.schema import (
    FEATURE_COLUMNS,
    HCP_ID,
    LABEL,
    PAYMENT_COLUMNS,
    PROFILE_YEAR,
    REMOVED,
    TARGET_YEAR,
    YEAR,
)

RECORD_ID = "record_id"
VERSION_COLUMNS = ["published_at", "change_id"]
DELETED = "DELETED"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each record, using partial aggregation before the shuffle."""
    non_key_columns = [name for name in changes.columns if name != RECORD_ID]
    latest = changes.groupBy(RECORD_ID).agg(
        F.max_by(F.struct(*non_key_columns), F.struct(*VERSION_COLUMNS)).alias("winner")
    )
    return latest.select(RECORD_ID, "winner.*")


def get_superseding_changes(
    changes: DataFrame,
    read_versions: Callable[[DataFrame], DataFrame],
    remember: Sequence[str],
) -> DataFrame:
    """Return each record's latest change if the record is new or the change supersedes its stored version.

    `read_versions` reads only the part of the stored versions that may contain the changed records.
    `replaced` holds the `remember` columns of the superseded version, and is null for a new
    record. Downstream tables use it to retract the old version.
    """
    latest = materialise(get_latest_changes(changes))
    n_records, min_id, max_id = latest.agg(
        F.count("*"), F.min(RECORD_ID), F.max(RECORD_ID)
    ).first()
    # The range filter lets Parquet skip row groups; broadcasting a small batch avoids shuffling the rest.
    in_range = read_versions(latest).filter(
        F.col(RECORD_ID).between(F.lit(min_id), F.lit(max_id))
    )
    matched = in_range.join(
        broadcast_if_small(latest.select(RECORD_ID), n_records), RECORD_ID, "left_semi"
    )
    stored = matched.select(
        RECORD_ID,
        F.struct(*VERSION_COLUMNS).alias("stored"),
        F.struct(*remember).alias("replaced"),
    )
    is_newer = F.col("stored").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("stored"))
    return latest.join(stored, RECORD_ID, "left").filter(is_newer).drop("stored")


def filter_active_records(versions: DataFrame) -> DataFrame:
    """Return the records whose current version is not a deletion."""
    return versions.filter(F.col("change_type") != DELETED)


def compute_profile_changes(
    applied_changes: DataFrame,
    versions: DataFrame,
    year: int = PROFILE_YEAR,
    target_year: int = TARGET_YEAR,
) -> DataFrame:
    """Recompute the profiles of HCPs whose payments are affected by `applied_changes`.

    An HCP who is left without a profile gets a row marked as removed.
    """
    new_and_old_ids = F.explode(F.array(HCP_ID, F.col("replaced")[HCP_ID])).alias(
        HCP_ID
    )
    hcps = materialise(
        drop_missing_hcp_ids(applied_changes.select(new_and_old_ids)).distinct()
    )
    hcp_records = drop_missing_hcp_ids(filter_active_records(versions)).join(
        broadcast_if_small(hcps, hcps.count()), HCP_ID, "left_semi"
    )
    profiles = build_labelled_profiles(
        materialise(cast_numeric_columns(hcp_records.select(*PAYMENT_COLUMNS))),
        year,
        target_year,
        prepare=tidy,
    )
    return hcps.join(profiles, HCP_ID, "left").withColumn(
        REMOVED, F.col("n_payments").isNull()
    )


def compute_profile_changes_by_batch(
    changes: DataFrame, first_step: int, year: int, target_year: int
) -> DataFrame:
    """Compute profile changes for each batch from `first_step` onwards, where `step` is the batch number.

    Returns one row per step and affected HCP, with the new `profile` and the previous one in `before`;
    null means no profile. All steps are computed together, so a backlog needs only one pass over the changes.
    """
    step = F.col("step")
    # Collapse already processed steps into a single baseline step.
    batched_changes = changes.withColumn(
        "step", F.greatest(step, F.lit(first_step - 1))
    )
    payload = F.struct(*VERSION_COLUMNS, "change_type", *PAYMENT_COLUMNS)
    latest_per_step = batched_changes.groupBy(RECORD_ID, step).agg(
        F.max_by(payload, F.struct(*VERSION_COLUMNS)).alias("change")
    )
    record_window = Window.partitionBy(RECORD_ID).orderBy(step)
    versions = (
        latest_per_step.select(RECORD_ID, step, "change.*")
        .withColumn(
            "stored",
            F.max(F.struct(*VERSION_COLUMNS)).over(
                record_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(
            F.col("stored").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("stored"))
        )
        .withColumn("until", F.lead(step).over(record_window))
    )
    version_intervals = materialise(
        cast_numeric_columns(
            drop_missing_hcp_ids(filter_active_records(versions))
        ).select(RECORD_ID, step, "until", *PAYMENT_COLUMNS)
    )

    timeline = materialise(
        _build_profile_timeline(
            drop_missing_hcp_ids(batched_changes), version_intervals, year, target_year
        )
    )
    rebuild_steps = (
        timeline.filter("is_rebuilt")
        .groupBy(HCP_ID)
        .agg(F.collect_list(step).alias("steps"))
    )
    active_steps = F.filter(
        "steps",
        lambda s: (s >= step) & (F.col("until").isNull() | (s < F.col("until"))),
    )
    year_payments = materialise(
        salted_join_min(
            version_intervals.filter(F.col(YEAR) == year),
            rebuild_steps,
            HCP_ID,
            RECORD_ID,
        )
    )
    rebuilt_features = compute_engagement_features(
        year_payments.select(*PAYMENT_COLUMNS, F.explode(active_steps).alias("step")),
        [HCP_ID, "step"],
        tidy,
    )

    hcp_window = Window.partitionBy(HCP_ID).orderBy(step)
    # Wrap in a struct so that a rebuild with null features is also forward-filled.
    latest_features = F.last(
        F.when(F.col("is_rebuilt"), F.struct("features")), ignorenulls=True
    ).over(hcp_window)["features"]
    profile = F.struct(
        *(F.col("features")[name].alias(name) for name in FEATURE_COLUMNS), LABEL
    )
    return (
        timeline.join(
            rebuilt_features.select(
                HCP_ID, step, F.struct(*FEATURE_COLUMNS).alias("features")
            ),
            [HCP_ID, "step"],
            "left",
        )
        .select(
            HCP_ID,
            step,
            latest_features.alias("features"),
            (F.sum("n_gained").over(hcp_window) > 0).cast("int").alias(LABEL),
        )
        .select(HCP_ID, step, F.when(F.isnotnull("features"), profile).alias("profile"))
        .withColumn("before", F.lag("profile").over(hcp_window))
        .filter(step >= first_step)
    )


def _build_profile_timeline(
    changes: DataFrame, version_intervals: DataFrame, year: int, target_year: int
) -> DataFrame:
    """Return one row per step and affected HCP, given versions valid over the interval [`step`, `until`).

    Features can change only when a payment in `year` is added or removed; `is_rebuilt` flags those steps.
    The label is derived from `n_gained`, the net change in the number of `target_year` payments.
    """
    events = union_by_name(
        [
            changes.select(HCP_ID, "step"),
            version_intervals.select(HCP_ID, "step", YEAR, F.lit(1).alias("sign")),
            version_intervals.dropna(subset="until").select(
                HCP_ID, F.col("until").alias("step"), YEAR, F.lit(-1).alias("sign")
            ),
        ]
    )
    return events.groupBy(HCP_ID, "step").agg(
        F.bool_or(F.col(YEAR).eqNullSafe(year)).alias("is_rebuilt"),
        F.sum(F.when(F.col(YEAR) == target_year, F.col("sign")).otherwise(0)).alias(
            "n_gained"
        ),
    )
