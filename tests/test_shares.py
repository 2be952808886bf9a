"""Tests that payment deduplication processes a bounded number of rows per task. All payments are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paycohort.operators import cleaning, skew
from paycohort.plans.inputs import read_cleaned_payments, load_profiles
from tests.support import assert_rows_equal, create_data_dir, payment, make_raw_payments

PAYMENTS = [
    payment(str(n % 200), f"{n % 7}.50", str(2022 + n % 3), payer=payer_variant)
    for n in range(1000)
    for payer_variant in ("Acme", " ACME")
]

CLEANING_JOBS = [
    "engagement_kpis",
    "manufacturer_retention",
    "state_scorecard",
    "churn_spend_drop",
    "cleaning_comparison",
]


def groups_before_shuffle(plan: str, column: str) -> bool:
    """Return whether rows are grouped by `column` between a scan and the first shuffle."""
    scan_stages = [
        fragment.rpartition("Exchange")[2] for fragment in plan.split("FileScan")[:-1]
    ]
    return any(
        "Aggregate" in operator and column in operator
        for stage in scan_stages
        for operator in stage.splitlines()
    )


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    return plans


def test_partition_size_stays_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 100)
    for n_rows in (1000, 3000):
        data_dir = create_data_dir(
            tmp_path / str(n_rows),
            payments_raw=[payment(str(n)) for n in range(n_rows)],
        )
        partition_sizes = dict(
            read_cleaned_payments(spark, data_dir)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        assert (
            sum(partition_sizes.values()) == n_rows
            and max(partition_sizes.values()) < 150
        )


def test_skewed_and_non_skewed_hcps_are_cleaned_identically(
    spark, tmp_path, spread_out
):
    payments = PAYMENTS + [
        payment("light"),
        payment("light"),
        payment("light", "1.00"),
        payment(None),
        payment(""),
    ]
    expected_df = cleaning.tidy(
        cleaning.cast_numeric_columns(
            cleaning.drop_missing_hcp_ids(make_raw_payments(spark, payments))
        )
    )
    assert_rows_equal(
        read_cleaned_payments(spark, create_data_dir(tmp_path, payments_raw=payments)),
        expected_df,
    )
