"""Jobs that measure retention and churn from one program year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paycohort.operators import churn, cohorts, concentration
from paycohort.plans.inputs import (
    read_cleaned_payments,
    read_payments_with_id,
    read_typed_payments,
)
from paycohort.schema import DATE, PROFILE_YEAR, TEXT, check_schema, struct


def cohort_status(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Classify each id paid in `year` or `year + 1` as `retained` (paid in both), `lost` or `new`."""
    return cohorts.classify_cohort_status(
        read_typed_payments(spark, data_dir), year, year + 1
    )


def retention_summary(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Return one row with the retention rate and underlying counts for the `year` cohort.

    Computed before cleaning, so the empty id counts as one HCP.
    """
    return cohorts.summarise_retention(
        read_typed_payments(spark, data_dir), year, year + 1
    )


def exclusivity_retention(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Compare retention between HCPs with a single payer and all other HCPs, one row per group."""
    return cohorts.compute_retention_by_exclusivity(
        read_typed_payments(spark, data_dir), year, year + 1
    )


def churn_six_month_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect churn by inactivity, returning one row per HCP payment gap longer than six calendar months.

    If there is no later payment, `next_payment_date` is null and the gap runs to the end of the data.
    Payments prepared without a date column fail schema validation.
    """
    # Gaps depend only on distinct dates, so the id filter is the only cleaning step that affects the result.
    payments, _ = read_payments_with_id(spark, data_dir)
    check_schema("payments", payments.schema, struct(**{DATE: TEXT}))
    return churn.find_payment_gaps(payments, months=6)


def churn_spend_drop(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Return one row per HCP paid in `year`, flagged `at_risk` if spend drops by more than half the next year."""
    return churn.compute_spend_drops(
        read_cleaned_payments(spark, data_dir), year, year + 1
    )


def state_scorecard(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Summarise each state's `year` cohort: size, spend, and HCPs retained in-state or only in other states."""
    return cohorts.state_scorecard(
        read_cleaned_payments(spark, data_dir), year, year + 1
    )


def state_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend concentration across HCPs and across manufacturers for each state and year."""
    return concentration.compute_state_concentration(
        read_cleaned_payments(spark, data_dir)
    )


def manufacturer_retention(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Compute each manufacturer's HCP retention from `year` to `year + 1`.

    An HCP is *kept* if paid again by the same manufacturer, *switched* if paid only by others, and otherwise *lost*.
    """
    return cohorts.manufacturer_retention(
        read_cleaned_payments(spark, data_dir), year, year + 1
    )
