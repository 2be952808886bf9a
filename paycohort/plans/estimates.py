"""Approximate jobs that trade a small, known error for a much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paycohort.operators import sketches
from paycohort.operators.concentration import sum_spend_by_hcp
from paycohort.plans.inputs import read_typed_payments
from paycohort.sources.warehouse import Warehouse


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles and the 99th percentile per year and nature in one pass, within 0.025% rank error."""
    return sketches.estimate_amount_quantiles(read_typed_payments(spark, data_dir))


def approx_hcp_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct HCPs per manufacturer and year, within a few percent. Null keys mark rollup totals.

    The sketches are written to the `reach_sketches` table and can be merged into other groupings.
    """
    reach_sketches = sketches.build_reach_sketches(read_typed_payments(spark, data_dir))
    return sketches.estimate_reach(
        Warehouse(spark, output_dir).replace("reach_sketches", reach_sketches)
    )


def approx_state_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate retention per state and year, within a few percent, without joining on HCP ID.

    Each cohort is stored as a sketch in the `cohort_sketches` table and intersected with the next year's.
    """
    cohort_sketches = sketches.build_cohort_sketches(
        read_typed_payments(spark, data_dir)
    )
    return sketches.estimate_state_retention(
        Warehouse(spark, output_dir).replace("cohort_sketches", cohort_sketches)
    )


def approx_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 100-point Lorenz curve: the share of spend received by the top 1%, 2%, ... 100% of HCPs."""
    return sketches.estimate_concentration_curve(
        sum_spend_by_hcp(read_typed_payments(spark, data_dir))
    )
