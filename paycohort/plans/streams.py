"""Streaming jobs that process all available input, stop, and return their output table.

When rerun with the same `output_dir`, they resume from their checkpoint and read only new files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paycohort.schema import PROFILE_YEAR
from paycohort.sources.warehouse import Warehouse
from paycohort.streaming import monthly, payments, replies
from paycohort.streaming.arrivals import (
    DEFAULT_BATCH_LIMITS,
    BatchLimits,
    process_backlog,
)


def stream_clean_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: BatchLimits = DEFAULT_BATCH_LIMITS,
) -> DataFrame:
    """Run the streaming equivalent of `clean_payments`. Duplicates are dropped however late they arrive."""
    warehouse = Warehouse(spark, output_dir)
    process_backlog(
        spark, data_dir, "payments_raw", warehouse, payments.append_clean_payments, pace
    )
    return payments.read_streamed_payments(warehouse)


def stream_hcp_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROFILE_YEAR,
    pace: BatchLimits = DEFAULT_BATCH_LIMITS,
) -> DataFrame:
    """Maintain the running payment count, spend, manufacturer count and latest date per HCP paid in `year`.

    Any payment in the following year sets `retenu` to 1, even if it arrives out of order.
    """
    warehouse = Warehouse(spark, output_dir)
    engagement_fn = partial(payments.track_engagement, year=year, target_year=year + 1)
    process_backlog(spark, data_dir, "payments_raw", warehouse, engagement_fn, pace)
    return payments.engagement_table(warehouse).read()


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: BatchLimits = DEFAULT_BATCH_LIMITS,
) -> DataFrame:
    """Maintain totals per program year and month, using the latest version of each record in the feed.

    A correction retracts the payment from its previous month, and months with no remaining payments are removed.
    """
    warehouse = Warehouse(spark, output_dir)
    process_backlog(
        spark, data_dir, "payment_feed", warehouse, monthly.keep_monthly_totals, pace
    )
    return monthly.MonthlyTotals(warehouse).read()


def stream_guard_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: BatchLimits = DEFAULT_BATCH_LIMITS,
) -> DataFrame:
    """Maintain the reply count and refusal rate per UTC day and language model."""
    warehouse = Warehouse(spark, output_dir)
    process_backlog(
        spark, data_dir, "model_replies", warehouse, replies.count_refusals, pace
    )
    return replies.guard_counts_table(warehouse).read()
