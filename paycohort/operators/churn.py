"""Churn signals beyond a year without payments (payment gaps and spend drops), and the spend at risk from churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paycohort.functions.money import (
    combine_totals,
    desc_sort_keys,
    percent,
    sum_of_totals,
    total,
)
from paycohort.functions.parsing import parse_date
from paycohort.operators.cohorts import compute_cohort_membership
from paycohort.operators.frames import scalar_aggregate
from paycohort.operators.ordering import add_running_totals
from paycohort.runtime import materialise
from paycohort.schema import (
    AMOUNT,
    DATE,
    HCP_ID,
    LABEL,
    PAYER,
    PROFILE_YEAR,
    SPECIALTY,
    TARGET_YEAR,
    YEAR,
)


def find_payment_gaps(payments: DataFrame, months: int = 6) -> DataFrame:
    """Return every gap of more than `months` calendar months in an HCP's payments.

    The gap after an HCP's last payment ends at the latest date in the data. No qualifying gap fits
    inside a bucket of `28 * months` days, so only an HCP's first and last payment per bucket are
    needed. This reduces the data to a few rows per HCP and year, regardless of payment volume.
    """
    day = F.col("day")
    date_buckets = materialise(
        payments.select(HCP_ID, parse_date(F.col(DATE)).alias("day"))
        .groupBy(HCP_ID, F.floor(F.unix_date(day) / (28 * months)).alias("stretch"))
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_payment_date"))
    ).dropna()
    gap_start = F.col("last_payment_date")
    gaps = date_buckets.select(
        HCP_ID,
        gap_start,
        F.add_months(gap_start, months).alias("churn_date"),
        F.lead("first_day")
        .over(Window.partitionBy(HCP_ID).orderBy("stretch"))
        .alias("next_payment_date"),
    )
    gap_end = F.coalesce(
        "next_payment_date", scalar_aggregate(date_buckets, F.max(gap_start))
    )
    return gaps.filter(gap_end > F.col("churn_date")).withColumn(
        "gap_days", F.datediff(gap_end, gap_start)
    )


def compute_spend_drops(
    payments: DataFrame, year: int = PROFILE_YEAR, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Sum each cohort member's clean payments in both years and flag drops of more than 50% as `at_risk`."""
    totals = [
        total(F.when(F.col(YEAR) == program_year, F.col(AMOUNT))).alias(name)
        for name, program_year in (("before", year), ("after", target_year))
    ]
    before = F.col("before.value")
    after = F.col("after.value")
    members = compute_cohort_membership(payments, year, target_year, totals).filter(
        "in_cohort"
    )
    return members.select(
        HCP_ID,
        before.alias(f"total_{year}"),
        after.alias(f"total_{target_year}"),
        F.when(
            before > 0, percent(combine_totals({"after": 1, "before": -1}), before)
        ).alias("change_pct"),
        F.col("paid_later").cast("int").alias(LABEL),
        ((before > 0) & (combine_totals({"after": 2, "before": -1}) < 0)).alias(
            "at_risk"
        ),
    )


def spend_at_risk(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Sum clean payments to HCPs predicted to churn, by manufacturer and the HCP's specialty in `scores`."""
    is_predicted_churn = F.col("prediction") == 0
    by_manufacturer_hcp = payments.dropna(subset=PAYER).groupBy(
        F.col(PAYER).alias("manufacturer"), HCP_ID
    )
    segments = (
        by_manufacturer_hcp.agg(total(AMOUNT).alias("spend"))
        .join(scores.select(HCP_ID, SPECIALTY, "proba", "prediction"), HCP_ID)
        .groupBy("manufacturer", SPECIALTY)
        .agg(
            F.count("*").alias("n_hcps"),
            F.count_if(is_predicted_churn).alias("n_at_risk"),
            F.avg("proba").alias("mean_proba"),
            sum_of_totals("spend")["value"].alias("total_amount"),
            sum_of_totals(F.when(is_predicted_churn, F.col("spend"))).alias("at_risk"),
        )
    )
    ranked = add_running_totals(
        segments,
        [*desc_sort_keys("at_risk"), SPECIALTY],
        {"cells": F.lit(1)},
        ["manufacturer"],
    )
    priority = F.col("running_cells").cast("int").alias("priority")
    return ranked.select(
        *segments.drop("at_risk").columns,
        F.col("at_risk.value").alias("amount_at_risk"),
        priority,
    )
