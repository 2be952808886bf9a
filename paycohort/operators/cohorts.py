"""Cohort retention: HCPs paid in one year and again in a later year, overall and by state or manufacturer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.functions.money import percent, ratio, sum_of_totals, total
from paycohort.functions.text import normalised
from paycohort.operators.frames import scalar_aggregate, union_by_name
from paycohort.runtime import materialise
from paycohort.schema import (
    AMOUNT,
    HCP_ID,
    LABEL,
    PAYER,
    PROFILE_YEAR,
    STATE,
    TARGET_YEAR,
    YEAR,
)


def compute_cohort_membership(
    payments: DataFrame, year: int, target_year: int, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate typed payments in either year by non-null HCP id into `in_cohort`, `paid_later` and any `extra_aggs`."""
    return (
        payments.filter(F.col(HCP_ID).isNotNull() & F.col(YEAR).isin(year, target_year))
        .groupBy(HCP_ID)
        .agg(
            F.bool_or(F.col(YEAR) == year).alias("in_cohort"),
            F.bool_or(F.col(YEAR) == target_year).alias("paid_later"),
            *extra_aggs,
        )
    )


def build_retention_labels(
    payments: DataFrame, year: int = PROFILE_YEAR, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Label each HCP paid in `year`: `retenu` is 1 if they were also paid in `target_year`, otherwise 0."""
    members = compute_cohort_membership(payments, year, target_year).filter("in_cohort")
    return members.select(HCP_ID, F.col("paid_later").cast("int").alias(LABEL))


def classify_cohort_status(
    payments: DataFrame, year: int = PROFILE_YEAR, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Classify each HCP paid in either year as `retained`, `lost` or `new`."""
    status = (
        F.when(~F.col("in_cohort"), "new")
        .when(F.col("paid_later"), "retained")
        .otherwise("lost")
    )
    return compute_cohort_membership(payments, year, target_year).select(
        HCP_ID, status.alias("status")
    )


def summarise_retention(
    payments: DataFrame, year: int = PROFILE_YEAR, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Return the cohort size, retained and lost counts, and retention rate (0 for an empty cohort)."""
    n_retained = F.count_if(F.col(LABEL) == 1)
    return build_retention_labels(payments, year, target_year).agg(
        F.count("*").alias("n_cohort"),
        n_retained.alias("n_retained"),
        (F.count("*") - n_retained).alias("n_lost"),
        F.coalesce(F.avg(LABEL), F.lit(0.0)).alias("retention_rate"),
    )


def compute_retention_by_exclusivity(
    payments: DataFrame, year: int = PROFILE_YEAR, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Compare retention between HCPs paid by exactly one manufacturer in `year` and the rest of the cohort."""
    payer = F.when(F.col(YEAR) == year, normalised(PAYER))
    members = compute_cohort_membership(
        payments,
        year,
        target_year,
        [(F.count_distinct(payer) == 1).alias("is_exclusive")],
    )
    group_counts = materialise(
        members.filter("in_cohort")
        .groupBy("is_exclusive")
        .agg(F.count("*").alias("n_hcps"), F.count_if("paid_later").alias("n_retained"))
    )
    return group_counts.select(
        "is_exclusive",
        "n_hcps",
        percent("n_hcps", scalar_aggregate(group_counts, F.sum("n_hcps"))).alias(
            "hcp_pct"
        ),
        "n_retained",
        ratio("n_retained", "n_hcps").alias("retention_rate"),
    )


def state_scorecard(
    payments: DataFrame, year: int = PROFILE_YEAR, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Summarise clean payments by state: cohort size, retention, moves to other states, spend and exclusivity."""
    extra_aggs = [
        F.count_if("in_cohort").alias("n_payments"),
        F.count_distinct(PAYER).alias("n_payers"),
    ]
    members = _aggregate_hcp_partner_pairs(
        payments.filter(F.col(STATE).isNotNull()), STATE, year, target_year, extra_aggs
    )
    return members.groupBy(F.col(STATE).alias("state")).agg(
        F.count("*").alias("n_hcps"),
        F.count_if("kept").alias("n_retained"),
        F.avg(F.col("kept").cast("int")).alias("retention_rate"),
        F.count_if(F.col("paid_later") & ~F.col("kept")).alias("n_moved"),
        sum_of_totals("spend")["value"].alias("total_spend"),
        F.avg("n_payments").alias("mean_payments"),
        F.count_if(F.col("n_payers") == 1).alias("n_exclusive"),
    )


def manufacturer_retention(
    payments: DataFrame, year: int = PROFILE_YEAR, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Summarise clean payments by manufacturer: HCPs retained, lost to a competitor or no longer paid at all."""
    members = _aggregate_hcp_partner_pairs(payments, PAYER, year, target_year)
    return members.groupBy(F.col(PAYER).alias("manufacturer")).agg(
        F.count("*").alias("n_hcps"),
        F.count_if("kept").alias("n_kept"),
        F.count_if(F.col("paid_later") & ~F.col("kept")).alias("n_switched"),
        F.count_if(~F.col("paid_later")).alias("n_lost"),
        F.avg(F.col("kept").cast("int")).alias("retention_rate"),
        F.count_if(F.col("n_partners") == 1).alias("n_exclusive"),
        sum_of_totals("spend")["value"].alias("total_amount"),
    )


def _aggregate_hcp_partner_pairs(
    payments: DataFrame,
    partner_col: str,
    year: int,
    target_year: int,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per HCP and non-null `partner_col` value in `year`, with its `spend` and retention flags.

    `kept` is true if the pair also occurs in `target_year`, and `paid_later` if the HCP occurs in that year
    with any partner. `n_partners` counts the HCP's partners in `year`.
    """
    cohort_payments = payments.filter(
        (F.col(YEAR) == year) & F.col(partner_col).isNotNull()
    ).withColumn("in_cohort", F.lit(True))
    target_pairs = (
        payments.filter(F.col(YEAR) == target_year)
        .select(HCP_ID, partner_col)
        .distinct()
    )
    pairs = materialise(
        union_by_name(
            [cohort_payments, target_pairs.withColumn("in_cohort", F.lit(False))]
        )
        .groupBy(HCP_ID, partner_col)
        .agg(
            F.bool_or("in_cohort").alias("is_member"),
            F.bool_or(~F.col("in_cohort")).alias("kept"),
            total(AMOUNT).alias("spend"),
            *extra_aggs,
        )
    )
    per_hcp = pairs.groupBy(HCP_ID).agg(
        F.bool_or("kept").alias("paid_later"),
        F.count_if("is_member").alias("n_partners"),
    )
    return pairs.filter("is_member").join(per_hcp, HCP_ID)
