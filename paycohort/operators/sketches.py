"""Approximate aggregations using compact, storable and mergeable sketches, for when exact results are too costly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.functions.money import (
    from_components,
    ratio,
    sum_of_totals,
    to_components,
)
from paycohort.functions.text import normalised
from paycohort.operators.cleaning import drop_missing_hcp_ids
from paycohort.operators.distributions import QUANTILES
from paycohort.operators.frames import union_by_name
from paycohort.operators.ordering import add_running_totals
from paycohort.schema import AMOUNT, HCP_ID, NATURE, PAYER, STATE, YEAR

# 2^14 buckets per sketch give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def estimate_amount_quantiles(payments: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate quartiles and the 99th percentile per year and nature, with rank error at most `1 / accuracy`."""
    estimates = F.percentile_approx(AMOUNT, list(QUANTILES.values()), accuracy)
    return (
        payments.dropna(subset=[YEAR, NATURE])
        .groupBy(YEAR, NATURE)
        .agg(
            F.count(AMOUNT).alias("n_amounts"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
        .filter("n_amounts > 0")
    )


def build_reach_sketches(payments: DataFrame) -> DataFrame:
    """Count payments and build a HyperLogLog sketch of HCP IDs (at most 16 KB) per manufacturer and year."""
    per_spelling = (
        drop_missing_hcp_ids(payments)
        .dropna(subset=[PAYER, YEAR])
        .groupBy(PAYER, YEAR)
        .agg(
            F.count("*").alias("n_payments"),
            F.hll_sketch_agg(HCP_ID, SKETCH_BITS).alias("hcps"),
        )
    )
    return per_spelling.groupBy(normalised(PAYER).alias("manufacturer"), YEAR).agg(
        F.sum("n_payments").alias("n_payments"), F.hll_union_agg("hcps").alias("hcps")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct HCPs per manufacturer and year from `build_reach_sketches`. Null keys mark rollup totals."""
    agg_exprs = [
        F.coalesce(F.sum("n_payments"), F.lit(0)).alias("n_payments"),
        F.hll_sketch_estimate(F.hll_union_agg("hcps")).alias("approx_hcps"),
    ]
    grouping_sets = ["manufacturer", YEAR], ["manufacturer"], [YEAR], []
    return union_by_name(
        sketches.groupBy(*keys).agg(*agg_exprs) for keys in grouping_sets
    )


def build_cohort_sketches(payments: DataFrame) -> DataFrame:
    """Build a theta sketch of HCP IDs (at most 256 KB) per state and year. Theta sketches support intersection."""
    return (
        drop_missing_hcp_ids(payments)
        .dropna(subset=[STATE, YEAR])
        .groupBy(F.col(STATE).alias("state"), YEAR)
        .agg(F.theta_sketch_agg(HCP_ID, SKETCH_BITS).alias("hcps"))
    )


def estimate_state_retention(sketches: DataFrame) -> DataFrame:
    """Estimate year-over-year cohort retention within each state from `build_cohort_sketches`."""
    next_year_sketches = sketches.select(
        "state",
        F.try_subtract(YEAR, F.lit(1)).alias(YEAR),
        F.col("hcps").alias("next_hcps"),
    )
    cohort_size = F.rint(F.theta_sketch_estimate("hcps")).cast("long")
    overlap_size = F.rint(
        F.theta_sketch_estimate(F.theta_intersection("hcps", "next_hcps"))
    ).cast("long")
    return (
        sketches.join(next_year_sketches, ["state", YEAR])
        .select(
            "state",
            YEAR,
            cohort_size.alias("approx_cohort"),
            F.least(overlap_size, cohort_size).alias("approx_retained"),
        )
        .withColumn("retention_rate", ratio("approx_retained", "approx_cohort"))
    )


def estimate_concentration_curve(
    totals: DataFrame, resolution: float = 0.002
) -> DataFrame:
    """Estimate the share of total `spend` received by the top 1% to 100% of HCPs, without ranking them.

    HCP totals are grouped into logarithmic buckets of relative width `resolution`, and the curve is
    linearly interpolated within each bucket. Each point is off by less than `resolution / 4` of all HCPs.
    """
    spend = F.col("spend")
    bucket_size = F.col("members")
    running_count = F.col("running_members")
    sign = F.signum(spend["value"])
    bucket_index = sign * F.floor(F.log(F.abs(spend["value"])) / math.log1p(resolution))
    buckets = totals.groupBy(sign.alias("side"), bucket_index.alias("band")).agg(
        F.count("*").alias("members"), sum_of_totals(spend).alias("spend")
    )
    cumulative = add_running_totals(
        buckets,
        [F.desc("side"), F.desc("band")],
        {"members": bucket_size, **to_components("spend")},
    )
    running_spend, overall_spend = (
        from_components(name)["value"] for name in ("running_spend", "overall_spend")
    )

    # Interpolate each percentage in the one bucket where the running HCP count reaches it.
    first_pct = F.expr(
        "(running_members - members) * 100 div overall_members + 1"
    ).cast("int")
    last_pct = F.expr("running_members * 100 div overall_members").cast("int")
    n_hcps = F.col("overall_members")
    excess_fraction = ratio(
        running_count * 100 - n_hcps * F.col("top_pct"), bucket_size * 100
    )
    interpolated_spend = running_spend - spend["value"] * excess_fraction
    return (
        cumulative.filter((overall_spend > 0) & (first_pct <= last_pct))
        .withColumn("top_pct", F.explode(F.sequence(first_pct, last_pct)))
        .select(
            "top_pct",
            n_hcps.alias("n_hcps"),
            ratio(interpolated_spend, overall_spend).alias("amount_share"),
        )
    )
