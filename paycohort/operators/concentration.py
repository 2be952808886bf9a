"""Spend concentration: exact Lorenz curves and the metrics derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.functions.money import (
    combine_totals,
    from_components,
    desc_sort_keys,
    percent,
    ratio,
    sum_of_totals,
    to_components,
    total,
)
from paycohort.operators.ordering import add_running_totals
from paycohort.operators.tallies import sum_amounts
from paycohort.schema import AMOUNT, HCP_ID, PAYER, STATE, YEAR

PARETO_PCT = 80


def sum_spend_by_hcp(payments: DataFrame) -> DataFrame:
    """Return the exact total `spend` for each non-null HCP id."""
    return (
        payments.filter(F.col(HCP_ID).isNotNull())
        .groupBy(HCP_ID)
        .agg(sum_amounts(payments).alias("spend"))
    )


def rank_by_spend(
    totals: DataFrame, party_col: str = HCP_ID, by: Sequence[str] = ()
) -> DataFrame:
    """Rank parties by descending `spend`, adding running and overall totals of `parties` and `spend`."""
    ranked = add_running_totals(
        totals,
        [*desc_sort_keys("spend"), party_col],
        {"parties": F.lit(1), **to_components("spend")},
        by,
    )
    return ranked.withColumns(
        {name: from_components(name) for name in ("running_spend", "overall_spend")}
    )


def lorenz_curve(ranked: DataFrame) -> DataFrame:
    """Return the cumulative shares of HCPs and of spend at each HCP in the output of `rank_by_spend`."""
    overall_spend = F.col("overall_spend.value")
    return ranked.select(
        HCP_ID,
        F.col("running_parties").alias("position"),
        F.col("spend.value").alias("total_amount"),
        ratio("running_parties", "overall_parties").alias("hcp_share"),
        F.when(overall_spend > 0, ratio("running_spend.value", overall_spend)).alias(
            "cumulative_share"
        ),
    )


def compute_pareto_metrics(ranked: DataFrame) -> DataFrame:
    """Compute the percentage of HCPs within 80% of spend and the top decile's share from `rank_by_spend` output."""
    return ranked.agg(*_pareto_metric_exprs(F.lit(True)))


def compute_state_concentration(payments: DataFrame) -> DataFrame:
    """Compute HCP and manufacturer spend concentration per state and year from cleaned payments.

    Both party types are aggregated and ranked in the same pass, as separate groups.
    """
    party_totals = (
        payments.dropna(subset=[STATE, YEAR])
        .unpivot([STATE, YEAR, AMOUNT], [HCP_ID, PAYER], "role", "party")
        .filter(F.col("party").isNotNull())
        .groupBy(STATE, YEAR, (F.col("role") == HCP_ID).alias("is_hcp"), "party")
        .agg(total(AMOUNT).alias("spend"))
    )
    is_hcp = F.col("is_hcp")
    top5_payer_spend = _sum_spend_where(~is_hcp & (F.col("running_parties") <= 5))
    return (
        rank_by_spend(party_totals, "party", by=[STATE, YEAR, "is_hcp"])
        .groupBy(F.col(STATE).alias("state"), YEAR)
        .agg(
            F.count_if(is_hcp).alias("n_hcps"),
            _sum_spend_where(is_hcp).alias("total_amount"),
            *_pareto_metric_exprs(is_hcp),
            _percent_of_spend(top5_payer_spend, is_hcp).alias("top5_manufacturer_pct"),
        )
    )


def _pareto_metric_exprs(is_hcp: Column) -> list[Column]:
    """Build the Pareto aggregate expressions.

    The HCP whose spend crosses the 80% threshold is excluded. Groups of fewer than ten HCPs have no top decile.
    """
    within_threshold = is_hcp & (
        combine_totals({"running_spend": 100, "overall_spend": -PARETO_PCT}) <= 0
    )
    in_top_decile = is_hcp & (F.col("running_parties") * 10 <= F.col("overall_parties"))
    return [
        F.when(
            _sum_spend_where(is_hcp) > 0,
            percent(F.count_if(within_threshold), F.count_if(is_hcp)),
        ).alias("hcp_pct_for_80"),
        _percent_of_spend(_sum_spend_where(in_top_decile), is_hcp).alias(
            "top_decile_pct"
        ),
    ]


def _sum_spend_where(condition: Column) -> Column:
    return sum_of_totals(F.when(condition, F.col("spend")))["value"]


def _percent_of_spend(spend: Column, is_hcp: Column) -> Column:
    total_spend = _sum_spend_where(is_hcp)
    return F.when(total_spend > 0, percent(spend, total_spend))
