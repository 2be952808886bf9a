"""Time trends in typed payments: seasonality and year-over-year change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.functions.money import (
    combine_totals,
    percent,
    ratio,
    round_half_even,
    sum_of_totals,
)
from paycohort.functions.parsing import parse_date
from paycohort.operators.frames import scalar_aggregate
from paycohort.operators.tallies import n_rows, sum_amounts
from paycohort.runtime import materialise
from paycohort.schema import DATE, HCP_ID, YEAR


def compute_monthly_seasonality(payments: DataFrame) -> DataFrame:
    """Aggregate payments and spend by program year and month. Flag the month with most payments, earliest on ties."""
    daily_totals = payments.groupBy(YEAR, DATE).agg(
        n_rows(payments).alias("n"), sum_amounts(payments).alias("spend")
    )
    monthly_totals = materialise(
        daily_totals.groupBy(YEAR, F.month(parse_date(F.col(DATE))).alias("month")).agg(
            F.sum("n").alias("n_payments"),
            sum_of_totals("spend")["value"].alias("total_amount"),
        )
    ).dropna(subset=[YEAR, "month"])
    sort_key = F.array(-F.col("n_payments"), YEAR, "month")
    return monthly_totals.withColumn(
        "is_peak", sort_key == scalar_aggregate(monthly_totals, F.min(sort_key))
    ).orderBy(YEAR, "month")


def get_peak_month(monthly_totals: DataFrame) -> DataFrame:
    """Return the peak month from the output of `compute_monthly_seasonality`."""
    return monthly_totals.filter("is_peak").select(
        F.col(YEAR).alias("peak_year"),
        F.col("month").alias("peak_month"),
        F.col("n_payments").alias("peak_payments"),
    )


def summarise_by_year(payments: DataFrame) -> DataFrame:
    """Return payments, spend and distinct HCPs per program year, with the year-over-year change in spend and HCPs."""
    yearly_totals = materialise(
        payments.groupBy(YEAR).agg(
            n_rows(payments).alias("n_payments"),
            sum_amounts(payments).alias("spend"),
            F.count_distinct(HCP_ID).alias("n_hcps"),
        )
    ).dropna(subset=[YEAR])
    prior_year_totals = yearly_totals.select(
        F.try_add(YEAR, F.lit(1)).alias(YEAR),
        F.col("spend").alias("spend_before"),
        F.col("n_hcps").alias("hcps_before"),
    )
    joined = yearly_totals.join(prior_year_totals, YEAR, "left").orderBy(YEAR)
    return joined.select(
        YEAR,
        "n_payments",
        F.col("spend.value").alias("total_amount"),
        "n_hcps",
        round_half_even(ratio("spend.value", "n_hcps"), 0).alias("amount_per_hcp"),
        percent(
            combine_totals({"spend": 1, "spend_before": -1}), "spend_before.value"
        ).alias("amount_change_pct"),
        percent(F.col("n_hcps") - F.col("hcps_before"), "hcps_before").alias(
            "hcp_change_pct"
        ),
    )
