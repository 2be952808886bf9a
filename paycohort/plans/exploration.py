"""Exploratory analysis jobs over the payments as reported, without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycohort.operators import (
    cohorts,
    concentration,
    distributions,
    market,
    quality,
    trends,
)
from paycohort.operators.cleaning import cast_numeric_columns
from paycohort.operators.frames import combine_summaries
from paycohort.operators.skew import apply_in_bounded_partitions
from paycohort.operators.tallies import n_rows, aggregate_grouping_sets, tally
from paycohort.plans.inputs import read_raw_payments, read_typed_payments
from paycohort.runtime import materialise, run_concurrently
from paycohort.schema import (
    DATE,
    HCP_ID,
    NATURE,
    PAYER,
    PROFILE_YEAR,
    RECIPIENT_TYPE,
    SPECIALTY_PATH,
    YEAR,
)
from paycohort.sources.warehouse import Warehouse


def amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for the parseable amounts. The quantiles are exact."""
    return distributions.describe_amounts(
        distributions.compute_amount_frequencies(read_typed_payments(spark, data_dir))
    )


def amount_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Build histograms of payment amounts, with one row per scale and bin.

    On the `raw` scale, a few large outliers push most payments into the first bin, so `clipped` caps amounts
    at the 99th percentile and `log` uses ln(1 + amount).
    """
    return distributions.build_amount_histograms(
        distributions.compute_amount_frequencies(read_typed_payments(spark, data_dir)),
        bins,
    )


def amount_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute Gaussian kernel density estimates on the `raw` and `log` scales, to overlay on the histograms."""
    return distributions.estimate_amount_density(
        distributions.compute_amount_frequencies(read_typed_payments(spark, data_dir)),
        points,
    )


def payments_per_hcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mean, median and maximum number of payments per HCP across all years."""
    return distributions.describe_engagement(
        distributions.compute_engagement_frequencies(read_raw_payments(spark, data_dir))
    )


def engagement_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Build a histogram of payment counts per HCP. The top 1% of HCPs are counted in the last bin."""
    return distributions.build_engagement_histogram(
        distributions.compute_engagement_frequencies(
            read_raw_payments(spark, data_dir)
        ),
        bins,
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments for every recipient type and for the most frequent values of three other dimensions.

    Returns one row per `dimension` and `position`, for six natures, eight specialty paths and eight manufacturers.
    """
    return market.count_top_categories(read_raw_payments(spark, data_dir))


def specialty_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each leaf specialty by payment count and by spend. The two ranks often differ."""
    return market.rank_specialties(read_typed_payments(spark, data_dir))


def high_value_specialties(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` highest-paid leaf specialties that rank higher by spend than by payment count."""
    return market.get_high_value_specialties(specialty_value_rank(spark, data_dir), k)


def manufacturer_specialty_crosstab(
    spark: SparkSession, data_dir: str, k: int = 8
) -> DataFrame:
    """Cross-tabulate payment counts for the `k` most frequent manufacturers and leaf specialties."""
    return market.build_manufacturer_specialty_crosstab(
        read_raw_payments(spark, data_dir), k
    )


def nature_mix(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Compare payment and spend percentages for the top `k` natures by spend. Meals, say, are frequent but cheap."""
    return market.compute_nature_mix(read_typed_payments(spark, data_dir), k)


def market_share(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the market share of the top `k` manufacturers by spend.

    `cumulative_pct` sums the rounded shares, so at positions 5 and 10 it is the standard concentration ratio.
    """
    return market.market_share(read_typed_payments(spark, data_dir), k)


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment count and spend per program year and month. `is_peak` flags the month with most payments."""
    return trends.compute_monthly_seasonality(read_typed_payments(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise spend and HCP reach per program year, with the year-over-year change."""
    return trends.summarise_by_year(read_typed_payments(spark, data_dir))


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lorenz curve: one row per HCP, highest-paid first, with the cumulative share of total spend."""
    return concentration.lorenz_curve(
        _rank_hcps_by_spend(read_typed_payments(spark, data_dir))
    )


def _rank_hcps_by_spend(payments: DataFrame) -> DataFrame:
    return concentration.rank_by_spend(concentration.sum_spend_by_hcp(payments))


def _find_duplicate_groups(raw: DataFrame, hcp_totals: DataFrame) -> DataFrame:
    """Find duplicate groups in partitions sized from `hcp_totals`. Duplicates share an HCP ID, the partition key."""
    partition_key = F.coalesce(HCP_ID, F.lit("")).alias("owner")
    key_counts = hcp_totals.groupBy(partition_key).agg(
        n_rows(hcp_totals).alias("count")
    )
    return apply_in_bounded_partitions(
        raw.select("*", partition_key), "owner", quality.duplicate_groups, key_counts
    ).drop("owner")


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROFILE_YEAR,
) -> DataFrame:
    """Write this module's tables and the main quality and cohort tables, reusing intermediate aggregates.

    Returns one row of key metrics: the median amount, the peak month, the change from `year` to the next,
    spend concentration and the retention rate.
    """
    warehouse = Warehouse(spark, output_dir)
    raw = read_raw_payments(spark, data_dir)
    payments = cast_numeric_columns(raw)
    # Three scans, plus one each for duplicates, missing values and exclusivity. All other tables reuse these aggregates.
    amount_freqs, hcp_totals, (category_totals, daily_totals) = run_concurrently(
        lambda: materialise(distributions.compute_amount_frequencies(payments)),
        lambda: tally(payments, HCP_ID, YEAR, RECIPIENT_TYPE, SPECIALTY_PATH),
        lambda: aggregate_grouping_sets(
            payments, [RECIPIENT_TYPE, SPECIALTY_PATH, PAYER, NATURE], [YEAR, DATE]
        ),
    )
    duplicates, engagement_freqs, ranked_specialties, ranked_hcps = run_concurrently(
        lambda: materialise(_find_duplicate_groups(raw, hcp_totals)),
        lambda: materialise(distributions.compute_engagement_frequencies(hcp_totals)),
        lambda: market.rank_specialties(category_totals),
        lambda: _rank_hcps_by_spend(hcp_totals),
    )
    table_builders = {
        "quality_report": lambda: quality.quality_report(
            duplicates, hcp_totals, category_totals, category_totals, daily_totals
        ),
        "duplicate_rows": lambda: quality.expand_duplicate_groups(duplicates),
        "missing_profile": lambda: quality.profile_missing_values(raw),
        "missing_by_type": lambda: quality.count_missing_ids_by_type(hcp_totals),
        "spelling_variants": lambda: quality.find_spelling_variants(category_totals),
        "amount_describe": lambda: distributions.describe_amounts(amount_freqs),
        "amount_histograms": lambda: distributions.build_amount_histograms(
            amount_freqs
        ),
        "amount_density": lambda: distributions.estimate_amount_density(amount_freqs),
        "payments_per_hcp": lambda: distributions.describe_engagement(engagement_freqs),
        "engagement_histogram": lambda: distributions.build_engagement_histogram(
            engagement_freqs
        ),
        "category_counts": lambda: market.count_top_categories(category_totals),
        "specialty_value_rank": lambda: ranked_specialties,
        "high_value_specialties": lambda: market.get_high_value_specialties(
            ranked_specialties
        ),
        "manufacturer_specialty_crosstab": lambda: market.build_manufacturer_specialty_crosstab(
            category_totals
        ),
        "nature_mix": lambda: market.compute_nature_mix(category_totals),
        "market_share": lambda: market.market_share(category_totals),
        "monthly_seasonality": lambda: trends.compute_monthly_seasonality(daily_totals),
        "yearly_summary": lambda: trends.summarise_by_year(hcp_totals),
        "lorenz_curve": lambda: concentration.lorenz_curve(ranked_hcps),
        "pareto_figures": lambda: concentration.compute_pareto_metrics(ranked_hcps),
        "retention_summary": lambda: cohorts.summarise_retention(
            hcp_totals, year, year + 1
        ),
        "exclusivity_retention": lambda: cohorts.compute_retention_by_exclusivity(
            payments, year, year + 1
        ),
    }
    tables = warehouse.replace_all(table_builders)
    return combine_summaries(
        tables["amount_describe"].select(F.col("p50").alias("median_amount")),
        trends.get_peak_month(tables["monthly_seasonality"]),
        tables["yearly_summary"]
        .filter(F.col(YEAR) == year + 1)
        .select("amount_change_pct", "hcp_change_pct"),
        tables["pareto_figures"],
        market.compute_concentration_ratios(tables["market_share"]),
        tables["retention_summary"].select("retention_rate"),
    )
