"""Engagement profiles: one row per HCP and year, labelled with whether they are paid again.

Medians, modes and distinct counts are not additive across partial results. For a regular HCP,
one shuffle co-locates their rows and a single aggregation computes every measure. Skewed HCPs
have too many rows for that, so they are pre-aggregated into counts per value, which distributes
the work across the cluster. Both paths are exact and produce the same profile.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.functions.money import ratio, sum_of_totals, total
from paycohort.operators.ordering import add_cumulative_counts, most_frequent, quantile
from paycohort.operators.skew import split_and_repartition, prepare_lookup
from paycohort.runtime import materialise, run_concurrently
from paycohort.schema import (
    AMOUNT,
    FEATURE_COLUMNS,
    HCP_ID,
    LABEL,
    NATURE,
    PAYER,
    PROFILE_YEAR,
    SPECIALTY,
    STATE,
    TARGET_YEAR,
    TRACKED_NATURES,
    YEAR,
)

Transform = Callable[[DataFrame], DataFrame]


def as_they_are(payments: DataFrame) -> DataFrame:
    return payments


def build_labelled_profiles(
    payments: DataFrame,
    year: int = PROFILE_YEAR,
    target_year: int = TARGET_YEAR,
    prepare: Transform = as_they_are,
    keys: Sequence[str] = (HCP_ID,),
) -> DataFrame:
    """Build a profile for each HCP paid in `year`. `retenu` is 1 if they have any payment in `target_year`."""
    row_counts = materialise(
        payments.filter(F.col(YEAR).isin(year, target_year))
        .groupBy(*keys, YEAR)
        .count()
    )
    in_year = F.col(YEAR) == year
    features = compute_engagement_features(
        payments.filter(in_year), keys, prepare, row_counts.filter(in_year)
    )
    retained = row_counts.filter(F.col(YEAR) == target_year).select(
        *keys, F.lit(1).alias(LABEL)
    )
    return features.join(retained, list(keys), "left").fillna({LABEL: 0})


def yearly_profiles(
    payments: DataFrame,
    years: Sequence[int] | None = None,
    prepare: Transform = as_they_are,
) -> DataFrame:
    """Build a profile per HCP and year (all years, or `years`), labelled with retention in the following year.

    The label is null if the following year has no payments at all, as the outcome is not known yet.
    """
    year_filter = F.col(YEAR).isNotNull() if years is None else F.col(YEAR).isin(*years)
    row_counts = materialise(payments.groupBy(HCP_ID, YEAR).count())
    outcomes = row_counts.select(
        HCP_ID, F.try_subtract(YEAR, F.lit(1)).alias(YEAR)
    ).filter(year_filter)
    retained = outcomes.withColumn("paid_again", F.lit(1))
    features, labelled_years = run_concurrently(
        lambda: compute_engagement_features(
            payments.filter(year_filter),
            [HCP_ID, YEAR],
            prepare,
            row_counts.filter(year_filter),
        ),
        lambda: prepare_lookup(
            outcomes.select(YEAR).distinct().withColumn("not_paid_again", F.lit(0))
        ),
    )
    return (
        features.join(retained, [HCP_ID, YEAR], "left")
        .join(labelled_years, YEAR, "left")
        .select(
            HCP_ID,
            YEAR,
            *FEATURE_COLUMNS,
            F.coalesce("paid_again", "not_paid_again").alias(LABEL),
        )
    )


def compute_engagement_features(
    payments: DataFrame,
    keys: Sequence[str],
    prepare: Transform = as_they_are,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the thirteen profile features grouped by `keys`, which must include the HCP id.

    `prepare` applies any remaining cleaning. It runs after repartitioning by HCP, so deduplication
    needs no extra shuffle. `row_counts` optionally provides a precomputed `count` per `keys`.
    """
    regular, skewed = split_and_repartition(payments, HCP_ID, keys, row_counts)
    measures = _aggregate_regular_hcps(prepare(regular), keys)
    if skewed is not None:
        measures = measures.unionByName(_aggregate_skewed_hcps(prepare(skewed), keys))
    derived_columns = {
        "total_amount": F.col("total_amount.value"),
        "mean_amount": ratio("total_amount.value", "n_amounts"),
        **{
            share: F.coalesce(ratio(f"{share}.value", "total_amount.value"), F.lit(0.0))
            for share in TRACKED_NATURES
        },
    }
    return measures.withColumns(derived_columns).select(*keys, *FEATURE_COLUMNS)


def _aggregate_regular_hcps(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate non-skewed HCPs. `split_heavy_keys` bounds their row counts, and so the collected lists and sets."""
    aggregated = payments.groupBy(*keys).agg(
        F.count("*").alias("n_payments"),
        F.count(AMOUNT).alias("n_amounts"),
        F.sort_array(F.collect_list(AMOUNT)).alias("amounts"),
        F.size(F.collect_set(PAYER)).cast("long").alias("n_manufacturers"),
        F.size(F.collect_set(NATURE)).cast("long").alias("n_natures"),
        F.sort_array(F.collect_list(SPECIALTY)).alias(SPECIALTY),
        F.min(STATE).alias("state"),
        *_spend_total_exprs(total, AMOUNT),
    )
    median = F.expr(
        "(get(amounts, int((n_amounts - 1) div 2)) + get(amounts, int(n_amounts div 2))) / 2"
    )
    return aggregated.withColumns(
        {"median_amount": median, SPECIALTY: _sorted_array_mode(F.col(SPECIALTY))}
    ).drop("amounts")


def _sorted_array_mode(values: Column) -> Column:
    """Return the mode of a sorted array, taking the first on ties. Spark's `mode` is slow on many small groups."""
    first, size = F.get(values, 0), F.size(values)
    run_boundaries = F.filter(
        F.sequence(F.lit(0), size),
        lambda i: ~F.get(values, i).eqNullSafe(F.get(values, i - 1)),
    )
    runs = F.zip_with(
        run_boundaries,
        F.slice(run_boundaries, 2, size),
        lambda start, end: F.struct(
            F.coalesce(start - end, F.lit(0)), start.alias("start")
        ),
    )
    return F.when(first == F.get(values, size - 1), first).otherwise(
        F.get(values, F.array_min(runs)["start"])
    )


def _aggregate_skewed_hcps(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same measures for HCPs with any number of rows, using counts per category and per amount."""
    categories = [PAYER, NATURE, SPECIALTY, STATE]
    counts = materialise(
        payments.withColumn("value", F.col(AMOUNT))
        .groupingSets(
            [[*keys, *categories], [*keys, "value"]], *keys, *categories, "value"
        )
        .agg(
            (F.grouping("value") == 1).alias("per_category"),
            F.count("*").alias("n"),
            F.count(AMOUNT).alias("n_amounts"),
            total(AMOUNT).alias("money"),
        )
    )
    category_counts = counts.filter("per_category")
    totals = category_counts.groupBy(*keys).agg(
        F.sum("n").alias("n_payments"),
        F.sum("n_amounts").alias("n_amounts"),
        F.count_distinct(PAYER).alias("n_manufacturers"),
        F.count_distinct(NATURE).alias("n_natures"),
        F.min(STATE).alias("state"),
        *_spend_total_exprs(sum_of_totals, "money"),
    )
    specialty_counts = category_counts.groupBy(*keys, SPECIALTY).agg(
        F.sum("n").alias("n")
    )
    specialties = specialty_counts.groupBy(*keys).agg(
        most_frequent(SPECIALTY, "n").alias(SPECIALTY)
    )
    amounts = add_cumulative_counts(
        counts.filter(F.col("value").isNotNull()).select(*keys, "value", "n"), keys
    )
    medians = amounts.groupBy(*keys).agg(quantile(0.5).alias("median_amount"))
    return totals.join(specialties, list(keys)).join(medians, list(keys), "left")


def _spend_total_exprs(sum_fn: Callable[[Column], Column], column: str) -> list[Column]:
    """Build aggregates for total spend and for each tracked nature's spend, aliased as its share column."""
    amount, nature = F.col(column), F.col(NATURE)
    nature_totals = [
        sum_fn(F.when(nature == label, amount)).alias(share)
        for share, label in TRACKED_NATURES.items()
    ]
    return [sum_fn(amount).alias("total_amount"), *nature_totals]


def engagement_kpis(profiles: DataFrame) -> DataFrame:
    """Compute cohort size, retention rate, total spend and mean payment count from one profile per HCP."""
    return profiles.agg(
        F.count("*").alias("n_hcps"),
        F.avg(LABEL).alias("retention_rate"),
        total("total_amount")["value"].alias("total_spend"),
        F.avg("n_payments").alias("mean_payments"),
    )
