"""Parse, normalise and deduplicate raw payment records.

Payments pass through three stages. *Raw* rows hold the nine columns as strings. *Typed* rows have a
numeric amount and year and are otherwise raw. *Clean* rows also have an HCP id, a normalised
manufacturer and a `specialty`, and are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.functions.money import total
from paycohort.functions.parsing import parse_amount, parse_year
from paycohort.functions.text import normalised, top_specialty
from paycohort.operators.frames import union_by_name
from paycohort.operators.skew import apply_in_bounded_partitions
from paycohort.schema import (
    AMOUNT,
    DATE,
    HCP_ID,
    PAYER,
    SPECIALTY,
    SPECIALTY_PATH,
    STATE,
    YEAR,
)


def cast_numeric_columns(raw: DataFrame) -> DataFrame:
    """Parse the amount and year as numbers. Unparseable values become null and the row is kept."""
    return raw.withColumns(
        {AMOUNT: parse_amount(F.col(AMOUNT)), YEAR: parse_year(F.col(YEAR))}
    )


def drop_missing_hcp_ids(payments: DataFrame) -> DataFrame:
    """Drop rows whose HCP id is null or empty, which are mostly payments to hospitals."""
    return payments.filter(_has_id())


def tidy(payments: DataFrame) -> DataFrame:
    """Normalise manufacturer names and deduplicate, turning typed rows with an HCP id into clean rows."""
    # The specialty is derived from the specialty path, so add it after the shuffle to reduce shuffle size.
    return with_specialty(with_normalised_payer(payments).distinct())


def with_normalised_payer(payments: DataFrame) -> DataFrame:
    return payments.withColumn(PAYER, normalised(PAYER))


def with_specialty(payments: DataFrame) -> DataFrame:
    return payments.withColumn(SPECIALTY, top_specialty(SPECIALTY_PATH))


def clean_payments(raw: DataFrame) -> DataFrame:
    """Apply the standard cleaning. Deduplication runs last, so rows that differ only in formatting count once."""
    return apply_in_bounded_partitions(
        cast_numeric_columns(drop_missing_hcp_ids(raw)), HCP_ID, tidy
    )


def clean_dedup_first(raw: DataFrame) -> DataFrame:
    """Clean extracts without dates, deduplicating first on the remaining raw string columns.

    Identical payments on different days are merged, while rows that differ only in formatting are all kept.
    """
    deduplicated = apply_in_bounded_partitions(
        drop_missing_hcp_ids(raw).drop(DATE), HCP_ID, lambda df: df.distinct()
    )
    return with_specialty(with_normalised_payer(cast_numeric_columns(deduplicated)))


def filter_by_state_and_years(
    raw: DataFrame, state: str, years: Sequence[int]
) -> DataFrame:
    """Filter raw rows to one state (exact match) and the given program years."""
    return raw.filter((F.col(STATE) == state) & parse_year(F.col(YEAR)).isin(*years))


def build_cleaning_stats(raw: DataFrame) -> DataFrame:
    """Return each distinct cleaned row, including those without an HCP id, with counts of its source rows.

    `n_copies` counts the raw source rows, and `n_renamed` those whose manufacturer name was changed by normalisation.
    """
    is_renamed = normalised(PAYER) != F.col(PAYER)
    cleaned = cast_numeric_columns(raw).withColumns(
        {"renamed": is_renamed, PAYER: normalised(PAYER)}
    )
    count_exprs = [
        F.count("*").alias("n_copies"),
        F.count_if("renamed").alias("n_renamed"),
    ]
    return with_specialty(cleaned.groupBy(*raw.columns).agg(*count_exprs))


def cleaning_count_exprs() -> list[Column]:
    """Return aggregate expressions over the output of `build_cleaning_stats` that account for every raw row."""
    has_id, n_copies = _has_id(), F.col("n_copies")
    count_exprs = {
        "n_raw": n_copies,
        "n_no_id": F.when(has_id, 0).otherwise(n_copies),
        "n_specialty_changed": F.when(
            has_id & (F.col(SPECIALTY) != F.col(SPECIALTY_PATH)), n_copies
        ),
        "n_name_changed": F.when(has_id, F.col("n_renamed")),
        "n_duplicates": F.when(has_id, n_copies - 1),
        "n_clean": F.when(has_id, 1),
    }
    return [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name)
        for name, expr in count_exprs.items()
    ]


def build_cleaning_report(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of what the standard cleaning drops and changes, and how many HCPs remain."""
    n_hcps = F.count_distinct(F.when(_has_id(), F.col(HCP_ID))).alias("n_hcps")
    return build_cleaning_stats(raw).agg(*cleaning_count_exprs(), n_hcps)


def compare_cleaning_strategies(raw: DataFrame) -> DataFrame:
    """Return the payment count and total spend per year for the `standard` and `dedup_first` strategies."""
    cleaned_by_strategy = {
        "standard": clean_payments(raw),
        "dedup_first": clean_dedup_first(raw),
    }
    return (
        union_by_name(
            payments.withColumn("cleaning", F.lit(name))
            for name, payments in cleaned_by_strategy.items()
        )
        .groupBy(YEAR, "cleaning")
        .agg(
            F.count("*").alias("n_payments"),
            total(AMOUNT)["value"].alias("total_amount"),
        )
    )


def _has_id() -> Column:
    return F.col(HCP_ID) != ""
