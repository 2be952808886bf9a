"""Jobs that report on the quality of the raw payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paycohort.operators import cleaning, quality
from paycohort.operators.tallies import count_grouping_sets
from paycohort.plans.inputs import read_cleaned_payments, read_raw_payments
from paycohort.runtime import materialise
from paycohort.schema import DATE, HCP_ID, NATURE, PAYER, SPECIALTY_PATH


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row data quality summary of the raw payments, to determine what cleaning they need.

    Counts rows, ids, duplicates, manufacturers and payment natures with spelling variants, HCPs with
    multiple specialties, and invalid dates.
    """
    raw_payments = read_raw_payments(spark, data_dir)
    group_counts = count_grouping_sets(
        raw_payments, [HCP_ID, SPECIALTY_PATH], [PAYER], [NATURE], [DATE]
    )
    return quality.quality_report(quality.duplicate_groups(raw_payments), *group_counts)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and cleaned row counts: `n_raw` = `n_no_id` + `n_duplicates` + `n_clean`.

    Also counts the specialties and names changed by cleaning, and the remaining HCPs.
    """
    return cleaning.build_cleaning_report(read_raw_payments(spark, data_dir))


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly control totals of the cleaned payments for reconciliation with the source.

    Returns one row per year with payment, HCP and missing amount counts, spend and the top three payment natures.
    """
    return quality.build_yearly_audit(read_cleaned_payments(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each of the nine raw columns. Empty strings and `nan` count as blank."""
    return quality.profile_missing_values(read_raw_payments(spark, data_dir))


def missing_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty ids per recipient type to show which payments cleaning drops."""
    return quality.count_missing_ids_by_type(read_raw_payments(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all duplicated raw rows for root cause analysis.

    A row that occurs three times in the input is returned three times, with `n_copies` = 3.
    """
    return quality.expand_duplicate_groups(
        materialise(quality.duplicate_groups(read_raw_payments(spark, data_dir)))
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manufacturers whose payments would be split across groups without name normalisation.

    Returns one row per manufacturer whose name varies in case or surrounding whitespace.
    """
    return quality.find_spelling_variants(read_raw_payments(spark, data_dir))


def multi_specialty_hcps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find HCPs with conflicting specialty paths, along with their most frequent top-level specialty."""
    return quality.find_multi_specialty_hcps(read_raw_payments(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unparseable amounts, years and dates that cleaning sets to null, for reporting upstream."""
    return quality.find_unparseable_values(read_raw_payments(spark, data_dir))


def cleaning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly payment counts and spend when deduplicating before versus after normalisation."""
    return cleaning.compare_cleaning_strategies(read_raw_payments(spark, data_dir))
