"""Jobs that clean payments and build engagement profiles."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paycohort.functions.money import total
from paycohort.operators import cleaning, cohorts, profiles, quality
from paycohort.operators.privacy import pseudonymise_ids
from paycohort.plans.ingestion import audit_and_extract_records
from paycohort.plans.inputs import (
    read_cleaned_payments,
    read_payments_with_id,
    payments_table,
    profile_table,
    load_profiles,
    read_raw_payments,
    make_study_label,
)
from paycohort.runtime import scratch_table, run_concurrently
from paycohort.schema import (
    AMOUNT,
    HCP_ID,
    LABEL,
    PAYMENTS_SCHEMA,
    PROFILE_YEAR,
    TARGET_YEAR,
    YEAR,
    YEARLY_PROFILES_SCHEMA,
)
from paycohort.sources.tables import fingerprint_table, read_table
from paycohort.sources.warehouse import Warehouse

SECRET_ENV_VAR = "PAYCOHORT_PSEUDONYM_SECRET"


def clean_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw payments, write them to the `payments` table and report cleaning metrics.

    Drops rows without an HCP id, casts amounts and years to numeric types, normalises manufacturer names,
    adds `specialty`, then deduplicates. Returns the written rows.
    """
    warehouse = Warehouse(spark, output_dir)
    metrics = Observation()
    fingerprint = fingerprint_table(spark, data_dir, "payments_raw")
    payments_with_stats = cleaning.build_cleaning_stats(
        read_raw_payments(spark, data_dir)
    ).observe(metrics, *cleaning.cleaning_count_exprs())
    payments = payments_table(warehouse).replace(
        cleaning.drop_missing_hcp_ids(payments_with_stats).select(
            *PAYMENTS_SCHEMA.names
        ),
        fingerprint,
    )
    warehouse.report("cleaning", metrics.get)
    return payments


def clean_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments by deduplicating before normalising, as required for sources without dates.

    The deduplication key is all raw string columns except the date. Identical payments on different days
    are therefore merged, while spelling variants of the same payment are kept.
    """
    return cleaning.clean_dedup_first(read_raw_payments(spark, data_dir))


def hcp_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROFILE_YEAR,
    target_year: int = TARGET_YEAR,
) -> DataFrame:
    """Write the cleaned payments, then the feature table of labelled HCP profiles.

    Returns one row per HCP paid in `year`, with payment frequency, spend, manufacturer count and payment
    natures. Only the `retenu` label uses `target_year`, which prevents target leakage.
    """
    warehouse = Warehouse(spark, output_dir)
    payments = clean_payments(spark, data_dir, warehouse.root)
    return _store_profiles(warehouse, payments, year, target_year)


def prepare_from_api(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROFILE_YEAR,
    target_year: int = TARGET_YEAR,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Build the payments, yearly audit and labelled profile tables from the API request log.

    Uses only downloads for `year` and `target_year` (and `states`, if given), cleaned as in
    `clean_dedup_first`. Returns the written profiles.
    """
    warehouse = Warehouse(spark, output_dir)
    pages = read_table(spark, data_dir, "api_pages").filter(
        F.col("dataset_year").isin(year, target_year)
    )
    if states is not None:
        pages = pages.filter(F.col("state_filter").isin(*states))
    # Cleaning runs a count before processing the records, so stage them to avoid parsing the pages twice.
    records = scratch_table(audit_and_extract_records(pages, warehouse))
    # The source dataset's year is authoritative. Keep the record's own value as `declared_year`.
    cleaned = cleaning.clean_dedup_first(records).withColumnRenamed(
        YEAR, "declared_year"
    )
    cleaned = cleaned.withColumn(YEAR, F.col("dataset_year").cast("long")).drop(
        "dataset_year"
    )
    payments = payments_table(warehouse).replace(cleaned, f"api{uuid.uuid4().hex}")
    stored_profiles, _ = run_concurrently(
        lambda: _store_profiles(warehouse, payments, year, target_year),
        lambda: warehouse.replace(
            "quality_audit", quality.build_yearly_audit(payments)
        ),
    )
    return stored_profiles


def _store_profiles(
    warehouse: Warehouse, payments: DataFrame, year: int, target_year: int
) -> DataFrame:
    """Overwrite the profile table and report its row count and retention rate."""
    metrics = Observation()
    metric_exprs = F.count("*").alias("n_profiles"), F.avg(LABEL).alias(
        "retention_rate"
    )
    labelled_profiles = profiles.build_labelled_profiles(
        payments, year, target_year
    ).observe(metrics, *metric_exprs)
    version_label = make_study_label(
        payments_table(warehouse).latest().label, year, target_year
    )
    stored_profiles = profile_table(warehouse).replace(labelled_profiles, version_label)
    warehouse.report("profiles", metrics.get)
    return stored_profiles


def yearly_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Write one profile per HCP and program year, for ongoing retraining and scoring.

    `retenu` is null until the following year has data. If `years` is given, only those partitions are
    overwritten. Returns the full table.
    """
    table = Warehouse(spark, output_dir).yearly_table(
        "yearly_profiles", YEARLY_PROFILES_SCHEMA
    )
    payments, clean_fn = read_payments_with_id(spark, data_dir)
    profiles_df = profiles.yearly_profiles(payments, years, clean_fn)
    return (
        table.replace(profiles_df)
        if years is None
        else table.replace_years(profiles_df, years)
    )


def pseudonymised_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
    year: int = PROFILE_YEAR,
) -> DataFrame:
    """Export the profiles with pseudonymised ids.

    `secret` falls back to the PAYCOHORT_PSEUDONYM_SECRET environment variable, which keeps it
    off the command line. There is no default secret.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(f"pass a secret or set {SECRET_ENV_VAR}")
    pseudonymised = pseudonymise_ids(load_profiles(spark, data_dir, year), secret)
    return Warehouse(spark, output_dir).replace("pseudonymised_profiles", pseudonymised)


def engagement_kpis(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Compute the dashboard KPIs: cohort size, retention rate, spend and payments per HCP."""
    # Only counts and sums are needed. They are partially aggregated before the shuffle, so skewed HCPs are safe.
    payments, _ = read_payments_with_id(spark, data_dir)
    payments_by_hcp = (
        read_cleaned_payments(spark, data_dir)
        .filter(F.col(YEAR) == year)
        .groupBy(HCP_ID)
    )
    hcp_totals = payments_by_hcp.agg(
        F.count("*").alias("n_payments"), total(AMOUNT)["value"].alias("total_amount")
    )
    return profiles.engagement_kpis(
        hcp_totals.join(
            cohorts.build_retention_labels(payments, year, year + 1), HCP_ID
        )
    )
