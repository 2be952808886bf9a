"""Readers for the payments and profiles used as job inputs.

If the data directory contains `payments_raw`, it is cleaned on the fly. Otherwise the directory is treated
as preparation job output, and its stored payments and profiles are reused so that cleaning runs only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paycohort.operators.cleaning import (
    drop_missing_hcp_ids,
    tidy,
    cast_numeric_columns,
)
from paycohort.operators.profiles import (
    Transform,
    as_they_are,
    build_labelled_profiles,
    yearly_profiles,
)
from paycohort.operators.skew import apply_in_bounded_partitions
from paycohort.runtime import materialise
from paycohort.schema import HCP_ID, PAYMENTS_SCHEMA, PROFILES_SCHEMA, YEAR
from paycohort.sources.tables import fingerprint_table, has_table, read_table
from paycohort.sources.warehouse import Table, Warehouse, YearlyTable


def payments_table(warehouse: Warehouse) -> YearlyTable:
    """Return the cleaned payments table. Each version is labelled with its source fingerprint."""
    return warehouse.yearly_table("payments", PAYMENTS_SCHEMA)


def profile_table(warehouse: Warehouse) -> Table:
    """Return the profile table. Each version is labelled with its source and years (see `make_study_label`)."""
    return warehouse.table("hcp_features", PROFILES_SCHEMA)


def make_study_label(source: str, year: int, target_year: int) -> str:
    return f"{year}-{target_year}-{source}"


def get_source_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the payments in `data_dir`, used to detect stale derived tables."""
    if is_prepared(spark, data_dir):
        return payments_table(Warehouse(spark, data_dir)).latest().label
    return fingerprint_table(spark, data_dir, "payments_raw")


def is_prepared(spark: SparkSession, data_dir: str) -> bool:
    return (
        not has_table(spark, data_dir, "payments_raw")
        and payments_table(Warehouse(spark, data_dir)).exists()
    )


def read_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments_raw")


def read_typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw payments, casting amount and year to numeric types."""
    return cast_numeric_columns(read_raw_payments(spark, data_dir))


def read_payments_with_id(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Transform]:
    """Return typed payments that have an HCP id, and the cleaning transform still to be applied."""
    if is_prepared(spark, data_dir):
        return payments_table(Warehouse(spark, data_dir)).read(), as_they_are
    return drop_missing_hcp_ids(read_typed_payments(spark, data_dir)), tidy


def read_cleaned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments, clean_fn = read_payments_with_id(spark, data_dir)
    return (
        payments
        if clean_fn is as_they_are
        else apply_in_bounded_partitions(payments, HCP_ID, clean_fn)
    )


def load_profiles(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Load or build the profiles for `year`, with retention labels from the following year."""
    if is_prepared(spark, data_dir):
        table = profile_table(Warehouse(spark, data_dir))
        if table.is_at(
            make_study_label(get_source_fingerprint(spark, data_dir), year, year + 1)
        ):
            return table.read()
    payments, clean_fn = read_payments_with_id(spark, data_dir)
    return build_labelled_profiles(payments, year, year + 1, clean_fn)


def load_consecutive_cohorts(
    spark: SparkSession, data_dir: str, year: int
) -> tuple[DataFrame, DataFrame]:
    """Return the yearly profiles for `year` and `year + 1`, materialised together to avoid recomputation."""
    payments, clean_fn = read_payments_with_id(spark, data_dir)
    profiles = materialise(yearly_profiles(payments, [year, year + 1], clean_fn))
    return profiles.filter(profiles[YEAR] == year), profiles.filter(
        profiles[YEAR] == year + 1
    )
