"""Jobs that ingest source data into the raw payments table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paycohort.functions.money import total
from paycohort.operators.cleaning import filter_by_state_and_years, cast_numeric_columns
from paycohort.operators.frames import union_by_name
from paycohort.plans.inputs import read_raw_payments
from paycohort.runtime import materialise, create_small_df, run_concurrently
from paycohort.schema import (
    AMOUNT,
    INPUT_SCHEMAS,
    INT,
    PAYMENT_COLUMNS,
    PROFILE_YEAR,
    TARGET_YEAR,
    TEXT,
    struct,
)
from paycohort.sources import api_log, api_resume, bulk_csv
from paycohort.sources.api_download import Downloader, HttpPageFetcher
from paycohort.sources.tables import read_table, write_raw_payments
from paycohort.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_api_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `payments_raw` from the API request log, deduplicating retried and overlapping pages.

    Returns the written records, still as strings. Incomplete downloads are partially loaded; see the
    `download_audit` and `unusable_pages` tables for what is missing.
    """
    warehouse = Warehouse(spark, output_dir)
    records = audit_and_extract_records(
        read_table(spark, data_dir, "api_pages"), warehouse
    )
    return write_raw_payments(warehouse, records.drop("dataset_year"))


def download_pages(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = ("WV",),
    years: Sequence[int] = (PROFILE_YEAR, TARGET_YEAR),
    downloader: Downloader | None = None,
) -> DataFrame:
    """Download payments for the given states and years from the API into the request log in `data_dir`.

    Reruns skip completed downloads and resume incomplete ones. Returns the audit of the request log.
    """
    table = Warehouse(spark, data_dir).table("api_pages", INPUT_SCHEMAS["api_pages"])
    existing_pages = (
        table.read() if table.exists() else create_small_df(spark, [], table.schema)
    )
    requested = create_small_df(
        spark,
        sorted(set(product(years, states))),
        struct(dataset_year=INT, state_filter=TEXT),
    )
    pending = (
        requested.withColumn("download_id", F.xxhash64("dataset_year", "state_filter"))
        .join(_audit_pages(existing_pages), api_log.DOWNLOAD_KEYS, "left")
        .filter("status IS NULL OR resume_offset IS NOT NULL")
        .fillna({"resume_offset": 0})
    )
    last_page_id = existing_pages.agg(F.max("page_id")).first()[0] or 0
    new_pages = (downloader or Downloader(HttpPageFetcher())).download(
        pending, last_page_id + 1
    )
    return _audit_pages(table.replace(existing_pages.unionByName(new_pages)))


def audit_and_extract_records(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the `download_audit` and `unusable_pages` tables and return the records in the request log."""
    page_metadata = materialise(api_log.parse_page_metadata(pages))
    page_chains = materialise(api_log.resolve_page_chains(page_metadata))
    audit_metrics = Observation()
    audit = api_log.audit_downloads(page_metadata, page_chains).observe(
        audit_metrics, F.count_if(F.col("status") != "complete").alias("n")
    )
    records, *_ = run_concurrently(
        lambda: api_log.extract_records(pages, page_metadata, page_chains).select(
            "dataset_year", *PAYMENT_COLUMNS
        ),
        lambda: warehouse.replace("download_audit", audit),
        lambda: warehouse.replace(
            "unusable_pages", api_log.unusable_pages(page_metadata)
        ),
    )
    if audit_metrics.get["n"]:
        log.warning(
            "%d downloads do not match an announced count; see %s",
            audit_metrics.get["n"],
            warehouse.path("download_audit"),
        )
    return records


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each download's record count against the expected count on its first page.

    Returns one row per download. `status` is `complete`, `short`, `over`, `no_count` or `no_start`. For short
    or unstarted downloads, `resume_offset` is the next offset to request.
    """
    return _audit_pages(read_table(spark, data_dir, "api_pages"))


def resume_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill short and unstarted downloads from `api_records` and write all records to `payments_raw`.

    Returns the updated audit: one row per download with its previous and new status, fetched record count,
    and overall record count and amount. The table is overwritten atomically, so reruns add no duplicates.
    """
    warehouse = Warehouse(spark, output_dir)
    pages = read_table(spark, data_dir, "api_pages")
    page_metadata = materialise(api_log.parse_page_metadata(pages))
    page_chains = materialise(api_log.resolve_page_chains(page_metadata))
    audit = materialise(api_log.audit_downloads(page_metadata, page_chains))
    new_records = api_resume.fetch_missing_records(
        audit, read_table(spark, data_dir, "api_records")
    )
    records = materialise(
        union_by_name(
            [
                api_log.extract_records(pages, page_metadata, page_chains),
                new_records.withColumn("is_new", F.lit(True)),
            ]
        )
    )
    write_raw_payments(warehouse, records.select(*PAYMENT_COLUMNS))
    agg_exprs = F.count("is_new").alias("n_fetched"), total(AMOUNT)["value"].alias(
        "total_amount"
    )
    download_totals = (
        cast_numeric_columns(records).groupBy(*api_log.DOWNLOAD_KEYS).agg(*agg_exprs)
    )
    return warehouse.replace(
        "resumed_downloads", api_resume.update_audit(audit, download_totals)
    )


def _audit_pages(pages: DataFrame) -> DataFrame:
    page_metadata = materialise(api_log.parse_page_metadata(pages))
    return api_log.audit_downloads(
        page_metadata, api_log.resolve_page_chains(page_metadata)
    )


def ingest_bulk_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `payments_raw` from the bulk export CSV files, matching columns by header name.

    Returns the written records with their source file and record number. Missing columns are set to null.
    Records with the wrong field count or an unclosed quote are written to `rejected_records`.
    """
    warehouse = Warehouse(spark, output_dir)
    parsed = materialise(
        bulk_csv.parse_files(read_table(spark, data_dir, "bulk_files"))
    )
    raw_payments, _ = run_concurrently(
        lambda: write_raw_payments(warehouse, bulk_csv.get_accepted_records(parsed)),
        lambda: warehouse.replace(
            "rejected_records", bulk_csv.get_rejected_records(parsed)
        ),
    )
    return raw_payments


def rejected_bulk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the bulk load and return the records it would reject, with the rejection reason."""
    return bulk_csv.get_rejected_records(
        bulk_csv.parse_files(read_table(spark, data_dir, "bulk_files"))
    )


def state_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = "WV",
    years: Sequence[int] = (PROFILE_YEAR, TARGET_YEAR),
) -> DataFrame:
    """Write one state's raw payments for the given years. The output can be used as `data_dir` by other jobs."""
    return write_raw_payments(
        Warehouse(spark, output_dir),
        filter_by_state_and_years(read_raw_payments(spark, data_dir), state, years),
    )
