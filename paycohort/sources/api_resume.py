"""Resume incomplete downloads from a table of the API's records, which are served in record ID order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.operators.ordering import add_running_totals
from paycohort.operators.skew import prepare_lookup
from paycohort.schema import PAYMENT_COLUMNS
from paycohort.sources.api_log import DOWNLOAD_KEYS, classify_download_status


def fetch_missing_records(
    audit: DataFrame, api_records: DataFrame, page_size: int = 500
) -> DataFrame:
    """Return the remaining records for incomplete and unstarted downloads, starting at their resume offsets.

    Whole pages are fetched until the announced count is reached or no records remain.
    """
    offset = F.col("resume_offset")
    remaining_pages = F.ceil((F.col("announced_count") - offset) / page_size)
    pending_downloads = prepare_lookup(
        audit.filter(offset.isNotNull()).select(
            *DOWNLOAD_KEYS, offset, remaining_pages.alias("pages_owed")
        )
    )
    # Sort only the IDs. Full records are read after the missing IDs have been identified.
    record_ids = api_records.select(*DOWNLOAD_KEYS, "record_id").join(
        pending_downloads, DOWNLOAD_KEYS
    )
    page_index = F.floor((F.col("running_records") - 1 - offset) / page_size)
    is_missing = (page_index >= 0) & (
        F.isnull("pages_owed") | (page_index < F.col("pages_owed"))
    )
    missing_ids = (
        add_running_totals(
            record_ids, ["record_id"], {"records": F.lit(1)}, DOWNLOAD_KEYS
        )
        .filter(is_missing)
        .select("record_id")
    )
    candidate_records = api_records.join(pending_downloads, DOWNLOAD_KEYS, "left_semi")
    return candidate_records.join(missing_ids, "record_id", "left_semi").select(
        *DOWNLOAD_KEYS, *PAYMENT_COLUMNS
    )


def update_audit(audit: DataFrame, download_totals: DataFrame) -> DataFrame:
    """Update the audit after resuming, using each download's `n_fetched` (new records) and overall `total_amount`."""
    n_records = F.col("n_records") + F.col("n_fetched")
    # An unstarted download gets its count from its first page, then fetches exactly that many records.
    announced_count = F.when(
        F.col("status") == "no_start", F.col("n_fetched")
    ).otherwise(F.col("announced_count"))
    status = classify_download_status(n_records, announced_count)
    return (
        audit.join(download_totals, DOWNLOAD_KEYS, "left")
        .fillna(0, ["n_fetched", "total_amount"])
        .select(
            *DOWNLOAD_KEYS,
            F.col("status").alias("previous_status"),
            "n_fetched",
            n_records.alias("n_records"),
            "total_amount",
            announced_count.alias("announced_count"),
            status.alias("status"),
            F.when(status == "short", n_records).alias("resume_offset"),
        )
    )
