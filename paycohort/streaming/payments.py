"""Streaming queries over raw payments that maintain the clean payments and HCP engagement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from paycohort.functions.money import total
from paycohort.functions.parsing import parse_date
from paycohort.operators.cleaning import (
    drop_missing_hcp_ids,
    cast_numeric_columns,
    with_normalised_payer,
    with_specialty,
)
from paycohort.operators.frames import union_by_name
from paycohort.schema import (
    AMOUNT,
    DATE,
    DOUBLE,
    HCP_ID,
    INT,
    LABEL,
    LONG,
    PAYER,
    PAYMENTS_SCHEMA,
    PROFILE_YEAR,
    TARGET_YEAR,
    TEXT,
    YEAR,
    struct,
)
from paycohort.sources.warehouse import KeyedTable, Warehouse
from paycohort.streaming.copies import deduplicate_stream

_ENGAGEMENT_SCHEMA = struct(
    covered_recipient_profile_id=TEXT,
    n_payments=LONG,
    total_amount=DOUBLE,
    n_manufacturers=LONG,
    last_payment_date=DateType(),
    retenu=INT,
)


def append_clean_payments(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append cleaned, deduplicated payments. Spark's file sink guarantees exactly-once output across restarts."""
    cleaned_df = with_specialty(
        deduplicate_stream(
            with_normalised_payer(cast_numeric_columns(drop_missing_hcp_ids(raw)))
        )
    )
    return cleaned_df.writeStream.format("parquet").options(
        path=warehouse.path("streamed_payments"),
        checkpointLocation=warehouse.path("checkpoints/streamed_payments"),
    )


def read_streamed_payments(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(PAYMENTS_SCHEMA).parquet(
        warehouse.path("streamed_payments")
    )


def engagement_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("hcp_engagement", _ENGAGEMENT_SCHEMA, HCP_ID)


def track_engagement(
    raw: DataFrame,
    warehouse: Warehouse,
    year: int = PROFILE_YEAR,
    target_year: int = TARGET_YEAR,
) -> DataStreamWriter:
    """Upsert the HCPs updated by each micro-batch. Rows hold full aggregates, so writes are idempotent."""
    table = engagement_table(warehouse)
    return (
        aggregate_engagement_stream(raw, year, target_year)
        .writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path("checkpoints/hcp_engagement"))
        .foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    )


def aggregate_engagement_stream(
    raw: DataFrame, year: int, target_year: int
) -> DataFrame:
    """Compute running aggregates with fixed-size state per HCP, regardless of payment or payer count.

    A set of manufacturers per HCP could grow without bound, so (HCP, manufacturer) pairs are
    deduplicated upstream and then counted. The paid-in-target-year flag uses the same deduplication.
    """
    cleaned_df = with_normalised_payer(cast_numeric_columns(drop_missing_hcp_ids(raw)))
    in_year = F.col(YEAR) == year
    payments_df = deduplicate_stream(cleaned_df.filter(in_year)).select(
        HCP_ID, AMOUNT, DATE, F.lit(1).alias("payment")
    )
    hcp_activity_df = deduplicate_stream(
        cleaned_df.filter(F.col(YEAR).isin(year, target_year)).select(
            HCP_ID, YEAR, F.when(in_year, F.col(PAYER)).alias(PAYER)
        )
    )
    return (
        union_by_name([payments_df, hcp_activity_df])
        .groupBy(HCP_ID)
        .agg(
            F.count("payment").alias("n_payments"),
            total(AMOUNT)["value"].alias("total_amount"),
            F.count(PAYER).alias("n_manufacturers"),
            F.max(parse_date(F.col(DATE))).alias("last_payment_date"),
            F.max(F.col(YEAR).eqNullSafe(target_year).cast("int")).alias(LABEL),
        )
        .filter("n_payments > 0")
    )
