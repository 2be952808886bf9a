"""Daily counts of assistant replies rejected by the SQL guard. The SQL in the replies is never executed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from paycohort.assistant.guard import screen
from paycohort.functions.money import ratio
from paycohort.schema import DOUBLE, LONG, TEXT, struct
from paycohort.sources.warehouse import Table, Warehouse
from paycohort.streaming.copies import deduplicate_stream

_GUARD_COUNTS_SCHEMA = struct(
    reply_date=DateType(),
    model_name=TEXT,
    n_replies=LONG,
    n_refused=LONG,
    refusal_rate=DOUBLE,
)


def guard_counts_table(warehouse: Warehouse) -> Table:
    return warehouse.table("guard_counts", _GUARD_COUNTS_SCHEMA)


def count_refusals(replies: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count rejected replies per day and model. The table is small, so each micro-batch overwrites it."""
    # Screen first to avoid shuffling the reply text. Replies with the same ID are duplicates.
    screened_df = screen(replies).select(
        "reply_id", F.to_date("replied_at").alias("reply_date"), "model_name", "is_safe"
    )
    counts_df = (
        deduplicate_stream(screened_df)
        .groupBy("reply_date", "model_name")
        .agg(
            F.count("*").alias("n_replies"),
            F.count_if(~F.col("is_safe")).alias("n_refused"),
        )
        .withColumn("refusal_rate", ratio("n_refused", "n_replies"))
    )
    table = guard_counts_table(warehouse)
    return (
        counts_df.writeStream.outputMode("complete")
        .option("checkpointLocation", warehouse.path("checkpoints/guard_counts"))
        .foreachBatch(lambda batch_df, _: table.replace(batch_df))
    )
