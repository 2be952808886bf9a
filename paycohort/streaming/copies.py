"""Streaming deduplication without a watermark, so duplicates are dropped however late they arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows from a stream.

    Unlike batch deduplication, Spark's streaming deduplication does no partial aggregation before the
    shuffle, so a heavily duplicated row would skew one task. Each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # Key the state store on a SHA-256 digest, which is much smaller than the full row.
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    batch_deduped_df = df.mapInArrow(deduplicate_batches, df.schema.toNullable())
    return (
        batch_deduped_df.withColumn("_digest", digest)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
