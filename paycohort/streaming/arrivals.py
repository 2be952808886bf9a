"""Helpers for reading file streams and processing their backlog."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paycohort.runtime import create_isolated_session, get_state_partitions
from paycohort.schema import INPUT_SCHEMAS
from paycohort.sources.files import file_size, is_file
from paycohort.sources.tables import (
    fingerprint_table,
    resolve_table_path,
    rename_source_columns,
)
from paycohort.sources.warehouse import Warehouse

StreamWriterFactory = Callable[[DataFrame, Warehouse], DataStreamWriter]

# There is no watermark, so state is never evicted. RocksDB keeps it on disk rather than on the heap,
# and changelog checkpointing uploads only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class BatchLimits:
    """Micro-batch limits. `batch_bytes` caps batch input, bounding reprocessing on failure for any backlog size.

    A single-file table is replayed in `replay_batches` batches, or more if `batch_bytes` requires it.
    """

    batch_bytes: int = 16 * 2**30
    replay_batches: int = 3


DEFAULT_BATCH_LIMITS = BatchLimits()


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session for streams with large state, preserving the caller's settings.

    The new session takes its shuffle partition count from `get_state_partitions`.
    """
    partition_conf = {"spark.sql.shuffle.partitions": str(get_state_partitions(spark))}
    return create_isolated_session(
        spark, {**STATE_SETTINGS, **spark.conf.getAll, **partition_conf}
    )


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    batch_bytes: int = DEFAULT_BATCH_LIMITS.batch_bytes,
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the input table's declared schema."""
    return _read_parquet_stream(
        spark, input_dir, table_name, maxBytesPerTrigger=batch_bytes
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def process_backlog(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    warehouse: Warehouse,
    writer_factory: StreamWriterFactory,
    limits: BatchLimits,
) -> None:
    """Run the query built by `writer_factory` over an input table in micro-batches.

    A directory is streamed in place. Spark cannot stream a single file, so a single-file table is
    first split, once, into a landing directory in the warehouse. A stream cannot retract rows,
    so a ValueError is raised if the source file has changed since it was split.
    """
    session = create_streaming_session(spark)
    path = resolve_table_path(session, data_dir, table_name)
    if not is_file(session, path):
        run_available_now(
            writer_factory(
                read_input_stream(session, path, table_name, limits.batch_bytes),
                warehouse,
            )
        )
        return
    reader = session.read.schema(INPUT_SCHEMAS[table_name])
    landing_table = warehouse.table(f"landing_{table_name}")
    n_batches = max(
        limits.replay_batches, math.ceil(file_size(session, path) / limits.batch_bytes)
    )
    fingerprint = fingerprint_table(session, data_dir, table_name)
    if not landing_table.exists():
        landing_table.publish(
            _build_replay_writer(reader.parquet(path), n_batches).parquet,
            label=fingerprint,
        )
    elif not landing_table.is_at(fingerprint):
        raise ValueError(
            f"{path} is not the file that this stream began with; give it a new output folder"
        )
    landing_dir = landing_table.latest().path
    files_per_batch = math.ceil(
        len(reader.parquet(landing_dir).inputFiles()) / n_batches
    )
    run_available_now(
        writer_factory(
            _read_parquet_stream(
                session, landing_dir, table_name, maxFilesPerTrigger=files_per_batch
            ),
            warehouse,
        )
    )


def _read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str, **options: int
) -> DataFrame:
    return rename_source_columns(
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .options(**options)
        .parquet(input_dir)
    )


def _build_replay_writer(
    df: DataFrame, n_batches: int, rows_per_task: int = 50_000
) -> DataFrameWriter:
    """Build a writer that splits `df` into an equal number of task-sized files per batch, without a shuffle."""
    rows_per_batch = max(df.count(), 1) / n_batches
    files_per_batch = math.ceil(rows_per_batch / rows_per_task)
    return df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    )
