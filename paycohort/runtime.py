"""Runtime utilities for Spark sessions, shared storage and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event, Thread
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

STATE_PARTITIONS_SETTING = "spark.paycohort.statePartitions"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
QUERY_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Payments compress about 25x in Parquet, so an input split holds far more data than Spark expects.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # Deduplication keys are nearly all unique, so the small first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}
_ESTIMATE_DIGITS = 40


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned session, preserving query settings that are already set. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("paycohort").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name in QUERY_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, QUERY_SETTINGS[name])
    return spark


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same cluster with no temp views, applying `overrides` to the caller's settings."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the cluster names in `spark.checkpoint.dir`.

    Only a local session without that setting gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="paycohort-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/paycohort-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result can be reused and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back. Unlike a checkpoint, size stats are accurate."""
    path = new_shared_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and discard any inflated size estimate, so the result is safe for iterative joins."""
    checkpointed_df = checkpoint_to_shared_dir(rows)
    # A checkpoint inherits its plan's size estimate, and Spark multiplies the estimates of a join's sides.
    # In a loop the estimate would soon have millions of digits and stall planning, so drop it once it is too large.
    query_execution = checkpointed_df._jdf.queryExecution()
    if len(str(query_execution.analyzed().stats().sizeInBytes())) <= _ESTIMATE_DIGITS:
        return checkpointed_df
    jdf_without_stats = rows.sparkSession._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, rows.sparkSession)


def materialise_with_count(
    rows: DataFrame, rows_per_task: int = 20_000
) -> tuple[DataFrame, int]:
    """Materialise and count `rows` in a single pass, coalescing small results into fewer partitions."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(observation, F.count("*").alias("n_rows"))
    )
    n_rows = observation.get["n_rows"]
    return (
        materialised_df.coalesce(
            compute_num_tasks(rows.sparkSession, n_rows, rows_per_task)
        ),
        n_rows,
    )


def materialise_and_coalesce(rows: DataFrame) -> DataFrame:
    """Materialise `rows` and coalesce by row count. Use after a step that may greatly reduce the row count."""
    return materialise_with_count(rows)[0]


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def compute_num_tasks(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to use every core without exceeding `rows_per_task`."""
    return max(get_parallelism(spark), math.ceil(n_rows / rows_per_task))


def get_state_partitions(spark: SparkSession) -> int:
    """Return the partition count for a new stream's state or keyed table.

    The count cannot be changed later, so it is based on configuration rather than the available cores.
    """
    conf = spark.conf.getAll
    default = 8 if spark.sparkContext.master.startswith("local") else 200
    return int(
        conf.get(STATE_PARTITIONS_SETTING)
        or conf.get("spark.sql.shuffle.partitions")
        or default
    )


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item], max_workers: int = 8
) -> list[Result]:
    """Apply `func`, which runs Spark actions, to `items` concurrently and return the results in input order.

    Worker threads inherit the caller's job group and scheduler pool, so job cancellation propagates to them.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(_inherit_thread_properties(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps of a job concurrently."""
    return map_concurrently(lambda step: step(), steps)


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel this thread's Spark jobs after `seconds` and raise `TimeoutError`. None disables the timeout."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    finished = Event()
    expired = Event()

    def cancel_on_timeout() -> None:
        # Keep cancelling: a query runs several jobs and may be between two of them when the timeout expires.
        while not finished.wait(0.2 if expired.is_set() else seconds):
            expired.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if expired.is_set():
            raise TimeoutError(f"stopped after {seconds:g} seconds") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. a report or fitted parameters) via Arrow, so scans need no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _inherit_thread_properties(
    func: Callable[[Item], Result],
) -> Callable[[Item], Result]:
    return inheritable_thread_target(SparkSession.active())(func)
