"""Helpers for building small input tables and comparing results. All payments are synthetic."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from paycohort.models.retention import ForestSettings
from paycohort.operators.skew import BROADCAST_ROWS_SETTING, HEAVY_KEY_ROWS_SETTING
from paycohort.plans import sql
from paycohort.runtime import create_small_df
from paycohort.schema import INPUT_SCHEMAS
from paycohort.sources.tables import rename_source_columns

FOOD = "Food and Beverage"
TRAVEL = "Travel and Lodging"
CONSULTING = "Consulting Fee"
EDUCATION = "Education"

SMALL_FOREST = ForestSettings(n_trees=25)

# Force multiple partitions, skewed-key handling and shuffle joins to simulate a cluster-scale table.
FORCE_DISTRIBUTED_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HEAVY_KEY_ROWS_SETTING: "3",
    BROADCAST_ROWS_SETTING: "0",
}


def payment(
    hcp="1",
    amount="10.00",
    year="2022",
    *,
    kind="Doctor",
    state="WV",
    path="Doctors|Family",
    payer="Acme",
    nature=FOOD,
    date="01/15/2022",
) -> tuple:
    """Return the nine string fields of a raw payment in schema order."""
    return hcp, kind, state, path, payer, amount, nature, year, date


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `rows` in the format returned by the input table's reader."""
    return rename_source_columns(
        create_small_df(spark, list(rows), INPUT_SCHEMAS[table_name])
    )


def make_raw_payments(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "payments_raw", rows)


def write_parquet_file(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write `rows` to a single Parquet file with the schema of the input table `table_name`."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def create_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to `data_dir` and return its path. Unspecified tables are empty."""
    for table_name in INPUT_SCHEMAS:
        write_parquet_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def query_duckdb(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(query))


def run_reference_sql(data_dir: str | Path, job: str) -> pa.Table:
    """Run the reference SQL for a job or shared table in DuckDB."""
    return query_duckdb(data_dir, sql.build_job_sql(job))


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples, sorted by a key that ignores floating-point noise."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def pairwise_roc_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive (retained) sample with every negative (churned) one."""
    samples = list(zip(labels, scores, strict=True))
    positives, negatives = (
        [score for label, score in samples if label == target_label]
        for target_label in (1, 0)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def get_physical_plan(df: DataFrame) -> str:
    untruncated_metadata = settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    )
    with untruncated_metadata, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    original_conf = spark.conf.getAll
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)
