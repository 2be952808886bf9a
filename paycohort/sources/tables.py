"""Read input tables from a data directory and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycohort.schema import INPUT_SCHEMAS, SOURCE_COLUMNS, check_schema
from paycohort.sources.files import exists
from paycohort.sources.warehouse import Warehouse


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    warehouse = Warehouse(spark, data_dir)
    return (
        exists(spark, warehouse.path(f"{name}.parquet"))
        or warehouse.table(name).exists()
    )


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the schema-validated path of `<name>.parquet`, falling back to the warehouse table's latest version."""
    warehouse = Warehouse(spark, data_dir)
    path = warehouse.path(f"{name}.parquet")
    if not exists(spark, path):
        path = warehouse.table(name).latest().path
    check_schema(name, spark.read.parquet(path).schema, INPUT_SCHEMAS[name])
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema and rename the payment columns to their internal names."""
    return rename_source_columns(
        spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            resolve_table_path(spark, data_dir, name)
        )
    )


def fingerprint_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the paths, sizes and modification times of an input table's files. File contents are not hashed."""
    files = spark.read.format("binaryFile").load(
        resolve_table_path(spark, data_dir, name)
    )
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def rename_source_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(SOURCE_COLUMNS)


def write_raw_payments(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Overwrite `payments_raw` using the source column names, so the warehouse can serve as a data directory."""
    source_names = {
        internal_name: source_name
        for source_name, internal_name in SOURCE_COLUMNS.items()
    }
    return rename_source_columns(
        warehouse.replace("payments_raw", payments.withColumnsRenamed(source_names))
    )
