"""Parse the bulk export, a table of CSV files whose headers differ from file to file.

Spark's CSV reader applies one header to all files, so the files are split into records and fields with
regular expressions instead. The patterns never backtrack, so parsing time is linear in file size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.functions.text import strip_whitespace
from paycohort.schema import PAYMENT_COLUMNS, SOURCE_COLUMNS

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# A field is quoted only if it starts with a quote. An unclosed quote consumes the rest of the file.
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\x{{FEFF}}|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def parse_files(files: DataFrame, large_file_bytes: int = 8 * 2**20) -> DataFrame:
    """Parse the records after each file's header, numbering them from 1.

    Valid records have the nine payment columns. Malformed records have a `rejection` reason and the raw `record`.
    """
    # The task that reads a large file only splits it into records, which are then rebalanced by size for parsing.
    is_large = F.octet_length("content") > large_file_bytes
    rebalanced_records = _split_records(files.filter(is_large)).hint(
        "rebalance", "file_id", "record_no"
    )
    records = (
        _split_records(files.filter(~is_large))
        .unionByName(rebalanced_records)
        .withColumn("fields", _fields(F.col("record")))
    )
    rejection_reason = (
        F.when(F.element_at("fields", -1) != "", "unclosed quote")
        .when(F.array_size("fields") < F.col("width"), "too few fields")
        .when(F.array_size("fields") > F.col("width"), "too many fields")
    )
    # A column missing from the header has position 0, so its index is -1 and `F.get` returns null.
    values = [
        _unquote(F.get("fields", F.col("positions")[i] - 1)).alias(name)
        for i, name in enumerate(PAYMENT_COLUMNS)
    ]
    return records.select(
        "file_id",
        F.col("record_no").cast("long"),
        *values,
        rejection_reason.alias("rejection"),
        F.when(rejection_reason.isNotNull(), F.col("record")).alias("record"),
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("rejection").isNull()).select(
        "file_id", "record_no", *PAYMENT_COLUMNS
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("rejection").isNotNull()).select(
        "file_id", "record_no", "rejection", "record"
    )


def _split_records(files: DataFrame) -> DataFrame:
    """Split files into raw `record` strings, each with its header's `width` and payment column `positions`."""
    header = F.transform(
        _fields(F.get("records", 0)),
        lambda name: F.lower(strip_whitespace(_unquote(strip_whitespace(name)))),
    )
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in SOURCE_COLUMNS)
    )
    return (
        files.select(
            "file_id",
            F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0).alias("records"),
        )
        .withColumn("header", header)
        .select(
            "file_id",
            "records",
            F.array_size("header").alias("width"),
            positions.alias("positions"),
        )
        .select(
            "file_id",
            "width",
            "positions",
            F.posexplode_outer("records").alias("record_no", "record"),
        )
        .filter("record_no > 0")
    )


def _fields(record: Column) -> Column:
    """The record's fields as written and one empty field more, which an unclosed quote swallows."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record, F.lit(",")), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
