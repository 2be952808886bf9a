"""Corpus table reader and shared helpers for deduplication and source weighting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_SOURCES = 100_000

# A mapping of source name to weight, or a sequence of weights cycled over the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deduplicate_by_id(rows: DataFrame, order_by: Column | str) -> DataFrame:
    """Keep the first row by `order_by` for each non-null `id`. Each task prunes its rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(order_by))
    return (
        rows.filter(F.col("id").isNotNull())
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def collect_source_sizes(rows: DataFrame, size: str) -> dict[str | None, int]:
    """Collect the sum of `size` per `source`, with sources sorted by code point and null last.

    Raises ValueError if there are more than `MAX_SOURCES` sources.
    """
    totals = rows.groupBy("source").agg(F.sum(size)).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them into fewer before weighing them"
        )
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0] or "")))


def resolve_weights(sources: Sequence[str | None], weights: Weights) -> list[float]:
    """Return the weight of each source. Sources missing from a mapping default to 0."""
    if isinstance(weights, Mapping):
        resolved = [weights.get(source, 0) for source in sources]
    else:
        resolved = list(islice(cycle(weights), len(sources)))
    if len(resolved) < len(sources) or not all(
        0 <= weight < math.inf for weight in resolved
    ):
        raise ValueError("every source needs a finite weight of 0 or more")
    return resolved
