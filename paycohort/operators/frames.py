"""Helpers for combining DataFrames, shared by several reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row. An empty summary contributes nulls."""
    combined = union_by_name(summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery, usable in any column expression."""
    return df.agg(agg_expr).scalar()
