"""Helpers for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Iterate over the texts, treating nulls as empty strings."""
    return (text.as_py() or "" for text in texts)


def map_text(
    map_fn: Callable[[str], object], result_type: str, text_col: Column | str
) -> Column:
    """Apply `map_fn` to each text, treating nulls as empty strings. Return a column of the DDL type `result_type`."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([map_fn(text) for text in iter_texts(texts)], arrow_type)

    return F.arrow_udf(apply, spark_type)(text_col)


def runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by `key` so that no group spans multiple batches. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and its position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(lengths) - lengths)[parent_indices],
    )
