"""Helpers for working with embeddings as Spark rows and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.llm.corpus import deduplicate_by_id


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one (`id`, `vector`) row per non-null `vec_id`, preferring valid vectors and then the smallest hash.

    The vector is null if the `embedding` is invalid: null, empty, all zeros, or with a null or non-finite component.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    vector = F.when(
        is_finite & F.exists("embedding", lambda value: value != 0), F.col("embedding")
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    return deduplicate_by_id(
        vectors, F.struct(F.isnull("vector"), F.xxhash64("vector"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack the vectors as rows of a float64 matrix, zero-padding shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows are max-abs scaled first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
