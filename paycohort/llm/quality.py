"""Quality classifier: fit an ordinal model on graded ratings, then use it to score and filter documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.llm.batches import map_text
from paycohort.llm.corpus import deduplicate_by_id
from paycohort.llm.ordinal import OrdinalModel, hashed_features, train
from paycohort.runtime import materialise


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_rows: int = 20_000,
    max_values: int = 8_000_000,
    seed: int = 0,
) -> OrdinalModel:
    """Fit a model on `docs` (`doc_id`, `text`) joined to `ratings` (`doc_id`, integer `grade`, higher is better).

    Training uses a seeded sample of at most `max_rows` rated documents, truncated further if it has more
    than `max_values` feature values. Ratings with a null id or grade, or no matching document, are ignored.
    A document with multiple ratings gets its lowest grade, and documents are deduplicated by id.
    """
    join_key = F.col("doc_id").cast("long").alias("id")
    labels = (
        ratings.select(join_key, "grade")
        .dropna()
        .groupBy("id")
        .agg(F.min("grade").cast("long").alias("grade"))
    )
    matched_labels = labels.join(docs.select(join_key), "id", "left_semi").withColumn(
        "luck", F.xxhash64(F.lit(seed), "id")
    )
    labelled_docs = docs.select(join_key, "text").join(
        F.broadcast(matched_labels.orderBy("luck").limit(max_rows)), "id"
    )
    features = map_text(
        hashed_features, "slots array<int>, values array<float>", "text"
    ).alias("features")
    feature_rows = labelled_docs.select(
        "id", "luck", "grade", F.xxhash64("text").alias("version"), features
    )
    sample = materialise(
        deduplicate_by_id(feature_rows, "version").select("luck", "grade", "features.*")
    )

    feature_counts = (
        sample.select("luck", F.size("slots").alias("size")).toArrow().sort_by("luck")
    )
    overflow_hashes = feature_counts["luck"].to_numpy()[
        np.cumsum(feature_counts["size"].to_numpy()) > max_values
    ]
    capped_sample = (
        sample.filter(F.col("luck") < int(overflow_hashes[0]))
        if len(overflow_hashes)
        else sample
    )
    model = train(capped_sample.orderBy("luck").toArrow())
    # Arrow would otherwise hold on to the sample's memory for the rest of the session.
    pa.default_memory_pool().release_unused()
    return model


def score_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of grade >= `min_grade`) and `kept` (it meets `min_probability`).

    Existing columns with these names are overwritten; others pass through, including nulls. Texts are not
    truncated, and rows are scored independently, including duplicates. Null or blank text gets the lowest
    training grade with probability 1. A model fitted without ratings gives null scores and keeps every row.
    Empty input returns an empty DataFrame.
    """

    def score_text(text: str) -> tuple[float | None, float | None]:
        if not len(model.grades):
            return None, None
        probabilities = model.grade_chances(text)
        return float(probabilities @ model.grades), float(
            probabilities[model.grades >= min_grade].sum()
        )

    scores = map_text(score_text, "expected double, tail double", "text")
    should_keep = F.coalesce(scores["tail"] >= min_probability, F.lit(True))
    return docs.withColumns(
        {
            "expected_grade": scores["expected"],
            "tail_probability": scores["tail"],
            "kept": should_keep,
        }
    )


def select_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with only their original columns."""
    scored = score_quality(
        docs.select("text", F.struct("*").alias("row")),
        model,
        min_grade,
        min_probability,
    )
    return scored.filter("kept").select("row.*")
