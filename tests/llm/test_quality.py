from __future__ import annotations

import random

import numpy as np
import pytest

from paycohort.llm import quality
from paycohort.llm.ordinal import compute_log_likelihood_gradients
from paycohort.llm.quality import fit_quality, score_quality, select_quality
from tests.llm.support import make_df, add_conflicting_columns, random_words
from tests.support import to_sorted_tuples

RATINGS_SCHEMA = "doc_id long, grade int"
# Synthetic test keywords: words listed under higher grades indicate higher-quality text.
GRADE_KEYWORDS = {
    1: ["clickhere", "winner"],
    2: [],
    4: ["evidence"],
    5: ["evidence", "theorem"],
}


def make_graded_text(n: int, grade: int) -> str:
    rng = random.Random(n)
    return " ".join(
        rng.sample(random_words("vocabulary", 300), rng.randint(20, 60))
        + GRADE_KEYWORDS[grade]
    )


@pytest.fixture(scope="module")
def rated(spark):
    grades = [(n, list(GRADE_KEYWORDS)[n % 4]) for n in range(1200)]
    return make_df(
        spark, [(n, None, make_graded_text(n, grade)) for n, grade in grades]
    ), make_df(spark, grades, RATINGS_SCHEMA)


@pytest.fixture(scope="module")
def model(rated):
    docs, ratings = rated
    return fit_quality(docs, ratings.filter("doc_id < 800"))


def test_predicts_held_out_grades(rated, model):
    docs, ratings = rated
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )
    held_out = (
        score_quality(docs, model, 4)
        .join(ratings, "doc_id")
        .filter("doc_id >= 800")
        .collect()
    )
    assert np.mean([row.kept == (row.grade >= 4) for row in held_out]) >= 0.98
    assert np.mean([abs(row.expected_grade - row.grade) for row in held_out]) < 0.2


def test_distinguishes_words_with_same_stem(spark):
    rows = [
        (n, None, f"{make_graded_text(n, 2)} {('worthless', 'worthiest')[n % 2]}")
        for n in range(400)
    ]
    docs = make_df(spark, rows)
    fitted_model = fit_quality(
        docs, make_df(spark, [(n, n % 2) for n in range(300)], RATINGS_SCHEMA)
    )
    assert to_sorted_tuples(
        select_quality(docs, fitted_model, 1).select("doc_id")
    ) == to_sorted_tuples((n,) for n in range(1, 400, 2))


def test_log_likelihood_gradients_match_finite_differences():
    ranks = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -1.0, 2.0, 0.1, 0.7, -0.5, 0.4, 1.5])

    def log_likelihood(params: np.ndarray) -> float:
        cdf = 1 / (1 + np.exp(params[:5, None] - np.r_[-np.inf, params[5:], np.inf]))
        return np.log(np.diff(cdf)[np.arange(5), ranks]).sum()

    numerical_gradients = [
        (log_likelihood(point + step) - log_likelihood(point - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert np.concatenate(
        compute_log_likelihood_gradients(point[:5], ranks, point[5:])
    ) == pytest.approx(numerical_gradients, abs=1e-6)


def test_fit_is_independent_of_partitioning(rated, model):
    docs, ratings = rated
    refitted_model = fit_quality(
        docs.repartition(3), ratings.filter("doc_id < 800").repartition(5)
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_training_sample_respects_max_rows_and_max_values(rated, monkeypatch):
    monkeypatch.setattr(
        quality,
        "train",
        lambda sample: [len(feature_indices) for feature_indices in sample["slots"]],
    )
    assert len(fit_quality(*rated, max_rows=50)) == 50
    assert 900 < sum(fit_quality(*rated, max_values=1000)) <= 1000


def test_scoring_handles_edge_case_documents(spark, model):
    quality_text = make_graded_text(5000, 5)
    docs = add_conflicting_columns(
        make_df(
            spark,
            [(1, None, None), (2, None, " \n"), (None, None, quality_text)]
            + [(3, "a", quality_text)] * 2,
        )
    )
    rejected = score_quality(docs, model, 4).filter("NOT kept")
    assert to_sorted_tuples(
        rejected.select("doc_id", "expected_grade", "tail_probability")
    ) == [(1, 1, 0), (2, 1, 0)]
    assert to_sorted_tuples(select_quality(docs, model, 4)) == to_sorted_tuples(
        docs.filter("doc_id IS NULL OR doc_id = 3")
    )


def test_scoring_does_not_truncate_long_text(model):
    prefix = make_graded_text(1, 2) + " " * 3_000_000
    assert (
        model.grade_chances(f"{prefix} evidence")[2:].sum()
        > model.grade_chances(f"{prefix} nonsense")[2:].sum()
    )


def test_fit_handles_edge_case_ratings(spark):
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (2, None, None),
        (3, None, "c"),
        (None, None, "d"),
    ]
    docs = add_conflicting_columns(make_df(spark, rows))
    ratings = add_conflicting_columns(
        make_df(
            spark,
            [(1, 7), (1, 9), (2, 7), (3, None), (None, 0), (99, 1)],
            RATINGS_SCHEMA,
        )
    )
    scored = score_quality(docs, fit_quality(docs, ratings), 7)
    assert to_sorted_tuples(scored.select("expected_grade", "kept")) == [(7, True)] * 5


def test_keeps_all_rows_when_ratings_are_empty(spark, model):
    docs = make_df(spark, [(1, None, "a")])
    untrained_model = fit_quality(docs, make_df(spark, [], RATINGS_SCHEMA))
    assert to_sorted_tuples(score_quality(docs, untrained_model, 1)) == [
        (1, None, "a", None, None, True)
    ]
    assert score_quality(make_df(spark, []), model, 1).count() == 0
