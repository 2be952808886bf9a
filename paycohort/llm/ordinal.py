"""Ordinal cumulative-link regression on hashed text features.

A single weight vector maps a text to a latent score, and ordered thresholds convert the score to
cumulative probabilities: P(grade >= g) = sigmoid(score - threshold of g).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_BITS = 20
STEM_LETTERS = 5
# Scale ratio features to this range so that the L1 penalty affects them no more than a stem feature.
SHARE_SCALE = 24

N_STEPS = 1200
STEP_ROWS = 256
LEARNING_RATE = 0.25
L1_PENALTY = 1.5
MIN_GAP = 0.01

_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Maps lowercase letters and non-ASCII bytes to `a`, uppercase letters to `A` and digits to `0`.
_SHAPE_BYTES = bytes(
    (
        97
        if byte > 127 or chr(byte).islower()
        else 65 if chr(byte).isupper() else 48 if chr(byte).isdigit() else byte
    )
    for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hashed_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and values for the full text: words, stems, character-shape trigrams and repetition ratios."""
    raw = text.encode()
    tokens = raw.translate(_WORD_BYTES).decode().lower().split()
    word_hashes = _hash_words(tokens)
    stem_hashes = _hash_words({word[:STEM_LETTERS] for word in set(tokens)})
    vocabulary = _deduplicate_sorted(np.concatenate([word_hashes, ~stem_hashes]))

    shape = np.frombuffer(b" " + raw.translate(_SHAPE_BYTES) + b" ", np.uint8).astype(
        np.uint32
    )
    shape_trigrams, counts = np.unique(
        shape[:-2] << 16 | shape[1:-1] << 8 | shape[2:], return_counts=True
    )

    bigrams = word_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[1:]
    lines = [line for line in raw.splitlines() if line]
    trigrams = bigrams[:-1] * _HASH_MULTIPLIER + word_hashes[2:]
    groups = (
        (_deduplicate_sorted(bigrams), bigrams),
        (_deduplicate_sorted(trigrams), trigrams),
        (set(lines), lines),
    )
    repetition_ratios = [
        (len(items) - len(distinct)) / max(len(items), 1) for distinct, items in groups
    ]

    keys = np.concatenate(
        [
            vocabulary,
            shape_trigrams,
            ~np.arange(len(repetition_ratios), dtype=np.uint32),
        ]
    )
    ratios = np.concatenate([np.sqrt(counts / max(len(raw), 1)), repetition_ratios])
    values = np.concatenate([np.ones(len(vocabulary)), SHARE_SCALE * ratios])
    return (keys * _HASH_MULTIPLIER >> 32 - HASH_BITS).astype(np.int32), values.astype(
        np.float32
    )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending observed `grades`, thresholds between adjacent grades, and a weight per hashed feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_chances(self, text: str) -> np.ndarray:
        """Return the probability of each of `grades`. Blank text gets the lowest grade with probability 1."""
        indices, values = hashed_features(text)
        score = (
            float(self.weights[indices].astype(float) @ values)
            if text.strip()
            else -math.inf
        )
        cumulative_probs = np.concatenate(
            [[1.0], _sigmoid(score - self.thresholds), [0.0]]
        )
        return cumulative_probs[:-1] - cumulative_probs[1:]


def train(sample: pa.Table) -> OrdinalModel:
    """Fit a model to shuffled (`grade`, `slots`, `values`) rows by L1-penalised maximum likelihood with proximal AdaGrad."""
    grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    full_weights = np.zeros(1 << HASH_BITS, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), full_weights)

    is_active = np.zeros(len(full_weights), bool)
    for chunk in sample["slots"].chunks:
        is_active[chunk.flatten().to_numpy()] = True
    feature_to_column = np.cumsum(is_active, dtype=np.int32) - 1
    batches = []
    for rows in np.array_split(
        np.arange(len(labels)), math.ceil(len(labels) / STEP_ROWS)
    ):
        indices, values = (
            sample[name].slice(rows[0], len(rows)) for name in ("slots", "values")
        )
        columns = feature_to_column[pc.list_flatten(indices).to_numpy()]
        lengths = pc.list_value_length(indices).to_numpy()
        batches.append(
            (labels[rows], lengths, columns, pc.list_flatten(values).to_numpy())
        )

    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    thresholds = np.log(label_cdf / (1 - label_cdf))
    weights = np.zeros(is_active.sum())
    threshold_grad_sq_sum = np.ones_like(thresholds)
    weight_grad_sq_sum = np.ones_like(weights)
    gaps = MIN_GAP * np.arange(len(thresholds))
    for batch_labels, lengths, columns, values in islice(cycle(batches), N_STEPS):
        scores = np.add.reduceat(
            weights[columns] * values, np.cumsum(lengths) - lengths
        )
        score_grads, threshold_grads = compute_log_likelihood_gradients(
            scores, batch_labels, thresholds
        )

        weight_grads = np.bincount(
            columns, np.repeat(score_grads, lengths) * values, len(weights)
        )
        weight_grad_sq_sum += weight_grads**2
        step_sizes = LEARNING_RATE / np.sqrt(weight_grad_sq_sum)
        weights += step_sizes * weight_grads
        shrinkage = step_sizes * (L1_PENALTY / len(batches))
        weights -= np.clip(weights, -shrinkage, shrinkage)

        threshold_grad_sq_sum += threshold_grads**2
        thresholds += LEARNING_RATE * threshold_grads / np.sqrt(threshold_grad_sq_sum)
        thresholds = np.maximum.accumulate(thresholds - gaps) + gaps

    full_weights[is_active] = weights
    return OrdinalModel(grades, thresholds, full_weights)


def compute_log_likelihood_gradients(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the log-likelihood with respect to the scores and the thresholds."""
    bounds = np.r_[-np.inf, thresholds, np.inf]
    lower, upper = bounds[labels], bounds[labels + 1]
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    upper_terms = np.bincount(labels + 1, prob_above + gap_term, len(bounds))
    lower_terms = np.bincount(labels, prob_below + gap_term, len(bounds))
    return prob_below - prob_above, (upper_terms - lower_terms)[1:-1]


def _hash_words(words: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint32)


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
