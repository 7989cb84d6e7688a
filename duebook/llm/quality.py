"""Score document quality by ordinal regression on graded ratings, with a cumulative logit link.

One weight vector over hashed text features gives each document a *latent score*, which ordered
thresholds divide into grades: ``P(grade >= g) = sigmoid(score - threshold[g])``. All grades share
the same weights, and the probability of reaching a higher grade never exceeds that of a lower one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.llm.learning import TrainingSample, SampleLimits, minimise, sigmoid
from duebook.llm.tasks import add_computed_columns, iter_chunk_slices
from duebook.llm.words import Words, mix

FEATURE_BITS = 18
L2_PENALTY = 0.05
PHRASE_WORDS = 3

# The lowest feature indices are reserved for word-count buckets and the repeated n-gram ratio.
_NUM_LENGTH_BUCKETS = 64
_REPETITION_FEATURE_INDEX = _NUM_LENGTH_BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """``thresholds[i]`` is the latent score at which ``P(grade >= grades[i + 1])`` reaches 0.5."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    limits: SampleLimits = SampleLimits(6_000, 12 * 2**20),
) -> QualityModel:
    """Fit a model on a sample of ``ratings`` (``doc_id``, integer ``grade``), capped by ``limits``.

    Null ratings and texts are ignored. If all ratings are equal, the model always predicts that
    grade; with no ratings, it predicts grade 0.
    """
    sample = TrainingSample.draw(documents, ratings, "grade", limits)
    grades, ranks = np.unique(sample.labels, return_inverse=True)
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return QualityModel(weights, np.append(grades, 0)[:1], np.empty(0))

    feature_chunks = [
        _extract_features(sample.texts[chunk], chunk.start)
        for chunk in iter_chunk_slices(sample.texts)
    ]
    doc_indices, features, values = map(
        np.concatenate, zip(*feature_chunks, strict=True)
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, raw_thresholds = np.split(parameters, [len(weights)])
        scores = np.bincount(doc_indices, coefs[features] * values, len(ranks))
        thresholds = np.concatenate(
            [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
        )
        p_at_least = sigmoid(scores - thresholds[ranks])
        p_above = sigmoid(scores - thresholds[ranks + 1])
        likelihood = p_at_least - p_above + 1e-12
        grad_lower = sample.weights * p_at_least * (1 - p_at_least) / likelihood
        grad_upper = -sample.weights * p_above * (1 - p_above) / likelihood
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        grad_raw_thresholds = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, sigmoid(raw_thresholds[1:])
        )
        grad_coefs = np.bincount(
            features, -(grad_lower + grad_upper)[doc_indices] * values, len(weights)
        )
        loss = -sample.weights @ np.log(likelihood) + L2_PENALTY * coefs @ coefs
        return loss, np.concatenate(
            [grad_coefs + 2 * L2_PENALTY * coefs, grad_raw_thresholds]
        )

    fitted_params = minimise(
        loss_and_gradient, np.zeros(len(weights) + len(grades) - 1), 1e-2
    )
    weights[:], raw_thresholds = np.split(fitted_params, [len(weights)])
    return QualityModel(weights, grades, _to_ordered_thresholds(raw_thresholds))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each full text, adding ``expected_grade``, ``tail_probability`` and ``selected``.

    The tail probability is ``P(grade >= min_grade)``, and a text is selected when that is at least
    ``min_probability``. Null texts and texts with no words get the lowest grade with probability 1.
    Only ``text`` is read, so null ids and duplicate rows are scored normally. Other columns pass
    through unless an output column has the same name. Empty input gives empty output.
    """

    def score_chunk(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        doc_indices, features, values = _extract_features(texts)
        scores = np.bincount(doc_indices, model.weights[features] * values, len(texts))
        scores = np.where(
            np.bincount(doc_indices, minlength=len(texts)) > 0, scores, -np.inf
        )
        p_at_least = sigmoid(scores[:, None] - model.thresholds)
        tail_probs = np.column_stack(
            [np.ones(len(texts)), p_at_least, np.zeros(len(texts))]
        )
        expected_grades = model.grades[0] + p_at_least @ np.diff(model.grades)
        return expected_grades, tail_probs[:, np.searchsorted(model.grades, min_grade)]

    scored_df = add_computed_columns(
        documents, score_chunk, "expected_grade double, tail_probability double", "text"
    )
    return scored_df.withColumn("selected", col("tail_probability") >= min_probability)


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained values to increasing thresholds: the first value, then softplus increments."""
    return np.cumsum(np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:])))


def _extract_features(
    texts: pa.Array, row_offset: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix (text, feature, value), with texts indexed from ``row_offset``.

    Each word is hashed verbatim and by its first byte, last two bytes and length, which capture
    all-caps text, stray symbols and lists. These features' values are the square root of their
    count divided by the text's word count.
    """
    words = Words.between_spaces(texts)
    word_counts = np.diff(words.offsets)
    suffixes = words.read(
        np.maximum(words.starts, words.ends - 2), np.minimum(words.lengths, 2)
    )
    shape_features = (
        words.heads & 0xFF,
        suffixes,
        np.minimum(words.lengths, 32).astype(np.uint64),
    )
    hashes = np.stack(
        [
            words.hashes,
            *(
                mix(feature << 2 | kind)
                for kind, feature in enumerate(shape_features, 1)
            ),
        ]
    )
    buckets = np.maximum(
        (hashes >> 64 - FEATURE_BITS).view(np.int64), _REPETITION_FEATURE_INDEX + 1
    )

    ngram_keys = np.sort(
        words.owners << 40 | (words.grams(PHRASE_WORDS) >> 24).view(np.int64)
    )
    repeat_doc_indices = ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]] >> 40
    keys = np.append(
        words.owners << FEATURE_BITS | buckets,
        repeat_doc_indices << FEATURE_BITS | _REPETITION_FEATURE_INDEX,
    )
    keys, counts = np.unique(keys, return_counts=True)
    doc_indices = keys >> FEATURE_BITS
    nonempty_docs = np.flatnonzero(word_counts)
    return (
        np.append(doc_indices, nonempty_docs) + row_offset,
        np.append(
            keys & 2**FEATURE_BITS - 1,
            np.log2(word_counts[nonempty_docs]).astype(np.int64),
        ),
        np.append(
            np.sqrt(counts / word_counts[doc_indices]), np.ones(len(nonempty_docs))
        ),
    )
