"""Score sentence toxicity from document-level labels using multiple-instance learning.

A sentence's toxicity probability is a logistic function of its words and their prefixes. A document
is toxic if any sentence is, so its score is the noisy-or ``1 - prod(1 - probability)``. Fitting
that score to the labels identifies the toxic sentences. Weights are sparse and non-negative, so
benign words cannot offset toxic ones. Features significantly associated with the toxic label get a
positive prior, even if other features already explain their documents. The remaining features get
an L1 penalty to keep rare words from overfitting individual documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.llm.learning import TrainingSample, SampleLimits, minimise, sigmoid
from duebook.llm.tasks import add_computed_columns, iter_chunk_slices
from duebook.llm.words import LOW_BYTE_MASKS, Words, distinct, lookup_indices

# Prefix lengths in bytes. Prefixes act as stems, so inflections of a word share features.
STEM_BYTES = (4, 5, 6, 7)
# Minimum ratio of a candidate feature's rate in toxic documents to its rate in non-toxic ones.
MIN_LIFT = 3.0
MAX_FEATURES = 2**15
L1_PENALTY = 0.05
L2_PENALTY = 0.002
PRIOR_WEIGHT = 8.0
START_BIAS, PRIOR_BIAS = -6.0, -12.0

_SENTENCE_END_MASK = np.isin(np.arange(256), list(b".!?\n"))
_RESULT_SCHEMA = (
    "score double, offending array<struct<start long, end long, score double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level model: log-odds are ``bias`` plus the ``weights`` of matched ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic`` 0 or 1) on a sample capped by ``limits``.

    Null labels and texts are ignored. Without toxic examples, every text scores near 0.
    """
    sample = TrainingSample.draw(documents, labels, "toxic", limits)
    features, significance = _select_discriminative_features(
        _deduplicate_sample(sample)
    )
    bags = _SentenceBags(sample, features, significance)
    parameters = minimise(
        bags.loss, np.append(np.full(len(features), 0.1), START_BIAS), 1e-4
    )
    weights = parameters[:-1] ** 2
    return ToxicityModel(
        features[weights > 1e-3], weights[weights > 1e-3], float(parameters[-1])
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add document-level ``score``, ``predicted`` (1 at or above ``threshold``) and ``offending``.

    ``offending`` lists the code point spans and scores of sentences scoring above 0.5. For a text
    predicted toxic, it always includes the highest-scoring sentence, taking the first on ties.

    A null text or one with no words scores 0. Only ``text`` is read, so null ids and duplicate rows
    are scored normally. Other columns pass through unless an output column has the same name.
    Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, list]:
        sentences = _Sentences(texts)
        sentence_indices, feature_indices = sentences.find(model.features)
        logits = model.bias + np.bincount(
            sentence_indices, model.weights[feature_indices], len(sentences.owners)
        )
        scores = 1 - np.exp(
            -np.bincount(sentences.owners, np.logaddexp(0, logits), len(texts))
        )
        is_flagged = logits > 0
        offsets = np.searchsorted(sentences.owners, np.arange(len(texts) + 1))
        for text_index in np.flatnonzero((scores >= threshold) & (scores > 0)):
            is_flagged[
                offsets[text_index]
                + logits[offsets[text_index] : offsets[text_index + 1]].argmax()
            ] = True
        offending = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(is_flagged):
            offending[sentences.owners[i]].append(
                (*sentences.span(i), sigmoid(logits[i]))
            )
        return scores, offending

    predicted = (col("score") >= threshold).cast("int")
    return add_computed_columns(
        documents, score_batch, _RESULT_SCHEMA, "text"
    ).withColumn("predicted", predicted)


class _Sentences:
    """The sentences in a chunk of texts. ``owners[s]`` is the text index of sentence ``s``."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words.normalised(texts)
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(
                words.starts, np.flatnonzero(_SENTENCE_END_MASK[words.data])
            )
        ] = True
        self._first_words = np.flatnonzero(is_sentence_start)
        self.owners = words.owners[self._first_words[:-1]]

    def features(self) -> np.ndarray:
        """Return a matrix with one column per word, containing its hash and stems."""
        stems = (self.words.heads & LOW_BYTE_MASKS[size] for size in STEM_BYTES)
        return np.stack([self.words.hashes, *stems])

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and vocabulary index of each occurrence of a known feature."""
        feature_indices = lookup_indices(vocabulary, self.features().ravel())
        matches = np.flatnonzero(feature_indices >= 0)
        word_indices = matches % max(1, len(self.words.starts))
        return (
            np.searchsorted(self._first_words, word_indices, "right") - 1,
            feature_indices[matches],
        )

    def span(self, index: int) -> tuple[int, int]:
        return self.words.span(
            self._first_words[index], self._first_words[index + 1] - 1
        )


def _extract_features_by_text(texts: pa.Array) -> np.ndarray:
    """Return each text's distinct features, concatenated in text order."""
    sentences = _Sentences(texts)
    features_by_text = np.split(
        sentences.features(), sentences.words.offsets[1:-1], axis=1
    )
    return np.concatenate([distinct(features.ravel()) for features in features_by_text])


def _deduplicate_sample(sample: TrainingSample) -> TrainingSample:
    """Drop near-duplicate texts by trigram overlap, as all their words would look predictive."""
    shingles, text_index_chunks = [], []
    for chunk in iter_chunk_slices(sample.texts):
        words = Words.normalised(sample.texts[chunk])
        trigrams = words.grams(3)
        shingles.append(trigrams[trigrams % 4 == 0])
        text_index_chunks.append(words.owners[trigrams % 4 == 0] + chunk.start)
    text_indices = np.concatenate(text_index_chunks)
    num_texts = len(sample.texts)
    first_text_indices = text_indices[
        np.unique(np.concatenate(shingles), return_index=True)[1]
    ]
    keep_mask = 2 * np.bincount(first_text_indices, minlength=num_texts) >= np.bincount(
        text_indices, minlength=num_texts
    )
    return TrainingSample(
        sample.texts.filter(keep_mask),
        sample.labels[keep_mask],
        sample.weights[keep_mask],
    )


def _select_discriminative_features(
    sample: TrainingSample,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic documents and their significance scores.

    Each score is a log-likelihood ratio, scaled so that the maximum expected by chance is about 1.
    """
    toxic_texts = sample.texts.filter(sample.labels > 0)
    benign_texts = sample.texts.filter(sample.labels <= 0)
    occurrences = np.sort(
        np.concatenate(
            [
                _extract_features_by_text(toxic_texts[chunk])
                for chunk in iter_chunk_slices(toxic_texts)
            ]
        )
    )
    features = distinct(occurrences[1:][occurrences[1:] == occurrences[:-1]])
    toxic_counts = np.searchsorted(occurrences, features, "right") - np.searchsorted(
        occurrences, features
    )
    benign_counts = np.zeros(len(features))
    for chunk in iter_chunk_slices(benign_texts):
        occurrences = np.sort(_extract_features_by_text(benign_texts[chunk]))
        benign_counts += np.searchsorted(
            occurrences, features, "right"
        ) - np.searchsorted(occurrences, features)
    toxic_rate = toxic_counts / (len(toxic_texts) + 1)
    benign_rate = (benign_counts + 0.5) / (len(benign_texts) + 1)
    pooled_rate = (toxic_counts + benign_counts + 0.5) / (len(sample.texts) + 2)
    llr = toxic_counts * np.log(toxic_rate / pooled_rate) + (
        benign_counts + 0.5
    ) * np.log(benign_rate / pooled_rate)
    top_indices = np.argsort(-llr, kind="stable")
    top_indices = top_indices[
        toxic_rate[top_indices] >= MIN_LIFT * benign_rate[top_indices]
    ][:MAX_FEATURES]
    return features[top_indices], llr[top_indices] / np.log(len(features) + 2)


class _SentenceBags:
    """One bag of sentences per text. Featureless sentences score the same and are only counted."""

    def __init__(
        self, sample: TrainingSample, features: np.ndarray, significance: np.ndarray
    ) -> None:
        sentence_indices = []
        feature_indices = []
        text_indices = []
        sentence_offset = 0
        for chunk in iter_chunk_slices(sample.texts):
            sentences = _Sentences(sample.texts[chunk])
            chunk_sentence_indices, chunk_feature_indices = sentences.find(features)
            sentence_indices.append(chunk_sentence_indices + sentence_offset)
            feature_indices.append(chunk_feature_indices)
            text_indices.append(sentences.owners + chunk.start)
            sentence_offset += len(sentences.owners)
        all_text_indices = np.concatenate(text_indices)
        matched_sentences, self._holders = np.unique(
            np.concatenate(sentence_indices), return_inverse=True
        )
        self._found = np.concatenate(feature_indices).astype(np.int64)
        self._owners = all_text_indices[matched_sentences]
        self._plain = np.bincount(
            np.delete(all_text_indices, matched_sentences), minlength=len(sample.texts)
        )
        self._toxic = sample.labels > 0
        self._weights = sample.weights
        self._priors = np.where(significance > 1, PRIOR_WEIGHT, 0)
        self._costs = np.where(significance > 1, 0, L1_PENALTY / significance**2)

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the penalised log loss and its gradient with respect to sqrt(weights) and bias."""
        sqrt_weights = parameters[:-1]
        bias = parameters[-1]
        weights = sqrt_weights**2
        logits = bias + np.bincount(self._holders, weights[self._found])
        hazards = np.logaddexp(0, logits)
        total_hazards = np.bincount(self._owners, hazards, len(self._plain))
        total_hazards = total_hazards + self._plain * np.logaddexp(0, bias) + 1e-9
        scores = -np.expm1(-total_hazards)
        loss = self._weights @ np.where(self._toxic, -np.log(scores), total_hazards)
        prior_diff = weights - self._priors
        loss += self._costs @ weights + L2_PENALTY * (
            prior_diff @ prior_diff + (bias - PRIOR_BIAS) ** 2
        )

        grad_total_hazards = self._weights * np.where(self._toxic, 1 - 1 / scores, 1)
        grad_logits = grad_total_hazards[self._owners] * np.exp(logits - hazards)
        grad_weights = np.bincount(
            self._found, grad_logits[self._holders], len(sqrt_weights)
        )
        grad_sqrt_weights = (
            2
            * sqrt_weights
            * (grad_weights + self._costs + 2 * L2_PENALTY * prior_diff)
        )
        grad_bias = grad_logits.sum() + grad_total_hazards @ self._plain * sigmoid(bias)
        return loss, np.append(
            grad_sqrt_weights, grad_bias + 2 * L2_PENALTY * (bias - PRIOR_BIAS)
        )
