"""Shared utilities for the text classifiers: bounded training samples and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from duebook.llm.tasks import release_memory
from duebook.plans.sizing import collect_bounded
from duebook.plans.workspace import materialize

MAX_LABELS = 32
LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text in a training sample.

    Both limits are split equally across labels. Texts are never truncated; any text larger than a
    quarter of its label's byte budget is skipped.
    """

    documents: int = 8_000
    text_bytes: int = 24 * 2**20


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts, with weights that average 1 and restore the full table's label distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str,
        limits: SampleLimits,
    ) -> TrainingSample:
        """Draw a deterministic stratified sample of documents with non-null text and ``label_col``.

        If an id has multiple labels or texts, the maximum is used.
        """
        labelled = labels.groupBy("doc_id").agg(
            F.max(col(label_col).cast("long")).alias("label")
        )
        labelled = materialize(labelled.dropna().withColumn("draw", xxhash64("doc_id")))
        label_counts = dict(
            collect_bounded(labelled.groupBy("label").count(), MAX_LABELS)
        )
        if not label_counts:
            return cls(pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0))
        max_rows = limits.documents // len(label_counts)
        max_bytes = limits.text_bytes // len(label_counts)
        strata = (labelled.where(col("label") == label) for label in label_counts)
        label_samples = (stratum.orderBy("draw").limit(max_rows) for stratum in strata)
        candidates = materialize(
            documents.select("doc_id", "text")
            .where(octet_length("text") <= max_bytes // 4)
            .join(broadcast(reduce(DataFrame.union, label_samples)), "doc_id")
            .groupBy("label", "draw")
            .agg(F.max("text").alias("text"))
        )
        sizes = candidates.select(
            "label", "draw", octet_length("text").alias("bytes")
        ).toArrow()
        sizes = sizes.sort_by("draw").to_pandas()
        draws_in_budget = sizes["draw"][
            sizes.groupby("label")["bytes"].cumsum() <= max_bytes
        ]
        cutoffs = draws_in_budget.groupby(sizes["label"]).max().items()
        predicates = (
            (candidates.label == label) & (candidates.draw <= cutoff)
            for label, cutoff in cutoffs
        )
        sample = candidates.where(reduce(or_, predicates, lit(False)))
        sample = sample.toArrow().sort_by("draw")
        release_memory()

        sample_labels = sample["label"].to_numpy()
        classes, class_indices, counts = np.unique(
            sample_labels, return_inverse=True, return_counts=True
        )
        priors = np.array([label_counts[label] for label in classes]) / sum(
            label_counts.values()
        )
        return cls(
            sample["text"].combine_chunks(),
            sample_labels,
            (len(sample_labels) * priors / counts)[class_indices],
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, numerically stable in both tails."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Use L-BFGS to minimise a non-negative objective that returns its loss and gradient.

    Stops when the total relative improvement over the last few steps falls below ``tolerance``.
    """
    point, (loss, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=LBFGS_HISTORY_SIZE)
    while recent_losses[0] - loss > tolerance * (1 + loss):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(point + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 1e-12:
            history.append((step, grad_delta))
        recent_losses.append(loss)
        point, (loss, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.abs(gradient).max(initial=0))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
