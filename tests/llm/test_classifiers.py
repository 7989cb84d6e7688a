"""Tests for the toxicity and quality models, evaluated on held-out data."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.learning import TrainingSample, SampleLimits, minimise
from duebook.llm.quality import fit_quality, score_quality
from duebook.llm.toxicity import fit_toxicity, score_toxicity
from duebook.plans.sizing import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import run_duckdb, to_tuples

# Made-up insults.
INSULTS = ["Zorgle", "wyxhead", "quabber"]


def labels(spark, rows: list[tuple], label_col: str):
    return with_conflicting_columns(
        create_local_df(spark, rows, f"doc_id long, {label_col} int")
    )


def get_labelled_holdout(scored_df, data_dir: str):
    labelled_pdf = (
        scored_df.toArrow()
        .to_pandas()
        .merge(run_duckdb(data_dir, "FROM labels").to_pandas())
    )
    return labelled_pdf[labelled_pdf.held_out]


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, large_sample_dir):
    holdout_pdf = get_labelled_holdout(
        queries.toxicity_scores(spark, large_sample_dir), large_sample_dir
    )
    positive_rate_by_label = holdout_pdf.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.88
    assert positive_rate_by_label[0] < 0.01


def test_learns_toxic_sentences_from_document_labels(spark):
    rng = Random(5)

    def generate_document(insult: str) -> str:
        return f"{generate_text(rng, 32, 8)} {generate_text(rng, 3)} {insult}. {generate_text(rng, 16, 8)}"

    train_rows = [
        (i, generate_document("" if i % 4 else rng.choice(INSULTS))) for i in range(200)
    ]
    label_rows = [
        *((i, int(i % 4 == 0)) for i in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
    ]
    model = fit_toxicity(
        documents(spark, train_rows + EDGE_CASE_ROWS),
        labels(spark, label_rows, "toxic"),
    )

    long_text = generate_text(rng, 4_000, 8)
    test_rows = [
        (1, generate_document("")),
        (2, long_text),
        (3, f"{long_text * 30} Thé zorgle is here! Fine."),
    ]
    scored = score_toxicity(
        documents(spark, test_rows + EDGE_CASE_ROWS), model
    ).collect()
    assert [row.predicted for row in scored] == [0, 0, 1] + [0] * len(EDGE_CASE_ROWS)
    assert [
        row.text[start:end] for row in scored for start, end, _ in row.offending
    ] == ["Thé zorgle is here"]
    assert [row.score for row in scored[3:6]] == [0, 0, 0]
    assert {row.result for row in scored} == {"mine"}


def test_quality_accuracy_on_holdout(spark, sample_dir):
    holdout_pdf = get_labelled_holdout(
        queries.quality_grades(spark, sample_dir), sample_dir
    )
    assert (holdout_pdf.selected == holdout_pdf.quality).mean() > 0.95


def test_expected_grades_match_unevenly_spaced_ratings(spark):
    rng, grades = Random(6), [1, 2, 3, 7]

    def generate_noisy_text(rank: int) -> str:
        """Generate deliberately corrupted text, with more noise at lower ranks."""
        words = generate_text(rng, 90).split()
        return " ".join(word + "###" * (i % 3 >= rank) for i, word in enumerate(words))

    rows = (
        [(i, generate_noisy_text(i % 4)) for i in range(440)]
        + EDGE_CASE_ROWS
        + [(-1, generate_text(rng, 100_000))]
    )
    labels_df = labels(
        spark, [*((i, grades[i % 4]) for i in range(400)), (9002, 1)], "grade"
    )
    model = fit_quality(documents(spark, rows), labels_df)
    scored = score_quality(documents(spark, rows[400:]), model, min_grade=3).collect()
    assert (np.diff(model.thresholds) > 0).all()
    assert [row.expected_grade for row in scored[:40]] == pytest.approx(
        grades * 10, abs=0.5
    )
    assert [row.selected for row in scored[:40]] == [False, False, True, True] * 10
    assert {(row.expected_grade, row.tail_probability) for row in scored[40:43]} == {
        (1, 0)
    }
    assert len(scored) == len(rows) - 400


@pytest.mark.parametrize("marks", [[], [(9004, 0)], [(9004, 1), (9005, 1)]])
def test_models_predict_constant_with_fewer_than_two_classes(spark, marks):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    label = marks[0][1] if marks else 0
    toxicity_model = fit_toxicity(docs_df, labels(spark, marks, "toxic"))
    quality_model = fit_quality(docs_df, labels(spark, marks, "grade"))
    scored_df = score_quality(
        score_toxicity(docs_df.where("doc_id > 9003"), toxicity_model), quality_model
    )
    assert set(to_tuples(scored_df.select("predicted", "expected_grade"))) == {
        (label, label)
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        to_tuples(
            score_toxicity(
                empty_df, fit_toxicity(empty_df, labels(spark, [(1, 1)], "toxic"))
            )
        )
        == []
    )
    assert (
        to_tuples(
            score_quality(
                empty_df, fit_quality(empty_df, labels(spark, [(1, 1)], "grade"))
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "size", [SampleLimits(documents=20), SampleLimits(text_bytes=200)]
)
def test_sample_respects_limits_and_weights_preserve_label_distribution(spark, size):
    docs_df = documents(spark, [(i, "ten bytes.") for i in range(200)])
    labels_df = labels(spark, [(i, int(i < 20)) for i in range(200)], "toxic")
    sample = TrainingSample.draw(docs_df, labels_df, "toxic", size)
    assert np.bincount(sample.labels).tolist() == [10, 10]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)


def test_optimiser_converges_on_rosenbrock_function():
    def rosenbrock(point: np.ndarray) -> tuple[float, np.ndarray]:
        x, y = point
        gradient = [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(gradient)

    assert minimise(rosenbrock, np.array([-1.2, 1.0]), 1e-12) == pytest.approx(
        [1, 1], abs=1e-4
    )
