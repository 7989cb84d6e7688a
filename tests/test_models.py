"""Tests for model holdout performance, optimality against brute force, and edge cases."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from duebook import DataFolder
from duebook.models import (
    anomalies,
    defaults,
    misses,
    queries,
    score_bands,
    scorecard,
    segments,
)
from duebook.models.logistic import LogisticModel
from duebook.registry import get_reference_sql
from tests.builders import book, customer, history, ledger, loan
from tests.support import run_duckdb, to_tuples

LOAN_SCORES_SQL = (
    "SELECT loan_id, credit_score FROM loans JOIN customers USING (customer_id)"
)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def auc(scores: pd.Series, labels: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


@pytest.mark.parametrize(
    ("query", "folder", "gain"),
    [
        (queries.default_model, "sample_dir", -0.02),
        (queries.default_model, "large_sample_dir", 0.01),
        (queries.early_behaviour_model, "sample_dir", -0.01),
        (queries.early_behaviour_model, "large_sample_dir", 0.03),
    ],
)
def test_default_models_meet_holdout_auc_threshold(spark, request, query, folder, gain):
    folder = request.getfixturevalue(folder)
    credit_scores = run_duckdb(folder, LOAN_SCORES_SQL).to_pandas()
    scored = table(query(spark, folder)).merge(credit_scores, validate="1:1")
    holdout = scored[scored.held_out]
    train = scored[~scored.held_out]
    assert len(scored) == len(credit_scores)
    assert (
        auc(holdout.predicted, holdout.defaulted)
        > auc(-holdout.credit_score, holdout.defaulted) + gain
    )
    assert train.predicted.mean() == pytest.approx(train.defaulted.mean(), abs=0.005)


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    data = DataFolder(spark, sample_dir)
    is_holdout = col("disbursed_date") >= defaults.HOLDOUT_START_DATE
    status = when(is_holdout, "Defaulted").otherwise(col("loan_status"))
    models = []
    for loans_df in (data.loans, data.loans.withColumn("loan_status", status)):
        defaults.train_default_model(loans_df, data.customers, str(tmp_path))
        models.append(LogisticModel.load(spark, str(tmp_path)))
    assert models[0].baseline == pytest.approx(models[1].baseline, abs=1e-10)
    assert np.allclose(
        *([*model.terms.values()] for model in models), rtol=0, atol=1e-10
    )


@pytest.mark.parametrize(
    "query",
    [queries.default_model, queries.early_behaviour_model, queries.next_miss_model],
)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, as_if_large, query):
    predicted = table(query(spark, awkward_dir)).predicted
    assert len(predicted) > 100
    assert predicted.between(0, 1).all()


@pytest.mark.parametrize("outcome", ["false", "id % 2 = 0"])
def test_fit_handles_constant_or_perfectly_separable_labels(spark, outcome):
    df = spark.range(2_000)
    features = {"even": expr("id % 2 = 0").cast("double")}
    model = LogisticModel.fit(df, features, expr(outcome), ridge=10)
    error = F.abs(model.probability(features) - expr(outcome).cast("double"))
    assert df.agg(F.max(error)).first()[0] < 0.1


def test_model_rejects_mismatched_features():
    with pytest.raises(ValueError, match="other features"):
        LogisticModel(0.0, {"age": (1.0, 0.0)}).probability({})


def test_reason_codes_identify_top_risk_factors(spark, sample_dir, tmp_path):
    explanations = table(queries.default_reason_codes(spark, sample_dir, str(tmp_path)))
    assert [(len(explanations),)] == to_tuples(
        run_duckdb(sample_dir, "SELECT count(*) FROM loans")
    )
    assert not (explanations.odds_factor_2 > explanations.odds_factor_1).any()

    customers = [customer(1, credit_score=450), customer(2, credit_score=880)]
    loan_book = book(
        spark, customers, [loan(1, 1), loan(2, 2), loan(3, 99, loan_category="Gold")]
    )
    codes_df = defaults.default_reason_codes(
        loan_book.loans, loan_book.customers, str(tmp_path)
    )
    high_risk, low_risk, unknown = codes_df.sort("loan_id").collect()
    assert high_risk.reason_1 == "credit_score"
    assert "credit_score" not in (*low_risk, *unknown)
    assert high_risk.predicted > unknown.predicted > low_risk.predicted


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_next_miss_model_outperforms_streak_baseline(spark, request, folder):
    scored = table(queries.next_miss_model(spark, request.getfixturevalue(folder)))
    baseline = np.minimum(1, 0.03 + 0.08 * scored.streak_before)
    brier_scores = [
        ((probs - scored.missed) ** 2).mean() for probs in (scored.predicted, baseline)
    ]
    assert brier_scores[0] < 0.99 * brier_scores[1]
    assert (
        auc(scored.predicted, scored.missed)
        > auc(scored.streak_before, scored.missed) - 0.02
    )


def test_instalment_history_uses_only_prior_payments(portfolio):
    history_df = misses.build_instalment_history(portfolio.loans, portfolio.payments)
    feature_cols = ["earlier_emis", "earlier_missed", "recent_missed", "streak_before"]
    assert to_tuples(
        history_df.where("loan_id = 1").sort("month_number").select(feature_cols)
    ) == [
        (0, 0, 0, 0),
        (1, 1, 1, 1),
        *((earlier_emis, 1, 1, 0) for earlier_emis in range(2, 7)),
    ]


def test_refitted_weights_minimise_regularised_loss(spark, any_dir):
    indicators_sql = f"""
        SELECT defaulted, true AS intercept, for_ratio = 0.18 AS ratio_over_8,
            for_ratio = 0.10 AS ratio_over_5, for_ratio = 0.05 AS ratio_over_3,
            for_score = 0.15 AS score_under_600, for_score = 0.06 AS score_under_700,
            for_score = -0.05 AS score_over_800, factor = 0.9 AS Auto, factor = 1.3 AS Personal,
            factor = 0.6 AS Education, factor = 1.1 AS Business, age < 28 AS young,
            employment_type = 'Business Owner' AS "Business Owner",
            employment_type = 'Salaried' AS Salaried, tenure_months >= 60 AS long_tenure
        FROM ({get_reference_sql("scorable_loans")})"""
    design_matrix = run_duckdb(any_dir, indicators_sql).to_pandas().astype(float)
    labels = design_matrix.pop("defaulted")
    weights = np.log(
        pd.Series(dict(to_tuples(queries.scorecard_refit(spark, any_dir))))
    )
    probs = 1 / (1 + np.exp(-design_matrix @ weights))
    gradient = design_matrix.T @ (probs - labels) + weights.mask(
        weights.index == "intercept", 0
    )
    assert gradient.abs().max(skipna=False) < 1e-8


def test_refit_returns_no_rows_for_single_class_labels(spark):
    loan_book = book(spark, [customer(1)], [loan(1), loan(2)])
    assert (
        to_tuples(scorecard.scorecard_refit(loan_book.loans, loan_book.customers)) == []
    )


def test_recalibration_matches_isotonic_min_max_formula(spark, any_dir):
    rows = sorted(to_tuples(queries.scorecard_recalibration(spark, any_dir)))
    counts_sql = f"""SELECT permille, count(*), count(*) FILTER (defaulted)
        FROM ({get_reference_sql("scorable_loans")}) GROUP BY 1 ORDER BY 1"""
    assert [row[:3] for row in rows] == to_tuples(run_duckdb(any_dir, counts_sql))
    cum_loans, cum_defaults = (
        np.cumsum([0, *(row[column] for row in rows)]) for column in (1, 2)
    )
    for i, row in enumerate(rows, start=1):
        means = (cum_defaults[i:] - cum_defaults[:i, None]) / (
            cum_loans[i:] - cum_loans[:i, None]
        )
        assert row[3] == pytest.approx(means.min(axis=1).max(), abs=1e-12)


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    totals = rng.integers(1, 50, size=rng.integers(1, 12))
    default_counts = rng.binomial(totals, 0.3)
    num_bins = len(totals)

    def compute_gain(cuts) -> float:
        return sum(
            default_counts[a:b].sum() ** 2 / totals[a:b].sum()
            for a, b in pairwise(cuts)
        )

    cuts = score_bands.find_optimal_cuts(totals, default_counts, 4)
    candidates = (
        [0, *inner, num_bins]
        for inner in combinations(range(1, num_bins), min(4, num_bins) - 1)
    )
    assert len(cuts) == min(4, num_bins) + 1
    assert compute_gain(cuts) == pytest.approx(max(map(compute_gain, candidates)))


def test_learned_bands_cover_every_loan_once(spark, any_dir):
    scores = run_duckdb(any_dir, LOAN_SCORES_SQL).to_pandas().credit_score
    bands = to_tuples(queries.learned_score_bands(spark, any_dir))
    assert [band[0] for band in bands] == [1, 2, 3, 4, 5, 6]
    assert all(higher[1] > lower[2] for higher, lower in pairwise(bands))
    assert [band[3] for band in bands] == [
        scores.between(*band[1:3]).sum() for band in bands
    ]
    assert sum(band[3] for band in bands) == len(scores)


def test_high_cardinality_scores_are_split_at_exact_change_points(spark):
    scores = [i**2 for i in range(6_000)]
    change_points = [0, 17, 1_001, 2_345, 4_000, 5_554, 6_000]
    customers = [customer(score, credit_score=score) for score in scores]
    loans = [
        loan(score, score, "Defaulted" if band % 2 else "Active")
        for band, (start, end) in enumerate(pairwise(change_points))
        for score in scores[start:end]
    ]
    loan_book = book(spark, customers, loans)
    bands = to_tuples(
        score_bands.learned_score_bands(loan_book.loans, loan_book.customers)
    )
    assert [band[1] for band in reversed(bands)] == [
        scores[start] for start in change_points[:-1]
    ]


def test_high_cardinality_binning_separates_adjacent_frequent_scores(spark):
    totals = np.full(6_500, 2)
    default_counts = np.random.default_rng(0).binomial(2, 0.5, 6_500)
    totals[3_001:3_003], default_counts[3_001:3_003] = 1_000, (1_000, 0)
    loans = [
        loan(
            score * 1_000 + i,
            score,
            "Defaulted" if i < default_counts[score] else "Active",
        )
        for score in range(6_500)
        for i in range(totals[score])
    ]
    loan_book = book(
        spark, [customer(score, credit_score=score) for score in range(6_500)], loans
    )
    bands = to_tuples(
        score_bands.learned_score_bands(loan_book.loans, loan_book.customers)
    )

    def compute_gain(cuts) -> float:
        residuals = default_counts - totals * default_counts.sum() / totals.sum()
        return sum(
            residuals[a:b].sum() ** 2 / totals[a:b].sum() for a, b in pairwise(cuts)
        )

    learned_cuts = [*sorted(band[1] for band in bands), 6_500]
    assert compute_gain(learned_cuts) >= 0.99 * compute_gain(
        score_bands.find_optimal_cuts(totals, default_counts, 6)
    )


def test_non_convergence_raises_or_warns(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(scorecard, "MAX_NEWTON_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        queries.scorecard_refit(spark, sample_dir)
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    with pytest.warns(RuntimeWarning, match="no good segments"):
        queries.customer_segments(spark, sample_dir)


def test_segments_are_compact_and_stable(spark, any_dir):
    customers = run_duckdb(any_dir, "FROM customers").to_pandas()
    segmented = table(queries.customer_segments(spark, any_dir)).merge(customers)
    segmented["log_income"] = np.log(segmented.monthly_income.clip(lower=15_000))
    features = segmented[list(segments.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segmented.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(segmented)), segmented.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.7 * (scaled.to_numpy() ** 2).sum()


def test_segments_are_independent_of_row_order(spark, sample_dir):
    tables = DataFolder(spark, sample_dir).book
    shuffled = (df.orderBy(F.hash(df.columns[0])).repartition(3) for df in tables)
    expected_df = segments.customer_segments(*tables)
    actual_df = segments.customer_segments(*shuffled)
    assert sorted(to_tuples(expected_df)) == sorted(to_tuples(actual_df))


@pytest.mark.parametrize("scores", [[700, 700, 700], [700, 700, 500]])
def test_identical_borrowers_share_a_segment(spark, scores):
    customers = [customer(i, credit_score=score) for i, score in enumerate(scores)]
    loans = [loan(i, i) for i in range(3)]
    loan_book = book(
        spark,
        customers,
        loans,
        ledger(*(history(loan_row, "O L1 M") for loan_row in loans)),
    )
    assignments = dict(
        to_tuples(
            segments.customer_segments(*loan_book).select("customer_id", "segment")
        )
    )
    assert assignments[0] == assignments[1]
    assert len(set(assignments.values())) == len(set(scores))


def test_detects_injected_anomalies_with_few_false_positives(spark):
    rng = Random(0)

    def generate_normal_history(months: int) -> str:
        outcomes = ["M", *(f"L{days}" for days in (2, 7, 12, 18)), *"O" * 20]
        return " ".join(rng.choices(outcomes, k=months))

    histories = [generate_normal_history(30) for _ in range(200)]
    histories[:5] = [
        "M O " * 15,
        "L9 " * 30,
        "L90 O O O O O " * 5,
        "M",
        generate_normal_history(3_000),
    ]
    loans = [loan(loan_id, 1 if loan_id % 10 else 99) for loan_id in range(200)]
    loan_book = book(
        spark, [customer(1)], loans, ledger(*map(history, loans, histories))
    )
    signals = dict(
        to_tuples(anomalies.payment_anomalies(*loan_book).select("loan_id", "signal"))
    )
    expected = ["missed_share", "late_share", "avg_days_late", None, None]
    assert [signals.get(loan_id) for loan_id in range(5)] == expected
    assert len(signals) <= 6


def test_pooled_account_is_scored_on_all_payments(spark):
    loans = [loan(i, loan_category="Auto" if i == 2 else "Home") for i in range(900)]
    loan_book = book(spark, [customer(1)], loans)
    loan_id = when(col("id") < 100_000, col("id") % 2).otherwise(col("id") % 900)
    percent_missed = when(loan_id == 0, 10).when(loan_id == 2, 90).otherwise(4)
    status = when(pmod(xxhash64("id"), 100) < percent_missed, "Missed").otherwise(
        "On-Time"
    )
    columns = {"loan_id": loan_id, "payment_status": status, "days_late": lit(0)}
    payments_df = spark.range(127_000).withColumns(columns)
    anomalies_df = anomalies.payment_anomalies(
        loan_book.customers, loan_book.loans, payments_df
    )
    peer_groups = dict(to_tuples(anomalies_df.select("loan_id", "peer_group")))
    assert [peer_groups.get(i) for i in range(3)] == [
        "Home/3",
        None,
        anomalies.ALL_LOANS_LABEL,
    ]


def test_anomaly_rate_is_low(spark, any_dir):
    flagged = table(queries.payment_anomalies(spark, any_dir))
    ((loan_count,),) = to_tuples(run_duckdb(any_dir, "SELECT count(*) FROM loans"))
    assert len(flagged) < 0.05 * loan_count
    assert flagged.loan_id.is_unique
    assert (flagged.anomaly_score >= 3).all()
