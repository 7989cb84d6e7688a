"""Tests for closed-form solutions and numerical solvers against brute-force implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal, localcontext
from functools import cache
from itertools import accumulate, pairwise, product
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from duebook.operators.cashflow import interest
from duebook.operators.cashflow.queries import effective_interest_rate
from duebook.operators.forecasts import queries, streaks
from duebook.plans.sizing import create_local_df
from duebook.policy import STREAK_RULE, StreakRule
from duebook.sources.tables import LOANS, PAYMENTS
from tests.builders import book, create_df, history, ledger, loan, read_rows
from tests.support import assert_same_rows, to_tuples


def read_sorted_ledgers(data_dir: str) -> dict[int, list[dict]]:
    ledgers = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, PAYMENTS), key=itemgetter("month_number", "emi_id")
    ):
        ledgers[row["loan_id"]].append(row)
    return ledgers


def compute_streaks(payments: list[dict]) -> list[int]:
    """Return the missed-payment streak before the first payment and after each payment."""
    steps = (1 if row["payment_status"] == "Missed" else -1 for row in payments)
    return list(
        accumulate(steps, lambda streak, step: max(streak + step, 0), initial=0)
    )


@cache
def misses_ahead(
    streak: int, instalments: int, rule: StreakRule = STREAK_RULE
) -> float:
    """Compute expected misses by propagating the streak distribution through each instalment."""
    distribution = np.zeros(streak + instalments + 2)
    distribution[streak], total = 1.0, 0.0
    miss_probs = np.minimum(1, rule.base + rule.step * np.arange(distribution.size))
    for _ in range(instalments):
        missed = distribution * miss_probs
        paid = distribution * (1 - miss_probs)
        distribution = np.append(paid[0], missed[:-1]) + np.append(paid[1:], 0)
        total += missed.sum()
    return float(total)


@cache
def monthly_rate(principal: int, instalment: Decimal, tenure: int) -> Decimal:
    """Solve the present value equation for the monthly rate by bisection at 50-digit precision."""
    with localcontext(prec=50):
        low, high = Decimal(0), instalment / principal
        for _ in range(110):
            rate = (low + high) / 2
            present_value = instalment * (1 - (1 / (1 + rate)) ** tenure) / rate
            low, high = (rate, high) if present_value > principal else (low, rate)
        return low if instalment * tenure > principal else Decimal(0)


def test_expected_misses_match_reference_for_active_loans(spark, any_dir):
    ledgers = read_sorted_ledgers(any_dir)
    expected = []
    for row in read_rows(any_dir, LOANS):
        if row["loan_status"] == "Active":
            payments = ledgers[row["loan_id"]]
            last_month = max([0, *(payment["month_number"] for payment in payments)])
            streak = compute_streaks(payments)[-1]
            remaining = max(row["tenure_months"] - last_month, 0)
            expected.append(
                (row["loan_id"], streak, remaining, misses_ahead(streak, remaining))
            )
    assert_same_rows(to_tuples(queries.expected_misses_ahead(spark, any_dir)), expected)


@pytest.mark.parametrize(
    "rule",
    [STREAK_RULE, StreakRule(0.2, 0.2), StreakRule(0.01, 0.05), StreakRule(1.0, 0.1)],
)
def test_expected_misses_match_reference_across_streaks_and_terms(spark, rule):
    grid = list(product([*range(22), 500], [0, 1, 2, 7, 300]))
    misses_expr = streaks.expected_misses(col("streak"), col("ahead"), rule)
    result_df = create_local_df(spark, grid, "streak long, ahead int").withColumn(
        "misses", misses_expr
    )
    assert_same_rows(
        to_tuples(result_df), [(*case, misses_ahead(*case, rule)) for case in grid]
    )


def test_rejects_streak_rule_exceeding_double_precision(spark):
    with pytest.raises(ValueError, match="too small"):
        streaks.expected_misses(lit(0), lit(1), StreakRule(0.001, 0.005))


def test_eventual_default_matches_markov_chain_limit(spark, any_dir):
    ledgers = read_sorted_ledgers(any_dir)
    transitions = Counter()
    observed_states = set()
    for row in read_rows(any_dir, LOANS):
        states = [
            min(streak, 5) for streak in compute_streaks(ledgers[row["loan_id"]])[1:]
        ]
        terminal_states = {"Defaulted": [6], "Closed": [7]}.get(row["loan_status"], [])
        transitions.update(pairwise(states + terminal_states))
        observed_states.update(states)
    counts = np.array([[transitions[src, dst] for dst in range(8)] for src in range(8)])
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    transition_matrix[6, 6] = 1
    default_probs = np.linalg.matrix_power(transition_matrix, 2**20)[:, 6]
    expected = [
        (state, counts[state].sum(), default_probs[state]) for state in observed_states
    ]
    assert_same_rows(
        to_tuples(queries.eventual_default_by_streak(spark, any_dir)), expected
    )


def test_default_probability_is_zero_when_absorbing_states_are_unreachable(spark):
    active_loan = loan(1)
    loan_book = book(spark, [], [active_loan], ledger(history(active_loan, "O O M O")))
    default_probs_df = streaks.eventual_default_by_streak(
        loan_book.loans, loan_book.payments
    )
    assert to_tuples(default_probs_df) == [(0, 2, 0.0), (1, 1, 0.0)]


def test_effective_rate_matches_bisection_for_each_loan(spark, any_dir):
    rates_by_loan = dict(to_tuples(effective_interest_rate(spark, any_dir)))
    for row in read_rows(any_dir, LOANS):
        terms = row["loan_amount"], row["emi_amount"], row["tenure_months"]
        rate = rates_by_loan.pop(row["loan_id"])
        if min(terms) > 0:
            expected_annual_rate = float(1200 * monthly_rate(*terms))
            assert rate == pytest.approx(expected_annual_rate, abs=5.001e-5, rel=1e-14)
        else:
            assert rate is None
    assert not rates_by_loan


def test_rate_solver_converges_on_extreme_terms(spark):
    instalments = map(Decimal, ["0.01", "1", "1000.01", "9999999999.99"])
    terms = list(
        product(
            [1, 999, 10**6, 9_999_999_999, 10**13], instalments, [1, 2, 1_000, 10**6]
        )
    )
    loans = [
        loan(1, loan_amount=amount, emi_amount=emi, tenure_months=tenure)
        for amount, emi, tenure in terms
    ]
    rates_df = interest.with_monthly_rate(create_df(spark, LOANS, loans)).select(
        "monthly_rate"
    )
    expected = [float(monthly_rate(*row)) for row in terms]
    assert [rate for (rate,) in to_tuples(rates_df)] == pytest.approx(
        expected, rel=1e-12, abs=1e-14
    )
