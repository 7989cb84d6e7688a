"""Boundary and edge case tests for the lending rules."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest

from duebook.operators.rules import records, scoring, terms
from duebook.policy import BOOK_DATE, SCORECARD
from duebook.sources.tables import BOOKINGS, CUSTOMERS, PAYMENT_EVENTS
from tests.builders import book, booking, customer, event, create_df, loan, staged
from tests.support import to_tuples


def values(df, order_by: str, column: str) -> list:
    return [value for (value,) in to_tuples(df.orderBy(order_by).select(column))]


def test_scorecard_uses_exclusive_thresholds_and_applies_floor(portfolio):
    scored_df = scoring.default_probability(portfolio.loans, portfolio.customers)
    expected = [0.098, 0.104, 0.371, 0.19, 0.078, 0.01]
    assert values(scored_df, "loan_id", "default_probability") == expected


def test_default_probability_accepts_custom_scorecard(portfolio):
    custom_scorecard = replace(
        SCORECARD, base=0.1025, employment=(), bounds=(0.05, 0.3)
    )
    scored_df = scoring.default_probability(
        portfolio.loans, portfolio.customers, custom_scorecard
    )
    expected = [0.17325, 0.16225, 0.3, 0.18125, 0.13325, 0.05]
    assert values(scored_df, "loan_id", "default_probability") == expected


def test_unscorable_loans_get_null_probability(spark):
    loans = [loan(1, 1, loan_category="Gold"), loan(2, 99), loan(3, 2)]
    loan_book = book(spark, [customer(1), customer(2, credit_score=None)], loans)
    scored_df = scoring.default_probability(loan_book.loans, loan_book.customers)
    assert values(scored_df, "loan_id", "default_probability") == [None, None, None]


def test_flat_rate_emi_matches_recorded_instalments(portfolio):
    priced_df = terms.flat_rate_emi(portfolio.loans)
    assert to_tuples(priced_df) == to_tuples(portfolio.loans)


def test_months_elapsed_is_capped_at_tenure(portfolio):
    elapsed_df = terms.months_elapsed(portfolio.loans)
    assert values(elapsed_df, "loan_id", "months_elapsed") == [12, 28, 24, 26, 12, 24]


def test_lifecycle(spark):
    cases = {
        (-10, False, None): (1, "Active", 1),
        (89, True, 5): (2, "Active", 2),
        (90, True, 1): (3, "Defaulted", 3),
        (300, True, 5): (10, "Defaulted", 5),
        (300, True, 99): (10, "Defaulted", 10),
        (300, True, None): (10, "Defaulted", 10),
        (359, None, 5): (11, "Active", 11),
        (999, False, None): (12, "Closed", 12),
    }
    bookings = [
        booking(
            booking_id,
            tenure_months=12,
            disbursed_date=BOOK_DATE - timedelta(days=age_days),
            default_flag=default_flag,
            default_month=default_month,
        )
        for booking_id, (age_days, default_flag, default_month) in enumerate(cases)
    ]
    bookings += [
        booking(8, tenure_months=0),
        booking(9, disbursed_date=None, default_flag=True),
    ]
    lifecycle_df = terms.loan_lifecycle(create_df(spark, BOOKINGS, bookings))
    actual = to_tuples(
        lifecycle_df.select("months_elapsed", "loan_status", "instalments_due")
    )
    assert actual == [*cases.values(), (None, None, None), (None, None, None)]


def test_instalments_fall_due_every_thirty_days(spark):
    bookings = [
        booking(1, disbursed_date=date(2024, 1, 31), tenure_months=3),
        booking(2, tenure_months=0),
        booking(3, tenure_months=-2),
    ]
    schedule_df = terms.emi_schedule(create_df(spark, BOOKINGS, bookings))
    expected = [date(2024, 3, 1), date(2024, 3, 31), date(2024, 4, 30)]
    assert values(schedule_df, "month_number", "due_date") == expected


def test_payments_are_classified_by_due_and_paid_dates(spark):
    events = [event(1, -3), event(2, 0), event(3, 45), event(4, 0, paid=False)]
    events += [event(5, 0, due_date=None), event(6, 0, paid=False, due_date=None)]
    classified_df = records.classify_payments(create_df(spark, PAYMENT_EVENTS, events))
    assert to_tuples(classified_df.select("payment_status", "days_late")) == [
        ("On-Time", 0),
        ("On-Time", 0),
        ("Late", 45),
        ("Missed", None),
        (None, None),
        ("Missed", None),
    ]


def test_missed_streak_decrements_instead_of_resetting(portfolio):
    streaks_df = scoring.missed_streak(portfolio.payments).filter("loan_id = 3")
    assert values(streaks_df, "emi_id", "streak_after") == [0, 0, 0, 1, 2, 1, 2]


def test_miss_probability_uses_prior_streak(portfolio):
    scored_df = scoring.default_probability(portfolio.loans, portfolio.customers)
    probabilities_df = scoring.miss_probability(portfolio.payments, scored_df).filter(
        "loan_id = 3"
    )
    expected = [0.1855, 0.1855, 0.1855, 0.1855, 0.2655, 0.3455, 0.2655]
    assert values(probabilities_df, "emi_id", "miss_probability") == pytest.approx(
        expected
    )


def test_miss_probability_accepts_custom_default_flag(portfolio):
    scored_df = scoring.default_probability(portfolio.loans, portfolio.customers)
    stressed_df = scored_df.withColumn("assumed", scored_df["loan_id"] == 5)
    probabilities_df = scoring.miss_probability(
        portfolio.payments, stressed_df, "assumed"
    ).filter("loan_id = 5")
    assert values(probabilities_df, "emi_id", "miss_probability") == pytest.approx(
        [0.039] * 3
    )


def test_bound_customers_is_idempotent(spark):
    raw_values = [(9.9, 299.9), (15_000.9, 1e12), (None, float("nan")), (1e19, 900.5)]
    rows = [
        staged(CUSTOMERS, 1, customer(1), monthly_income=income, credit_score=score)
        for income, score in raw_values
    ]
    clamped_df = records.bound_customers(create_df(spark, CUSTOMERS.staged, rows))
    expected = [(15_000, 300), (15_000, 900), (None, None), (None, 900)]
    assert to_tuples(clamped_df.select("monthly_income", "credit_score")) == expected
    assert to_tuples(records.bound_customers(clamped_df)) == to_tuples(clamped_df)
