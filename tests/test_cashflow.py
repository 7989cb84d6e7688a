"""Tests for receivables and exposure with custom as-of dates."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from duebook.operators.cashflow import balances, exposure, receivables
from duebook.sources.tables import SERVICE_CITIES
from tests.builders import (
    DISBURSED_DATE,
    book,
    customer,
    create_df,
    history,
    ledger,
    loan,
)
from tests.support import assert_same_rows, to_tuples


def day(offset_days: int) -> date:
    return DISBURSED_DATE + timedelta(days=offset_days)


@pytest.mark.parametrize(
    ("age", "bucket", "overdue"),
    [
        (30, "Current", 0),
        (31, "1-30", 1),
        (69, "31-60", 2),
        (70, "1-30", 1),
        (151, "91+", 1),
    ],
)
def test_instalment_is_overdue_until_paid_date(spark, age, bucket, overdue):
    loan_book = book(spark, [customer(1)], [loan(1)], ledger(history(loan(1), "L40 M")))
    zones_df = create_df(
        spark, SERVICE_CITIES, [{"city": "Pune", "sales_zone": "West"}]
    )
    aging_df = receivables.arrears_aging(*loan_book, zones_df, as_of=day(age))
    assert to_tuples(aging_df) == [("West", bucket, 1, overdue, 13_000 * overdue)]


def test_portfolio_at_risk_counts_full_balance_of_loan_in_arrears(spark):
    loans = [loan(1), loan(2, loan_amount=1_080_000)]
    loan_book = book(
        spark, [], loans, ledger(*map(history, loans, ["O M O O", "O O O O"]))
    )
    at_risk_df = balances.portfolio_at_risk(
        loan_book.loans, loan_book.payments, as_of=day(120)
    )
    assert_same_rows(
        to_tuples(at_risk_df), [("Personal", 2, 1_290_000, 100 * 33 / 129, 0.0, 0.0)]
    )


def test_projection_counts_loan_once_for_two_instalments_in_same_month(spark):
    loans_df = book(
        spark, [], [loan(1, disbursed_date=date(2024, 1, 31), tenure_months=2)]
    ).loans
    two_remaining_df = receivables.cashflow_projection(
        loans_df, as_of=date(2024, 2, 29)
    )
    one_remaining_df = receivables.cashflow_projection(loans_df, as_of=date(2024, 3, 1))
    assert to_tuples(two_remaining_df) == [("Personal", "2024-03", 2, 1, 26_000)]
    assert to_tuples(one_remaining_df) == [("Personal", "2024-03", 1, 1, 13_000)]


@pytest.mark.parametrize(
    ("start", "peak"), [(359, (26_000, day(359), 2)), (360, (13_000, day(0), 1))]
)
def test_peak_emi_burden_treats_adjacent_loans_as_non_overlapping(spark, start, peak):
    loans = [loan(1, tenure_months=12), loan(2, disbursed_date=day(start))]
    loan_book = book(spark, [customer(1)], loans)
    (row,) = to_tuples(exposure.peak_emi_burden(loan_book.loans, loan_book.customers))
    assert row[1:4] == peak


def test_top_exposure_share_is_relative_to_city_total(spark):
    loan_book = book(
        spark, map(customer, range(3)), [loan(0, 0), loan(1, 1), loan(2, 2), loan(3, 2)]
    )
    top_exposures_df = exposure.top_exposures_by_city(
        loan_book.loans, loan_book.customers, limit=2
    )
    expected = [("Pune", 1, 2, 2, 720_000, 50), ("Pune", 2, 0, 1, 360_000, 25)]
    assert sorted(to_tuples(top_exposures_df)) == expected
