"""Tests for payment patterns and watchlists against hand-calculated results."""

from __future__ import annotations

from datetime import timedelta

from duebook.operators.behaviour import sequences, watchlists
from duebook.operators.forecasts.statuses import payment_status_forecast
from tests.builders import DISBURSED_DATE, book, history, ledger, loan, payment
from tests.support import assert_same_rows, to_tuples


def test_missed_run_spans_all_splits_of_hot_key(spark, as_if_large):
    pooled_loan = loan(1)
    loan_book = book(
        spark,
        payments=ledger(
            [payment(pooled_loan, 1, "M")] * 300, [payment(pooled_loan, 9, "L2")]
        ),
    )
    assert to_tuples(sequences.missed_runs(loan_book.payments)) == [
        (1, 1, 1, 1, 300, 3_900_000, "Late")
    ]


def test_roll_rates_count_only_consecutive_month_transitions(spark):
    loan_row = loan(1)
    postings = [(1, "O"), (2, "M"), (2, "O"), (3, "O"), (5, "M"), (6, "L1")]
    loan_book = book(
        spark,
        [],
        [loan_row],
        ledger(payment(loan_row, *posting) for posting in postings),
    )
    assert sorted(
        to_tuples(sequences.payment_roll_rates(loan_book.loans, loan_book.payments))
    ) == [
        ("Personal", "Missed", "Late", 1, 100),
        ("Personal", "On-Time", "Missed", 1, 50),
        ("Personal", "On-Time", "On-Time", 1, 50),
    ]


def test_customer_missed_window_includes_start_date_and_all_loans(spark):
    first_loan, second_loan = loan(1), loan(2)
    payments = ledger([payment(first_loan, 1, "M"), payment(second_loan, 7, "M")])
    _, loans, payments = book(spark, [], [first_loan, second_loan], payments)
    assert to_tuples(watchlists.customer_missed_window(loans, payments)) == []
    flagged_df = watchlists.customer_missed_window(loans, payments, days=181)
    assert to_tuples(flagged_df) == [(1, 2, DISBURSED_DATE + timedelta(days=210))]


def test_any_single_warning_signal_adds_loan_to_watchlist(spark):
    loans = [*(loan(i, i) for i in range(4)), loan(4, 3, "Defaulted")]
    histories = ["O O O M O O O O O M", "O O O M O O O O M", "O O M O O O O O O"]
    loan_book = book(spark, [], loans, ledger(*map(history, loans, histories)))
    assert sorted(
        to_tuples(watchlists.collections_watchlist(loan_book.loans, loan_book.payments))
    ) == [
        (1, 1, 2, False, 0, 26_000),
        (2, 2, 0, True, 0, 13_000),
        (3, 3, 0, False, 1, 0),
    ]


def test_backtest_with_custom_grid(portfolio):
    grid_df = watchlists.early_warning_backtest(
        portfolio.loans, portfolio.payments, 7, 2
    )
    longest_window_rows = [row[1:] for row in to_tuples(grid_df) if row[0] == 7]
    assert grid_df.count() == 14
    assert_same_rows(
        longest_window_rows, [(1, 4, 3, 75.0, 100.0), (2, 2, 2, 100.0, 200 / 3)]
    )


def test_status_without_outgoing_transitions_is_absorbing(spark):
    loans = [loan(1), loan(2)]
    loan_book = book(spark, [], loans, ledger(*map(history, loans, ["O O", "O M"])))
    forecast_df = payment_status_forecast(loan_book.loans, loan_book.payments, months=2)
    second_month_counts = {
        row[2]: row[3] for row in to_tuples(forecast_df) if row[1] == 2
    }
    assert second_month_counts == {"On-Time": 0.25, "Late": 0, "Missed": 1.75}
