"""Tests for cohorts, breakdowns and scorecard monitoring against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

from duebook.operators.portfolio import borrowers, breakdowns, cohorts, queries
from duebook.operators.validation import monitoring
from duebook.plans.sizing import TASK_ROWS_SETTING
from duebook.registry import get_reference_sql
from duebook.session import session_settings
from tests.builders import DISBURSED_DATE, book, history, ledger, loan
from tests.support import assert_matches_sql, assert_same_rows, to_tuples


def test_vintage_curve_ends_at_cohort_age(spark):
    loans = [loan(1, status="Defaulted"), loan(2, status="Defaulted"), loan(3), loan(4)]
    loan_book = book(spark, [], loans, ledger(history(loans[0], "O M")))
    curve_df = cohorts.vintage_default_curves(
        loan_book.loans, loan_book.payments, as_of=date(2024, 4, 29)
    )
    assert sorted(to_tuples(curve_df)) == [
        ("2024-01", 1, 4, 1, 25),
        ("2024-01", 2, 4, 2, 50),
    ]


def test_default_survival_censors_active_loans(spark):
    loans = [loan(1, status="Defaulted"), loan(2), loan(3, status="Defaulted"), loan(4)]
    loan_book = book(
        spark, [], loans, ledger(*map(history, loans, ["M", "O O", "O O M", "O O O"]))
    )
    survival_df = cohorts.default_survival(loan_book.loans, loan_book.payments)
    assert sorted(row[1:] for row in to_tuples(survival_df)) == [
        (1, 4, 1, 0, 0.75),
        (2, 3, 0, 1, 0.75),
        (3, 2, 1, 1, 0.375),
    ]


def test_cube_subtotals_count_distinct_borrowers(portfolio):
    cube_df = breakdowns.default_rate_cube(portfolio.loans, portfolio.customers)
    cells = {row[:4]: row[4:7] for row in to_tuples(cube_df)}
    assert cells[None, None, None, None] == (6, 3, 4)
    assert cells[None, None, "Pune", 2024] == (3, 2, 2)
    assert cells["Personal", "Salaried", None, None] == (1, 1, 1)


def test_repeat_default_matrix_counts_pairs_without_materialising_them(spark):
    loans_df = spark.range(200_000).selectExpr(
        "id AS loan_id",
        "1 AS customer_id",
        "'Auto' AS loan_category",
        "if(id < 100000, 'Defaulted', 'Active') AS loan_status",
    )
    counts_df = breakdowns.repeat_default_matrix(loans_df).select(
        "loan_pairs", "also_defaulted"
    )
    assert to_tuples(counts_df) == [(100_000 * 199_999, 100_000 * 99_999)]


def test_borrower_history_ends_the_day_before_disbursement(spark):
    later_date = DISBURSED_DATE + timedelta(days=90)
    loans = [
        loan(1),
        loan(2, disbursed_date=later_date),
        loan(3, disbursed_date=later_date),
    ]
    loan_book = book(spark, [], loans, ledger(history(loans[0], "M O M M")))
    history_df = borrowers.borrower_history_at_disbursement(
        loan_book.loans, loan_book.payments
    )
    assert sorted(to_tuples(history_df)) == [
        (1, 0, 0, 0, None),
        (2, 1, 2, 1, 60),
        (3, 1, 2, 1, 60),
    ]


def test_borrower_history_matches_sql_with_small_partitions(
    spark, awkward_dir, as_if_large
):
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        history_df = queries.borrower_history_at_disbursement(spark, awkward_dir)
    assert_matches_sql(
        history_df, awkward_dir, get_reference_sql("borrower_history_at_disbursement")
    )


def test_auc_gives_tied_scores_half_weight(portfolio):
    actual = to_tuples(
        monitoring.score_discrimination(portfolio.loans, portfolio.customers)
    )
    expected = [
        ("scorecard", 3, 3, 7 / 9, 2 / 3),
        ("credit_score", 3, 3, 4.5 / 9, 1 / 3),
    ]
    assert_same_rows(actual, expected)


def test_approval_cutoff_is_inclusive(portfolio):
    cutoffs_df = monitoring.approval_cutoffs(portfolio.loans, portfolio.customers)
    assert_same_rows(
        to_tuples(cutoffs_df.filter("cutoff = 0.104")),
        [(0.104, 4, 2, 200 / 3, 50, 100 / 3)],
    )
