"""Tests that each audit rule flags the rows that violate it."""

from __future__ import annotations

from decimal import Decimal

from duebook.operators.audit import book as book_audit
from duebook.operators.audit import duplicates, extract
from duebook.sources.tables import CUSTOMERS, LOANS
from tests.builders import (
    book,
    customer,
    create_df,
    history,
    ledger,
    loan,
    payment,
    staged,
)
from tests.support import to_tuples


def test_rejection_reason_is_first_failed_check(spark):
    records = [
        staged(LOANS, 1, loan(1)),
        staged(LOANS, 2, loan(1)),
        staged(LOANS, 2, loan(1)),
        staged(LOANS, 3, loan(1), interest_rate=1000.0),
        staged(LOANS, 4, loan(1), interest_rate=1000.0, loan_status=None),
        staged(LOANS, 5, loan(2)),
        staged(LOANS, 6, loan(2, customer_id=99)),
    ]
    customers_df = create_df(spark, CUSTOMERS, [customer(1)])
    validated_df = extract.validate_records(
        create_df(spark, LOANS.staged, records), LOANS, customers_df
    )
    assert to_tuples(
        validated_df.select("record_no", "reason", "raw.interest_rate").sort(
            "record_no"
        )
    ) == [
        (1, "superseded", 10.0),
        (2, None, None),
        (3, "bad_value", 1000.0),
        (4, "missing_value", 1000.0),
        (5, "superseded", 10.0),
        (6, "orphan", 10.0),
    ]


def test_counts_constraint_violations_in_typed_book(spark):
    loans = [loan(1), loan(1), loan(2, customer_id=99), loan(3, customer_id=None)]
    loan_book = book(
        spark, [customer(1, age=None)], loans, ledger(history(loan(50), "O M"))
    )
    assert sorted(
        to_tuples(
            extract.book_constraint_violations(loan_book).filter("violations > 0")
        )
    ) == [
        ("customers", "not_null:age", 1),
        ("emi_payments", "foreign_key", 2),
        ("loans", "foreign_key", 1),
        ("loans", "not_null:customer_id", 1),
        ("loans", "primary_key", 1),
    ]


def test_consistent_ledger_has_no_violations(portfolio):
    violations = dict(
        to_tuples(book_audit.payment_violations(portfolio.loans, portfolio.payments))
    )
    assert list(violations.values()) == [0] * 9


def test_reconciliation_finds_gaps_in_ledgers_of_any_length(spark):
    start_date = loan(0)["disbursed_date"].replace(year=2000)
    posted_months = {
        1: [*range(1, 201)],
        2: [*range(1, 64), *range(128, 201)],
        3: [*range(1, 191), 192, 192, 0, 201],
        4: [],
    }
    loans = [
        loan(loan_id, tenure_months=200, disbursed_date=start_date)
        for loan_id in posted_months
    ]
    payments = ledger(
        payment(row, month) for row in loans for month in posted_months[row["loan_id"]]
    )
    loan_book = book(spark, [], loans, payments)
    assert sorted(
        to_tuples(
            book_audit.schedule_reconciliation(loan_book.loans, loan_book.payments)
        )
    ) == [
        (2, 200, 64, 64, 0, 0),
        (3, 200, 9, 191, 1, 2),
        (4, 200, 200, 1, 0, 0),
    ]


def test_duplicate_loans_map_to_lowest_loan_id(spark, as_if_large):
    loans = [*map(loan, range(100)), loan(100, interest_rate=Decimal(11)), loan(101, 2)]
    duplicates_df = duplicates.duplicate_loans(create_df(spark, LOANS, loans))
    assert sorted(row[:3] for row in to_tuples(duplicates_df)) == [
        (n, 0, 100) for n in range(1, 100)
    ]
