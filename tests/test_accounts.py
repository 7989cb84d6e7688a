"""Hand-calculated tests for balances, losses, snapshots, provisions, posting and label repair."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import date_add, explode, lit

from duebook import DataFolder
from duebook.jobs import accounts, posting, standardise
from duebook.operators.cashflow import balances
from duebook.plans.workspace import materialize
from duebook.sources.store import TableStore
from duebook.sources.tables import (
    LOAN_DEFAULTS,
    PAYMENT_EVENTS,
    RECOVERIES,
    SERVICE_CITIES,
)
from tests.builders import (
    DISBURSED_DATE,
    book,
    customer,
    event,
    create_df,
    history,
    ledger,
    loan,
    payment,
)
from tests.support import assert_same_rows, physical_plan, to_tuples


def day(offset_days: int) -> date:
    return DISBURSED_DATE + timedelta(days=offset_days)


def tuples_to_df(spark, table, *rows: tuple):
    return create_df(
        spark, table, [dict(zip(table.columns, row, strict=False)) for row in rows]
    )


@pytest.mark.parametrize(
    ("age", "months", "expected"),
    [
        (2_000, [], [(360_000, 100, 100, 100)]),
        (7, [], [(360_000, 0, 0, 0)]),
        (-1, [], []),
        (
            120,
            [(1, "O"), (1, "O"), (2, "M"), (3, "O"), (4, "L1"), (99, "O")],
            [(340_000, 100, 0, 0)],
        ),
        (120, [(1, "M"), (1, "L9"), (2, "O")], [(340_000, 0, 0, 0)]),
    ],
    ids=[
        "matured unpaid",
        "a week old",
        "not disbursed yet",
        "paid twice",
        "missed and then paid",
    ],
)
def test_only_paid_instalments_reduce_principal(spark, age, months, expected):
    loan_book = book(
        spark, [], [loan(1)], ledger(payment(loan(1), *month) for month in months)
    )
    at_risk_df = balances.portfolio_at_risk(
        loan_book.loans, loan_book.payments, as_of=day(age)
    )
    assert to_tuples(at_risk_df) == [("Personal", 1, *metrics) for metrics in expected]


def test_provisions_use_trailing_year_default_rate_and_loss_given_default(
    spark, tmp_path
):
    loans = [loan(1, status="Defaulted"), loan(2), loan(3, status="Defaulted")]
    loan_book = book(
        spark,
        [],
        loans,
        ledger(history(loans[0], "O O O O O O"), history(loans[1], "O O")),
    )
    defaults_df = tuples_to_df(spark, LOAN_DEFAULTS, (1, day(200)))
    recoveries = [
        (1, 1, day(199), 5),
        *[(2, 1, day(200), 80_000)] * 2,
        (3, 1, day(300), -5_000),
    ]
    tables = (
        loan_book.loans,
        loan_book.payments,
        defaults_df,
        tuples_to_df(spark, RECOVERIES, *recoveries),
    )
    assert to_tuples(balances.loss_given_default(*tables)) == [
        ("Personal", 1, 1, 300_000, 75_000, 75)
    ]
    provisions_df = accounts.loss_provisions(*tables, str(tmp_path), as_of=day(400))
    assert to_tuples(provisions_df) == [(2, "91+", 340_000, 0.5, 0.75, 127_500)]


def test_snapshots_end_at_repayment_or_write_off_without_duplicates(spark, tmp_path):
    loans = [
        loan(1, loan_amount=10, tenure_months=1),
        loan(2, 1, "Defaulted", tenure_months=7),
    ]
    loan_book = book(
        spark, [], loans, ledger(*(history(loan_row, "O") for loan_row in loans))
    )
    job_args = (
        loan_book.loans,
        loan_book.payments,
        tuples_to_df(spark, LOAN_DEFAULTS, (2, day(45))),
        str(tmp_path),
    )
    accounts.month_end_close(*job_args, last_month=day(0))
    outstanding = Decimal("308571.43")
    assert sorted(
        to_tuples(accounts.month_end_close(*job_args, last_month=day(200)))
    ) == [
        ("Personal", "2024-01", 2, 360_010, 360_010 - outstanding, 0, outstanding, 0),
        ("Personal", "2024-02", 1, 0, 0, outstanding, 0, 0),
    ]
    assert TableStore(spark, str(tmp_path)).read(accounts.SNAPSHOTS).count() == 3


def test_balance_and_days_past_due_avoid_interpreted_lambdas(spark):
    loan_book = book(spark, [], [loan(1)], ledger(history(loan(1), "L70 O L30 M O")))
    histories_df = materialize(
        balances.with_repayments(loan_book.loans, loan_book.payments)
    )
    with_age_df = histories_df.withColumn(
        "age", explode(lit([59, 60, 99, 100, 120, 150]))
    )
    as_of = date_add("disbursed_date", "age")
    result_df = with_age_df.select(
        "age", balances.outstanding_balance_on(as_of), balances.days_past_due_on(as_of)
    )
    assert "lambdafunction" not in physical_plan(result_df)
    assert sorted(to_tuples(result_df)) == [
        (59, 360_000, 29),
        (60, 350_000, 30),
        (99, 350_000, 69),
        (100, 340_000, 10),
        (120, 330_000, 0),
        (150, 320_000, 30),
    ]


def test_snapshots_handle_extreme_amounts_and_dates_before_disbursement(
    spark, tmp_path
):
    huge_loan = loan(1, loan_amount=2**62, tenure_months=2)
    tiny_loan = loan(2, loan_amount=1)
    tiny_loan["tenure_months"], prepaid_loan = 201, loan(3, tenure_months=1)
    payments = ledger(
        history(huge_loan, "O O"),
        (payment(tiny_loan, month, paid_date=day(40)) for month in range(1, 201)),
        [payment(prepaid_loan, 1, paid_date=day(-90))],
    )
    loan_book = book(
        spark,
        [],
        [huge_loan, tiny_loan, prepaid_loan, loan(4, status="Defaulted")],
        payments,
    )
    defaults_df = tuples_to_df(spark, LOAN_DEFAULTS, (1, day(0)), (4, day(-90)))
    accounts.month_end_close(
        loan_book.loans, loan_book.payments, defaults_df, str(tmp_path), day(200)
    )
    snapshots_df = TableStore(spark, str(tmp_path)).read(accounts.SNAPSHOTS)
    assert sorted(
        to_tuples(snapshots_df.select("loan_id", "calendar_month", "balance"))
    ) == [
        (1, "2024-01", 2**61),
        (1, "2024-02", 2**61),
        (1, "2024-03", 0),
        (2, "2024-01", 1),
        (2, "2024-02", 0),
        (3, "2024-01", 0),
        (4, "2024-01", 360_000),
    ]


def test_posting_upserts_payments_idempotently(spark, tmp_path):
    loan_book = book(
        spark, [], [loan(1, tenure_months=2)], ledger([payment(loan(1), 1, "M")] * 2)
    )
    feed = [
        event(1, 3),
        event(2, 1, paid=False),
        event(3, 0, month=2),
        event(4, 0, loan_id=9),
    ]
    for _ in range(2):
        events_df = create_df(spark, PAYMENT_EVENTS, feed * 2)
        totals_df = posting.post_payment_feed(
            loan_book, events_df, str(tmp_path), as_of=day(60)
        )
        loan_book = DataFolder(spark, str(tmp_path)).book
        assert to_tuples(totals_df) == [(1, "Closed", 3, 1, 1, 200)]
        statuses = sorted(
            to_tuples(loan_book.payments.select("emi_id", "payment_status"))
        )
        assert statuses == [(1, "Missed"), (2, "Late"), (3, "On-Time")]
    rejected_df = TableStore(spark, str(tmp_path)).read(posting.REJECTED_EVENTS)
    assert to_tuples(rejected_df.select("event_id", "reason")) == [(4, "orphan")]


def test_only_unambiguous_labels_are_repaired(spark, tmp_path):
    # Deliberately misspelt cities.
    raw_cities = [" ÉVORA.", "Evora", "a-b", "A B", "?"]
    loan_book = book(
        spark,
        [
            customer(customer_id, city=city)
            for customer_id, city in enumerate(raw_cities)
        ],
    )
    cities_df = tuples_to_df(
        spark, SERVICE_CITIES, *zip(["\xc9vora", "A B", "AB", "-"])
    )
    outcomes_df = standardise.standardise_book(
        loan_book, cities_df, str(tmp_path)
    ).filter("column_name = 'city'")
    expected = zip(
        raw_cities,
        ["repaired", "unresolved", "unresolved", "valid", "unresolved"],
        strict=True,
    )
    assert_same_rows(
        to_tuples(outcomes_df.select("raw_value", "outcome")), list(expected)
    )
    stored_rows = sorted(
        to_tuples(
            DataFolder(spark, str(tmp_path)).customers.select("customer_id", "city")
        )
    )
    assert stored_rows == list(enumerate(["\xc9vora", *raw_cities[1:]]))
