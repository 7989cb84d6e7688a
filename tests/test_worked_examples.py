"""Test queries against hand-calculated results for a small loan book."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from duebook.registry import get_all_queries
from duebook.sources.tables import (
    CUSTOMERS,
    LOANS,
    PAYMENT_EVENTS,
    PAYMENTS,
    SERVICE_CITIES,
)
from tests.builders import (
    customer,
    event,
    history,
    ledger,
    loan,
    payment,
    staged,
    write_tables,
)
from tests.support import assert_same_rows, to_tuples

LN3 = math.log(3)


def june_date(day: int) -> date:
    return date.fromordinal(date(2026, 5, 31).toordinal() + day)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the sample tables and return their directory.

    Risk scores are 0.06 * 1.3 = 0.078 for borrower 1 and (0.06 + 0.15) * 1.3 + 0.04 = 0.313
    for borrower 2.
    """
    customers = [customer(1), customer(2, age=21, credit_score=550, city="Agra")]
    active_loan = loan(20, 1)
    defaulted_loan = loan(10, 2, "Defaulted", disbursed_date=date(2024, 2, 1))
    payments = ledger(
        history(active_loan, "M O"),
        history(defaulted_loan, "M M L40"),
        [payment(active_loan, 1, "L3")],
    )
    events = [
        event(1, 0, 20, paid=False),
        event(2, 1, 20),
        event(3, 1, 20, month=2, paid=False),
    ]
    tables = {
        CUSTOMERS: customers,
        LOANS: [active_loan, defaulted_loan],
        PAYMENTS: payments,
        PAYMENT_EVENTS: [*events, events[0], event(4, 0, loan_id=None)],
        SERVICE_CITIES: [{"city": "Pune", "sales_zone": "West"}],
        CUSTOMERS.staged: [
            staged(CUSTOMERS, 1, customers[0]),
            staged(CUSTOMERS, 2, customers[0], age=None),
        ],
        LOANS.staged: [staged(LOANS, 1, defaulted_loan)] * 2,
        PAYMENTS.staged: [
            staged(PAYMENTS, index, row) for index, row in enumerate(payments)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


# Maps each query name to (result filter, expected rows after filtering).
EXAMPLES = {
    "dense_ids": (
        "true",
        [("loans", 20, 1, 1), ("loans", 10, 2, 2)]
        + [
            ("emi_payments", old_id, new_id, 1)
            for old_id, new_id in [(1, 1), (6, 2), (2, 3)]
        ]
        + [("emi_payments", old_id, old_id + 1, 2) for old_id in (3, 4, 5)],
    ),
    "constraint_violations": (
        "violations > 0",
        [
            ("staged_customers", "not_null:age", 1),
            ("staged_customers", "primary_key", 1),
            ("staged_loans", "foreign_key", 1),
            ("staged_payments", "foreign_key", 3),
        ],
    ),
    "domain_violations": (
        "violations > 0",
        [("customers", "age", 1), ("customers", "city", 1)],
    ),
    "conflicting_postings": ("true", [(20, 1, 2, 1, False)]),
    # Due on 31 January (twice), 1 and 2 March, 1 April and 1 May; paid in February, March and June.
    "monthly_collections": (
        "true",
        [
            ("Personal", "2024-01", 26_000, 0, 0.0, 26_000),
            ("Personal", "2024-02", 0, 13_000, None, 13_000),
            ("Personal", "2024-03", 26_000, 13_000, 50.0, 26_000),
            ("Personal", "2024-04", 13_000, 0, 0.0, 39_000),
            ("Personal", "2024-05", 13_000, 0, 0.0, 52_000),
            ("Personal", "2024-06", 0, 13_000, None, 39_000),
        ],
    ),
    # 882 elapsed days count as 29 months, leaving 7 instalments.
    "expected_default_exposure": ("true", [("Personal", 1, 91_000, 0.078 * 91_000)]),
    # The smoothed proportions are 1.5 / 2 and 0.5 / 2.
    "default_driver_strength": (
        "factor IN ('young', 'long_tenure')",
        [
            ("young", "yes", 1, 1, LN3, LN3),
            ("young", "no", 1, 0, -LN3, LN3),
            ("long_tenure", "no", 2, 1, 0.0, 0.0),
        ],
    ),
    "risk_quartile_migration": ("true", [(1, 1, 1, 100.0), (2, 2, 1, 100.0)]),
    "scorecard_calibration": (
        "true",
        [(1, 1, 0, 0.078, 0.078**2), (6, 1, 1, 0.313, 0.687**2)],
    ),
    # Two credit bands swap the smoothed proportions 1.5 / 4 and 0.5 / 4 between months.
    "credit_band_drift": (
        "true",
        [("2024-01", 1, 0, None), ("2024-02", 1, 1, LN3 / 2)],
    ),
    # (streak, missed) is (0, 1), (1, 0), (0, 0) for loan 20 and (0, 1), (1, 1), (2, 0) for loan 10.
    "miss_rule_fit": (
        "true",
        [("Personal", False, 3, 0.5, -0.5), ("Personal", True, 3, 7 / 6, -0.5)],
    ),
    "stream_payment_ingest": (
        "true",
        [(june_date(2), outcome, 1, 100) for outcome in ("Missed", "Rejected")]
        + [(june_date(3), outcome, 1, 100) for outcome in ("Late", "Missed")],
    ),
    "stream_city_miss_rate": (
        "true",
        [(june_date(-4), "Pune", 1, 1, 100.0), (june_date(3), "Pune", 2, 1, 50.0)]
        + [(june_date(day), "Pune", 3, 2, 200 / 3) for day in range(-3, 3)],
    ),
    "stream_early_warning": ("true", [(20, 1, "Personal", 360_000)]),
    "stream_instalment_ledger": (
        "true",
        [
            (20, 1, 2, june_date(2), Decimal(100), june_date(3), "Late", 1),
            (20, 2, 3, june_date(2), Decimal(100), None, "Missed", None),
        ],
    ),
    "stream_missed_streak": ("true", [(20, 2, 1, 0.11)]),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, folder, name):
    condition, expected = EXAMPLES[name]
    assert_same_rows(
        to_tuples(get_all_queries()[name](spark, folder).filter(condition)), expected
    )
