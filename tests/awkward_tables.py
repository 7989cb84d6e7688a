"""Small random tables covering edge cases: ties, boundary values, nulls, duplicates and hot keys.

All data here, including the misspelt and corrupted values, is synthetic test data.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from duebook.sources.tables import (
    BOOKINGS,
    CUSTOMERS,
    LOAN_DEFAULTS,
    LOANS,
    PAYMENT_EVENTS,
    PAYMENTS,
    RECOVERIES,
    SERVICE_CITIES,
    BookTable,
    Table,
)
from tests.builders import booking, customer, event, ledger, loan, payment, staged

HOT_CUSTOMER_ID = 7
HOT_LOAN_ID = 0
LONG_MAX, INT_MAX = 2**63 - 1, 2**31 - 1

CITIES = [
    "Pune",
    "Pune",
    "Pune",
    "Delhi",
    "Évora",
    "Évora",
    "pune ",
    "",
    "\U0001f3e0" * 50,
]
CATEGORIES = ["Home", "Auto", "Personal", "Education", "Business"] * 3 + [
    "HOME",
    "",
    "x" * 51,
]
LOAN_STATUSES = ["Active"] * 4 + ["Closed", "Defaulted"] * 2 + ["defaulted", "y" * 21]
AMOUNTS = [
    -75_000,
    0,
    1,
    50_000,
    800_001,
    1_197_000,
    1_800_000,
    3_000_000,
    4_797_000,
    4_800_000,
]
INSTALMENTS = ["0", "-5", "0.01", "1000", "13000", "99750.01", "9999999999.99"]
INVALID_DATES = [
    "",
    "n/a",
    "2023-02-29",
    "0000-01-01",
    " 2023-01-01",
    "2023-1-1",
    "2023-01-01\n",
]
INVALID_NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    1e19,
    2.0**63,
    3e9,
    9999999999.995,
    999.995,
]
ROUNDING_EDGE_CASES = [2.675, 1.005, -0.005, 0.0049999, -0.9, 14999.99, 900.9, 999.994]


def build(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for all the lender's tables."""
    rng = Random(seed)
    customers = [_random_customer(rng, customer_id) for customer_id in range(-3, 80)]
    loans = [_random_loan(rng, loan_id) for loan_id in range(200)]
    loans[HOT_LOAN_ID] = loan(HOT_LOAN_ID, 1, disbursed_date=date(2025, 1, 31))
    payments = _random_payments(rng, loans)
    return {
        CUSTOMERS: customers,
        LOANS: loans[:190],
        PAYMENTS: payments[:-40],
        CUSTOMERS.staged: _random_staged_records(
            rng, CUSTOMERS, [*customers[:70], customer(85)]
        ),
        LOANS.staged: _random_staged_records(rng, LOANS, loans[:60] + loans[120:]),
        PAYMENTS.staged: _random_staged_records(rng, PAYMENTS, payments[-600:]),
        BOOKINGS: [
            _random_booking(rng, booking_id)
            for booking_id in rng.sample(range(1000), 150)
        ],
        PAYMENT_EVENTS: _random_events(rng),
        SERVICE_CITIES: [{"city": city, "sales_zone": city[0]} for city in CITIES[2:5]],
        LOAN_DEFAULTS: [
            {**row, "default_date": _random_loan_date(rng, row)} for row in loans[20:]
        ],
        RECOVERIES: _random_recoveries(rng, loans),
    }


def _random_customer(rng: Random, customer_id: int) -> dict:
    return customer(
        customer_id,
        age=rng.choice([-1, 22, 27, 28, 60, 61]),
        monthly_income=rng.choice([0, -1, -50_000, 14_999, LONG_MAX, *[50_000] * 6]),
        employment_type=rng.choice(
            ["Salaried", "Self-Employed", "Business Owner", "salaried"]
        ),
        city=rng.choice([*CITIES, "z" * 300]),
        credit_score=rng.choice(
            [-INT_MAX, -1, 599, 600, 650, 699, 700, 799, 800, 801, 999]
        ),
    )


def _random_loan(rng: Random, loan_id: int) -> dict:
    age_in_days = rng.choice([-40, 0, 29, 30, 89, 90, 360, *rng.sample(range(1900), 8)])
    return loan(
        loan_id,
        HOT_CUSTOMER_ID if rng.random() < 0.35 else rng.randrange(-3, 88),
        rng.choice(LOAN_STATUSES),
        loan_category=rng.choice(CATEGORIES),
        loan_amount=rng.choice([*AMOUNTS, 10**16]),
        interest_rate=Decimal(
            rng.choice(["-1", "0", "7.49", "7.5", "12.33", "18.5", "999.99"])
        ),
        tenure_months=rng.choice([-12, 0, 1, 3, 12, 12, 36, 59, 60, 240]),
        disbursed_date=date(2026, 6, 1) - timedelta(days=age_in_days),
        emi_amount=Decimal(rng.choice(INSTALMENTS)),
    )


def _random_payments(rng: Random, loans: list[dict]) -> list[dict]:
    rows = []
    for loan_row in loans:
        if loan_row["loan_id"] == HOT_LOAN_ID:
            months = rng.choices([-1, 0, 1, 2, 2, 2, 3, 5, 6], k=700)
        else:
            months = [
                *range(1, rng.choice([1, 2, 4, 9, 14, 14])),
                *rng.sample(range(70), 2),
            ]
            months = rng.sample(months, max(len(months) - 2, 0))
        miss_rate = (
            0.5 if loan_row["loan_id"] == HOT_LOAN_ID else rng.choice([0, 0.2, 0.5, 1])
        )
        for month in months:
            paid_code = rng.choice(["O", "O", "L1", "L20", "L94"])
            rows.append(
                payment(loan_row, month, "M" if rng.random() < miss_rate else paid_code)
            )
    edge_cases = {
        "payment_status": ["missed", "Late ", "Missed", "w" * 21],
        "days_late": [None, -3, 0],
        "paid_date": [None, date(2026, 6, 1), date(2026, 6, 2)],
        "due_date": [date(2025, 6, 1), date(2026, 1, 1), date(2026, 6, 1)],
        "emi_amount": [Decimal("0.01")],
        "month_number": [-INT_MAX - 1, 999, INT_MAX],
    }
    for row in rng.sample(rows, len(rows) // 8):
        column = rng.choice(list(edge_cases))
        row[column] = rng.choice(edge_cases[column])
    rng.shuffle(rows)
    return ledger(rows)


def _random_staged_records(
    rng: Random, table: BookTable, rows: list[dict]
) -> list[dict]:
    row_versions = [*rows, *rng.choices(rows, k=len(rows) // 4), *[rows[-1]] * 40]
    rng.shuffle(row_versions)
    records = [
        staged(table, record_no, row) for record_no, row in enumerate(row_versions)
    ]
    for record in rng.sample(records, len(records) // 4):
        column = rng.choice([*table.columns, *table.staged_types, *table.staged_types])
        edge_cases = (
            INVALID_DATES
            if column.endswith("_date")
            else INVALID_NUMBERS + ROUNDING_EDGE_CASES
        )
        record[column] = (
            rng.choice([None, *edge_cases]) if column in table.staged_types else None
        )
    return [*records, *rng.choices(records, k=20), *[records[0]] * 40]


def _random_booking(rng: Random, booking_id: int) -> dict:
    row = booking(booking_id) | _random_loan(rng, 0)
    row["default_flag"] = rng.choice([True, False, None])
    row["default_month"] = rng.choice([None, None, -1, 3, 5, 400])
    if rng.random() < 0.15:
        row[rng.choice(BOOKINGS.columns[1:])] = None
    return row


def _random_loan_date(rng: Random, loan_row: dict) -> date | None:
    offset_days = rng.choice([None, -5, 0, 30, 60, 61, 200, 400, 900])
    return (
        None
        if offset_days is None
        else loan_row["disbursed_date"] + timedelta(days=offset_days)
    )


def _random_recoveries(rng: Random, loans: list[dict]) -> list[dict]:
    rows = [
        {
            "recovery_id": recovery_id,
            "loan_id": rng.choice([None, HOT_LOAN_ID, *[loan_row["loan_id"]] * 5]),
            "recovered_date": _random_loan_date(rng, loan_row),
            "amount": rng.choice([None, *map(Decimal, INSTALMENTS)]),
        }
        for recovery_id, loan_row in enumerate(rng.choices(loans, k=900))
    ]
    return rows + rows[::4]


def _random_events(rng: Random) -> list[dict]:
    events = []
    for event_id in rng.sample(range(10_000), 700):
        day = rng.randrange(0, 220, 10) + rng.choice(
            [0, 0, 1 / 86_400, -1 / 86_400, 0.9]
        )
        loan_id = HOT_LOAN_ID if rng.random() < 0.35 else rng.randrange(140, 200)
        row = event(
            event_id, day, loan_id, rng.randrange(-1, 10), paid=rng.random() < 0.55
        )
        row["due_date"] += timedelta(days=int(day) + rng.choice([-5, 0, 5]))
        if rng.random() < 0.1:
            row[rng.choice(["loan_id", "month_number", "due_date", "emi_amount"])] = (
                None
            )
        events.append(row | {"remark": rng.choice([None, 'a "quoted"\nremark'])})
    events += [
        event(10_001, 260, loan_id=None),
        *rng.choices(events, k=60),
        *[events[0]] * 60,
    ]
    rng.shuffle(events)
    return events
