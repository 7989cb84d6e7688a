"""Row and table builders for the lender's tables. All values are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from duebook import Book
from duebook.sources.tables import BOOK_TABLES, BookTable, Table

DISBURSED_DATE = date(2024, 1, 1)
FEED_START = datetime(2026, 6, 2, tzinfo=UTC)


def customer(customer_id: int | None, **values: object) -> dict:
    defaults = {"age": 40, "monthly_income": 50_000, "employment_type": "Self-Employed"}
    return {
        "customer_id": customer_id,
        **defaults,
        "city": "Pune",
        "credit_score": 720,
        **values,
    }


def loan(
    loan_id: int | None, customer_id: int | None = 1, status="Active", **values
) -> dict:
    return {
        "loan_id": loan_id,
        "customer_id": customer_id,
        "loan_category": "Personal",
        "loan_amount": 360_000,
        "interest_rate": Decimal("10.00"),
        "tenure_months": 36,
        "disbursed_date": DISBURSED_DATE,
        "emi_amount": Decimal("13000.00"),
        "loan_status": status,
        **values,
    }


def booking(booking_id: int, customer_id: int | None = 1, **values: object) -> dict:
    return {
        **loan(None, customer_id),
        "booking_id": booking_id,
        "default_flag": False,
        **values,
    }


def payment(of: dict, month: int, outcome: str = "O", **values: object) -> dict:
    """Build a loan instalment row. ``outcome`` is O (on time), M (missed) or L<days late>."""
    due_date = of["disbursed_date"] + timedelta(days=30 * month)
    days_late = None if outcome == "M" else int(outcome[1:] or 0)
    return {
        "loan_id": of["loan_id"],
        "month_number": month,
        "due_date": due_date,
        "emi_amount": of["emi_amount"],
        "payment_status": {"O": "On-Time", "L": "Late", "M": "Missed"}[outcome[0]],
        "paid_date": (
            None if days_late is None else due_date + timedelta(days=days_late)
        ),
        "days_late": days_late,
        **values,
    }


def history(of: dict, outcomes: str) -> list[dict]:
    """Build a loan's instalment rows, starting at month 1, from outcome codes like "O L5 M"."""
    return [
        payment(of, month, outcome)
        for month, outcome in enumerate(outcomes.split(), start=1)
    ]


def ledger(*histories: Iterable[dict]) -> list[dict]:
    """Concatenate payment histories and assign a sequential ``emi_id`` in input order."""
    rows = [row for payments in histories for row in payments]
    return [{"emi_id": emi_id, **row} for emi_id, row in enumerate(rows, start=1)]


def event(
    event_id: int, day_offset: float, loan_id=1, month=1, paid=True, **values: object
) -> dict:
    """Build a payment or unpaid-notice event ``day_offset`` days after ``FEED_START``."""
    event_time = FEED_START + timedelta(days=day_offset)
    return {
        "event_id": event_id,
        "event_time": event_time,
        "loan_id": loan_id,
        "month_number": month,
        "due_date": FEED_START.date(),
        "emi_amount": Decimal("100.00"),
        "paid_date": event_time.date() if paid else None,
        **values,
    }


def staged(table: BookTable, record_no: int, row: dict, **values: object) -> dict:
    """Convert a loan book row to the staging format of a raw extract."""
    raw_values = {
        name: float(row[name]) if data_type == DoubleType() else row[name].isoformat()
        for name, data_type in table.staged_types.items()
        if row.get(name) is not None
    }
    return {"record_no": record_no, **row, **raw_values, **values}


def create_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def book(spark: SparkSession, customers=(), loans=(), payments=()) -> Book:
    tables = zip(BOOK_TABLES, (customers, loans, payments), strict=True)
    return Book(*(create_df(spark, table, rows) for table, rows in tables))


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    """Write each table to a single Parquet file in ``data_dir`` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table.name}.parquet")).to_pylist()
