"""Schemas, primary keys and foreign keys of the lender's tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from duebook.functions.numbers import MONEY

RATE_TYPE = DecimalType(5, 2)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name and column types."""

    name: str
    types: dict[str, DataType]

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    def require_columns(self, df: DataFrame) -> None:
        """Raise if a declared column is missing, since Parquet would fill it with nulls."""
        missing = [name for name in self.types if name not in df.columns]
        if missing:
            raise ValueError(f"{self.name} lacks the columns {', '.join(missing)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, e.g. string dates and floating-point amounts."""
        self.require_columns(df)
        if [(column.name, column.dataType) for column in df.schema] == list(
            self.types.items()
        ):
            return df
        return df.select(*(col(name).cast(dtype) for name, dtype in self.types.items()))


@dataclass(frozen=True, eq=False, kw_only=True)
class BookTable(Table):
    """The definition of one of the three loan book tables.

    Attributes:
        key: The primary key.
        amount: The column whose sum serves as a control total when the table is copied.
        staged_name: The name of the table in a raw extract.
        staged_types: Type overrides for columns whose type differs in a raw extract.
        text_limits: The maximum length of each string column in the strict schema, in characters.
        parent: The referenced table. The foreign key has the same name as its primary key.
        optional: The nullable columns.
    """

    key: str
    amount: str
    staged_name: str
    staged_types: dict[str, DataType]
    text_limits: dict[str, int]
    parent: BookTable | None = None
    optional: frozenset[str] = field(default_factory=frozenset)

    @property
    def required(self) -> list[str]:
        """The columns that must not be null."""
        return [name for name in self.types if name not in self.optional]

    @cached_property
    def staged(self) -> Table:
        """The staging table for a raw extract. A higher ``record_no`` means a newer record."""
        return Table(
            self.staged_name,
            {"record_no": LongType(), **self.types, **self.staged_types},
        )


CUSTOMERS = BookTable(
    "customers",
    {
        "customer_id": LongType(),
        "age": IntegerType(),
        "monthly_income": LongType(),
        "employment_type": StringType(),
        "city": StringType(),
        "credit_score": IntegerType(),
    },
    key="customer_id",
    amount="monthly_income",
    staged_name="staged_customers",
    staged_types={"monthly_income": DoubleType(), "credit_score": DoubleType()},
    text_limits={"employment_type": 50, "city": 50},
)

LOANS = BookTable(
    "loans",
    {
        "loan_id": LongType(),
        "customer_id": LongType(),
        "loan_category": StringType(),
        "loan_amount": LongType(),
        "interest_rate": RATE_TYPE,
        "tenure_months": IntegerType(),
        "disbursed_date": DateType(),
        "emi_amount": MONEY,
        "loan_status": StringType(),
    },
    key="loan_id",
    amount="loan_amount",
    staged_name="staged_loans",
    staged_types={
        "interest_rate": DoubleType(),
        "disbursed_date": StringType(),
        "emi_amount": DoubleType(),
    },
    text_limits={"loan_category": 50, "loan_status": 20},
    parent=CUSTOMERS,
)

PAYMENTS = BookTable(
    "emi_payments",
    {
        "emi_id": LongType(),
        "loan_id": LongType(),
        "month_number": IntegerType(),
        "due_date": DateType(),
        "emi_amount": MONEY,
        "payment_status": StringType(),
        "paid_date": DateType(),
        "days_late": IntegerType(),
    },
    key="emi_id",
    amount="emi_amount",
    staged_name="staged_payments",
    staged_types={
        "due_date": StringType(),
        "emi_amount": DoubleType(),
        "paid_date": StringType(),
    },
    text_limits={"payment_status": 20},
    parent=LOANS,
    optional=frozenset({"paid_date", "days_late"}),
)

# Ordered by dependency: parent tables come first.
BOOK_TABLES = (CUSTOMERS, LOANS, PAYMENTS)

BOOKINGS = Table(
    "loan_bookings",
    {
        "booking_id": LongType(),
        "customer_id": LongType(),
        "loan_category": StringType(),
        "loan_amount": LongType(),
        "interest_rate": RATE_TYPE,
        "tenure_months": IntegerType(),
        "disbursed_date": DateType(),
        "default_flag": BooleanType(),
        "default_month": IntegerType(),
    },
)

PAYMENT_EVENTS = Table(
    "payment_events",
    {
        "event_id": LongType(),
        "event_time": TimestampType(),
        "loan_id": LongType(),
        "month_number": IntegerType(),
        "due_date": DateType(),
        "emi_amount": MONEY,
        "paid_date": DateType(),
        "remark": StringType(),
    },
)

SERVICE_CITIES = Table(
    "service_cities", {"city": StringType(), "sales_zone": StringType()}
)

LOAN_DEFAULTS = Table(
    "loan_defaults", {"loan_id": LongType(), "default_date": DateType()}
)

RECOVERIES = Table(
    "recoveries",
    {
        "recovery_id": LongType(),
        "loan_id": LongType(),
        "recovered_date": DateType(),
        "amount": MONEY,
        "channel": StringType(),
    },
)


class Book(NamedTuple):
    """The loan book's customers, loans and instalment payments, either typed or as a raw extract."""

    customers: DataFrame
    loans: DataFrame
    payments: DataFrame

    def tables(self) -> Iterator[tuple[BookTable, DataFrame]]:
        """Return (table definition, DataFrame) pairs, parent tables first."""
        return zip(BOOK_TABLES, self, strict=True)
