"""A synthetic portfolio of five borrowers and six loans, small enough to verify results by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from duebook import Book
from duebook.sources.tables import CUSTOMERS, LOANS
from tests.builders import book, history, ledger

CUSTOMER_ROWS = [
    (1, 25, 50_000, "Salaried", "Pune", 800),
    (2, 40, 25_000, "Business Owner", "Delhi", 599),
    (3, 28, 100_000, "Self-Employed", "Pune", 700),
    (4, 55, 40_000, "Salaried", "Mumbai", 801),
    (5, 33, 30_000, "Salaried", "Chennai", 650),
]

LOAN_ROWS = [
    (
        1,
        1,
        "Personal",
        600_000,
        Decimal(12),
        12,
        date(2024, 1, 15),
        Decimal(56_000),
        "Defaulted",
    ),
    (
        2,
        1,
        "Auto",
        1_198_000,
        Decimal(10),
        60,
        date(2024, 1, 31),
        Decimal(29_950),
        "Defaulted",
    ),
    (
        3,
        2,
        "Business",
        2_400_000,
        Decimal(15),
        24,
        date(2024, 2, 10),
        Decimal(130000),
        "Defaulted",
    ),
    (
        4,
        2,
        "Home",
        1_500_000,
        Decimal(8),
        120,
        date(2024, 4, 1),
        Decimal(22_500),
        "Active",
    ),
    (
        5,
        3,
        "Personal",
        120_000,
        Decimal("18.5"),
        12,
        date(2024, 5, 20),
        Decimal(11_850),
        "Closed",
    ),
    (
        6,
        4,
        "Education",
        360_000,
        Decimal("7.5"),
        36,
        date(2024, 5, 21),
        Decimal(12_250),
        "Active",
    ),
]

PAYMENT_HISTORIES = [
    "M O O O O O M",
    "O O M O O O O M",
    "O L10 O M M O M",
    "O O O L5 O O M",
    "O L20 L1",
]


def build(spark: SparkSession) -> Book:
    customers = [
        dict(zip(CUSTOMERS.columns, row, strict=True)) for row in CUSTOMER_ROWS
    ]
    loans = [dict(zip(LOANS.columns, row, strict=True)) for row in LOAN_ROWS]
    return book(
        spark, customers, loans, ledger(*map(history, loans, PAYMENT_HISTORIES))
    )
