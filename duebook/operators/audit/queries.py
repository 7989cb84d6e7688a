"""Entry points that run the audits on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.audit import book, duplicates, extract
from duebook.sources.folder import DataFolder
from duebook.sources.tables import PAYMENTS


def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged payments to the book's schema and count each record's failed casts."""
    data = DataFolder(spark, data_dir)
    return extract.typed_scan(data.read_staged(PAYMENTS), PAYMENTS)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, foreign key and not-null violations in the staged tables."""
    data = DataFolder(spark, data_dir)
    return extract.constraint_violations(data.extract)


def book_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, foreign key and not-null violations in the loan book."""
    data = DataFolder(spark, data_dir)
    return extract.book_constraint_violations(data.book)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and loans that violate limits, product terms or the instalment formula."""
    data = DataFolder(spark, data_dir)
    return book.domain_violations(data.customers, data.loans, data.service_cities)


def payment_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments with an inconsistent status, date or amount."""
    data = DataFolder(spark, data_dir)
    return book.payment_violations(data.loans, data.payments)


def schedule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with missing, duplicate or unexpected instalments."""
    data = DataFolder(spark, data_dir)
    return book.schedule_reconciliation(data.loans, data.payments)


def duplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that are likely duplicates of another loan."""
    data = DataFolder(spark, data_dir)
    return duplicates.duplicate_loans(data.loans)


def conflicting_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan months posted as both missed and not missed."""
    data = DataFolder(spark, data_dir)
    return duplicates.conflicting_postings(data.payments)
