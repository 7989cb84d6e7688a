"""Entry points for running batch jobs on the tables in a data folder.

Each job writes to ``target``, which defaults to a new folder under the session's shared folder.
The returned DataFrame is read from that output.
"""

from __future__ import annotations

import uuid
from contextlib import nullcontext
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import (
    accounts,
    load,
    loan_stats,
    merge,
    origination,
    posting,
    standardise,
)
from duebook.plans.workspace import materialize, new_scratch_path
from duebook.policy import BOOK_DATE
from duebook.sources.folder import DataFolder, write_book

JDBC_URL_SETTING = "spark.duebook.jdbc.url"

# Start dates of the ledger periods after the initial history: the quarters of the book's last year.
PERIOD_STARTS = (date(2026, 1, 1), date(2026, 4, 1))

# Default as-of date for posting the payment feed.
FEED_END = date(2026, 12, 31)


def load_book(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the raw extract into a book, enforcing types and keys, and return a summary."""
    return load.load_book(spark, data_dir, target or new_scratch_path(spark, "book"))


def load_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the extract without loading it and return the rejected records with their reasons."""
    return load.check_extract(
        spark, data_dir, target or new_scratch_path(spark, "rejects")
    ).drop("raw")


def merge_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the raw extract into a stored copy of the book."""
    data = DataFolder(spark, data_dir)
    return merge.merge_extract(
        data.extract, target or new_scratch_path(spark, "book"), seed=data.book
    )


def build_loan_book(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the bookings as loans with sequential IDs and repayment schedules to date."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "loans")
    loans_df = origination.build_loan_book(data.bookings, data.customers, target)
    return loans_df.select(
        "booking_id",
        "loan_id",
        "emi_amount",
        "loan_status",
        "instalments_due",
        "first_emi_id",
    )


def refresh_loan_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh per-loan payment stats from new ledger files, one period at a time."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "loan-stats")
    loan_stats.refresh_stats_from_ledger(data, target, PERIOD_STARTS)
    return loan_stats.read_loan_stats(spark, target)


def post_payment_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = FEED_END,
) -> DataFrame:
    """Post the payment feed to the ledger, close matured loans and write the updated book."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "book")
    return posting.post_payment_feed(data.book, data.events, target, as_of)


def standardise_book(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the book with standardised labels and report which remain unresolved."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "book")
    return standardise.standardise_book(data.book, data.service_cities, target)


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = BOOK_DATE,
) -> DataFrame:
    """Write each loan's month-end balances up to ``as_of`` and reconcile the movements."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "month-ends")
    last_month_end = (as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    return accounts.month_end_close(
        data.loans, data.payments, data.defaults, target, last_month_end
    )


def loss_provisions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = BOOK_DATE,
) -> DataFrame:
    """Write the 12-month loss provision for each active loan."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "provisions")
    tables = (data.loans, data.payments, data.defaults, data.recoveries)
    return accounts.loss_provisions(*tables, target, as_of)
