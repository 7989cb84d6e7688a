"""Entry points that run each streaming job over the available files in a data folder.

A job stores its tables and checkpoint at ``target``, by default a new folder under the session's
shared folder. When rerun with the same ``target``, it processes only new files. With an
``interval``, it polls for new files until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.plans.workspace import new_scratch_path
from duebook.sources.folder import DataFolder
from duebook.sources.tables import LOANS, PAYMENT_EVENTS, PAYMENTS
from duebook.streaming import ingest, instalments, portfolio, timing


def stream_payment_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate, deduplicate, classify and store payment events, and return daily totals."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "ingest")
    events = data.stream(PAYMENT_EVENTS)
    ingest.start_payment_ingest(events, target, interval).awaitTermination()
    return ingest.read_daily_totals(spark, target)


def stream_city_miss_rate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the percentage of unpaid notices per city over a seven-day window sliding daily."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "city-windows")
    events = data.stream(PAYMENT_EVENTS)
    loans = data.loans
    customers = data.customers
    ingest.start_city_miss_rate(
        events, loans, customers, target, interval
    ).awaitTermination()
    return ingest.read_city_miss_rate(spark, target)


def stream_instalment_ledger(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the current state of each instalment after all notices, payments and reversals."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "ledger")
    events = data.stream(PAYMENT_EVENTS)
    instalments.start_instalment_ledger(events, target, interval).awaitTermination()
    return instalments.read_instalment_ledger(spark, target)


def stream_missed_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return loans with two or more unpaid instalments among any six consecutive ones."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "alerts")
    events = data.stream(PAYMENT_EVENTS)
    instalments.start_missed_alerts(events, target, interval).awaitTermination()
    return instalments.read_missed_alerts(spark, target)


def stream_missed_streak(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each loan's missed-payment streak and probability of missing the next instalment."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "streaks")
    events = data.stream(PAYMENT_EVENTS)
    instalments.start_missed_streak(events, target, interval).awaitTermination()
    return instalments.read_missed_streaks(spark, target)


def stream_miss_recovery(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each instalment's first unpaid notice and the next payment within 30 days, if any."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "recoveries")
    events = data.stream(PAYMENT_EVENTS)
    timing.start_miss_recovery(events, target, interval).awaitTermination()
    return timing.read_miss_recoveries(spark, target)


def stream_silent_loans(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the inactivity gaps in which a loan had no events for more than 50 days."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "silences")
    events = data.stream(PAYMENT_EVENTS)
    timing.start_silent_loans(events, target, interval).awaitTermination()
    return timing.read_silent_loans(spark, target)


def stream_early_warning(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return one alert per active loan with a missed payment in its first three months."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "early-alerts")
    payments = data.stream(PAYMENTS)
    portfolio.start_early_warning(
        payments, data.loans, target, interval
    ).awaitTermination()
    return portfolio.read_early_warnings(spark, target)


def stream_category_defaults(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the default rate per category after applying the staged loans as a change stream."""
    data = DataFolder(spark, data_dir)
    target = target or new_scratch_path(spark, "categories")
    changes = data.stream(LOANS.staged)
    portfolio.start_category_defaults(
        changes, data.loans, target, interval
    ).awaitTermination()
    return portfolio.read_category_defaults(spark, target)
