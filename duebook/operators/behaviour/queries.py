"""Entry points that run the payment behaviour analyses on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.behaviour import sequences, watchlists
from duebook.sources.folder import DataFolder


def payment_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition rates between payment statuses for each loan category."""
    data = DataFolder(spark, data_dir)
    return sequences.payment_roll_rates(data.loans, data.payments)


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive missed instalments and the status that ended it, if any."""
    data = DataFolder(spark, data_dir)
    return sequences.missed_runs(data.payments)


def collections_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active loans with at least one early-warning indicator."""
    data = DataFolder(spark, data_dir)
    return watchlists.collections_watchlist(data.loans, data.payments)


def customer_missed_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find borrowers with two or more missed payments in any 180-day window."""
    data = DataFolder(spark, data_dir)
    return watchlists.customer_missed_window(data.loans, data.payments)


def early_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for a grid of early-warning rules."""
    data = DataFolder(spark, data_dir)
    return watchlists.early_warning_backtest(data.loans, data.payments)
