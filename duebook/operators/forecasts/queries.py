"""Entry points that run the forecast queries against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.forecasts import statuses, streaks
from duebook.sources.folder import DataFolder


def payment_status_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the payment status distribution of active loans over the next twelve months."""
    data = DataFolder(spark, data_dir)
    return statuses.payment_status_forecast(data.loans, data.payments)


def eventual_default_by_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual default for each missed-payment streak length."""
    data = DataFolder(spark, data_dir)
    return streaks.eventual_default_by_streak(data.loans, data.payments)


def expected_misses_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected number of missed payments over each active loan's remaining term."""
    data = DataFolder(spark, data_dir)
    return streaks.expected_misses_ahead(data.loans, data.payments)
