"""Entry points that run the sketch and bootstrap queries against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.estimates import bootstrap, sketches
from duebook.sources.folder import DataFolder


def approx_risk_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an approximate risk quartile to each customer with payments."""
    data = DataFolder(spark, data_dir)
    return sketches.approx_risk_quartiles(data.customers, data.loans, data.payments)


def approx_ratio_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the loan-to-income ratio, per category and default status."""
    data = DataFolder(spark, data_dir)
    return sketches.approx_ratio_percentiles(data.loans, data.customers)


def approx_lateness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of days late, per month and employment type."""
    data = DataFolder(spark, data_dir)
    return sketches.approx_lateness_percentiles(
        data.customers, data.loans, data.payments
    )


def approx_borrowers_with_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers with a missed payment: monthly, rolling six-month and to date."""
    data = DataFolder(spark, data_dir)
    return sketches.approx_borrowers_with_misses(data.loans, data.payments)


def default_rate_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's default rate with a bootstrap standard error and confidence interval."""
    data = DataFolder(spark, data_dir)
    return bootstrap.default_rate_uncertainty(data.loans, data.customers)
