"""Entry points that run scorecard monitoring on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.validation import monitoring
from duebook.sources.folder import DataFolder


def scorecard_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual defaults in each probability band."""
    data = DataFolder(spark, data_dir)
    return monitoring.scorecard_calibration(data.loans, data.customers)


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the scorecard and the credit score rank loans by default risk."""
    data = DataFolder(spark, data_dir)
    return monitoring.score_discrimination(data.loans, data.customers)


def credit_band_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each month's credit score distribution relative to all prior months."""
    data = DataFolder(spark, data_dir)
    return monitoring.credit_band_drift(data.loans, data.customers)


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loans approved and defaults avoided at each possible scorecard cutoff."""
    data = DataFolder(spark, data_dir)
    return monitoring.approval_cutoffs(data.loans, data.customers)
