"""Entry points that run the portfolio analyses on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.portfolio import borrowers, breakdowns, cohorts
from duebook.sources.folder import DataFolder


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative default rate by disbursement month and months on book."""
    data = DataFolder(spark, data_dir)
    return cohorts.vintage_default_curves(data.loans, data.payments)


def default_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate default-free survival by loan category and month."""
    data = DataFolder(spark, data_dir)
    return cohorts.default_survival(data.loans, data.payments)


def default_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by category, employment type, city and year, with all subtotals."""
    data = DataFolder(spark, data_dir)
    return breakdowns.default_rate_cube(data.loans, data.customers)


def default_driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each attribute separates defaulted from non-defaulted loans."""
    data = DataFolder(spark, data_dir)
    return breakdowns.default_driver_strength(data.loans, data.customers)


def repeat_default_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate of defaulters' other loans for each pair of loan categories."""
    data = DataFolder(spark, data_dir)
    return breakdowns.repeat_default_matrix(data.loans)


def risk_quartile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between risk quartiles in the year up to the book date."""
    data = DataFolder(spark, data_dir)
    return borrowers.risk_quartile_migration(data.customers, data.loans, data.payments)


def borrower_history_at_disbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borrower's credit history as of each loan's disbursement date."""
    data = DataFolder(spark, data_dir)
    return borrowers.borrower_history_at_disbursement(data.loans, data.payments)
