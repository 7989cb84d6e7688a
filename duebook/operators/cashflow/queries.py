"""Entry points that run the receivables and exposure queries against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.cashflow import balances, exposure, interest, receivables
from duebook.sources.folder import DataFolder


def arrears_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active loan counts and overdue amounts by aging bucket and sales zone."""
    data = DataFolder(spark, data_dir)
    return receivables.arrears_aging(
        data.customers, data.loans, data.payments, data.service_cities
    )


def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts due and collected per category and month."""
    data = DataFolder(spark, data_dir)
    return receivables.monthly_collections(data.loans, data.payments)


def cashflow_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project future instalments per category and month."""
    data = DataFolder(spark, data_dir)
    return receivables.cashflow_projection(data.loans)


def expected_default_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return remaining instalments weighted by probability of default, per category."""
    data = DataFolder(spark, data_dir)
    return exposure.expected_default_exposure(data.loans, data.customers)


def top_exposures_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten borrowers by active principal in each city."""
    data = DataFolder(spark, data_dir)
    return exposure.top_exposures_by_city(data.loans, data.customers)


def peak_emi_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's peak total EMI and its ratio to income."""
    data = DataFolder(spark, data_dir)
    return exposure.peak_emi_burden(data.loans, data.customers)


def effective_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flat-rate loan's equivalent reducing-balance rate."""
    data = DataFolder(spark, data_dir)
    return interest.effective_interest_rate(data.loans)


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of outstanding principal on loans over 30, 60 and 90 days past due."""
    data = DataFolder(spark, data_dir)
    return balances.portfolio_at_risk(data.loans, data.payments)


def loss_given_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrecovered share of the balance at default, per category."""
    data = DataFolder(spark, data_dir)
    return balances.loss_given_default(
        data.loans, data.payments, data.defaults, data.recoveries
    )
