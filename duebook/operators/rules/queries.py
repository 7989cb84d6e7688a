"""Entry points that apply the lending rules to the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.rules import records, scoring, terms
from duebook.sources.folder import DataFolder
from duebook.sources.tables import CUSTOMERS


def default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's probability of default using the fixed scorecard."""
    data = DataFolder(spark, data_dir)
    scored = scoring.default_probability(data.loans, data.customers)
    return scored.select("loan_id", "default_probability")


def flat_rate_emi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's monthly instalment using flat-rate interest."""
    data = DataFolder(spark, data_dir)
    return terms.flat_rate_emi(data.bookings).select("booking_id", "emi_amount")


def months_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed months of each loan's tenure."""
    data = DataFolder(spark, data_dir)
    return terms.months_elapsed(data.loans).select("loan_id", "months_elapsed")


def loan_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's elapsed months, status and instalments due as of the book date."""
    data = DataFolder(spark, data_dir)
    lifecycle = terms.loan_lifecycle(data.bookings)
    return lifecycle.select(
        "booking_id", "months_elapsed", "loan_status", "instalments_due"
    )


def emi_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each booking's full repayment schedule."""
    data = DataFolder(spark, data_dir)
    schedule = terms.emi_schedule(terms.flat_rate_emi(data.bookings))
    return schedule.select("booking_id", "month_number", "due_date", "emi_amount")


def classify_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and days late of each payment event, with duplicate rows removed."""
    data = DataFolder(spark, data_dir)
    columns = ["event_id", "loan_id", "month_number", "payment_status", "days_late"]
    return records.classify_payments(data.events).select(columns).distinct()


def missed_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missed-payment streak before and after each payment."""
    data = DataFolder(spark, data_dir)
    return scoring.missed_streak(data.payments)


def miss_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based probability that each instalment is missed."""
    data = DataFolder(spark, data_dir)
    scored = scoring.default_probability(data.loans, data.customers)
    return scoring.miss_probability(data.payments, scored)


def bound_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged customers' incomes and credit scores to integers and clamp them to the limits."""
    data = DataFolder(spark, data_dir)
    clamped = records.bound_customers(data.read_staged(CUSTOMERS))
    return clamped.select(
        "record_no", "customer_id", "monthly_income", "credit_score"
    ).distinct()


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map existing loan and payment IDs to consecutive IDs."""
    data = DataFolder(spark, data_dir)
    return records.dense_ids(data.loans, data.payments)
