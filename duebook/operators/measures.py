"""Aggregations shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from duebook.functions.lending import is_defaulted, is_late, is_missed
from duebook.functions.numbers import rounded_percent


def default_counts(loans: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count all loans (``total_loans``) and defaulted loans (``defaults``) per group."""
    return loans.groupBy(*group_cols).agg(
        count("*").alias("total_loans"), count_if(is_defaulted()).alias("defaults")
    )


def roll_up_default_counts(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Roll up the output of ``default_counts`` to a coarser grain."""
    return counts.groupBy(*group_cols).agg(
        F.sum("total_loans").alias("total_loans"), F.sum("defaults").alias("defaults")
    )


def borrower_default_counts(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute ``default_counts`` per borrower and inner join the result to ``customers``.

    Pre-aggregating to one row per borrower avoids join skew from borrowers with many loans.
    """
    return default_counts(loans, "customer_id").join(customers, "customer_id")


def with_default_rate(counts: DataFrame) -> DataFrame:
    """Add ``default_rate_pct`` to ``default_counts``, rounded exactly to two decimal places."""
    return counts.withColumn(
        "default_rate_pct", rounded_percent("defaults", "total_loans")
    )


def first_missed_months(payments: DataFrame) -> DataFrame:
    """Return ``first_missed_month`` for each loan with a missed payment.

    The filter is applied at the scan, so only missed payments are processed downstream.
    """
    missed = payments.filter(is_missed())
    return missed.groupBy("loan_id").agg(
        F.min("month_number").alias("first_missed_month")
    )


def last_posted_months(payments: DataFrame) -> DataFrame:
    """Return the highest posted month number (``last_month``) for each loan with payments."""
    return payments.groupBy("loan_id").agg(F.max("month_number").alias("last_month"))


def aggregate_payments_by_loan(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate payments into additive measures per loan, plus any ``extra_aggs``."""
    late_days = when(is_late(), col("days_late"))
    return payments.groupBy("loan_id").agg(
        count("*").alias("total_emis"),
        count_if(is_missed()).alias("missed_count"),
        count_if(is_late()).alias("late_count"),
        F.sum(late_days).alias("late_days_sum"),
        count(late_days).alias("late_days_count"),
        *extra_aggs,
    )


def roll_up_payment_totals(
    df: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Roll up the output of ``aggregate_payments_by_loan`` to a coarser grain."""
    sum_cols = (
        "total_emis",
        "missed_count",
        "late_count",
        "late_days_sum",
        "late_days_count",
    )
    return df.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in sum_cols), *extra_aggs
    )


def aggregate_payments_by_borrower(
    customers: DataFrame, loans: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return payment totals and ``num_loans`` for each known customer with payments.

    Both joins are pre-aggregated to one row per join key, which avoids skew from hot keys such as
    pooled accounts and fleet operators.
    """
    by_loan = aggregate_payments_by_loan(payments).join(
        loans.select("loan_id", "customer_id"), "loan_id"
    )
    by_borrower = roll_up_payment_totals(
        by_loan, "customer_id", count("*").alias("num_loans")
    )
    return by_borrower.join(customers, "customer_id")
