"""Skew-aware helpers for the customer-to-loan and loan-to-payment relationships."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from duebook.functions.lending import is_missed, miss_streak_delta
from duebook.plans.joins import skew_aware_join
from duebook.plans.ordered_groups import OrderedGroups

PAYMENT_ORDER = ("month_number", "emi_id")


def join_customers(
    loans: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join loans to customers on ``customer_id``."""
    return skew_aware_join(loans, customers, ["customer_id"], how, row_id="loan_id")


def join_loans(payments: DataFrame, loans: DataFrame, how: str = "inner") -> DataFrame:
    """Join payments to loans on ``loan_id``."""
    return skew_aware_join(payments, loans, ["loan_id"], how, row_id="emi_id")


def payment_histories(
    payments: DataFrame, *extra_cols: Column | str, reach: int = 1
) -> OrderedGroups:
    """Group and order payments by loan. Only the keys and ``extra_cols`` are shuffled."""
    projected = payments.select("loan_id", *PAYMENT_ORDER, *extra_cols)
    return OrderedGroups.of(projected, ["loan_id"], PAYMENT_ORDER, reach)


def streak_histories(payments: DataFrame, *extra_cols: Column | str) -> OrderedGroups:
    """Return payment histories with a ``missed`` flag and the prior streak, ``streak_before``."""
    histories = payment_histories(payments, is_missed().alias("missed"), *extra_cols)
    return histories.balance_before("streak_before", miss_streak_delta(col("missed")))


def streak_after() -> Column:
    """Return the missed-payment streak after each row of ``streak_histories``."""
    return greatest(col("streak_before") + miss_streak_delta(col("missed")), lit(0))
