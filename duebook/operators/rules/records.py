"""Record enrichment and normalisation: payment statuses, customer value limits and dense IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import LongType

from duebook.functions.lending import payment_outcome
from duebook.functions.numbers import clamp, zero_if_null
from duebook.functions.parsing import safe_cast
from duebook.operators.relations import payment_histories
from duebook.plans.numbering import allocate_sequence_numbers
from duebook.plans.workspace import materialize
from duebook.policy import LIMITS, Limits
from duebook.sources.tables import LOANS, PAYMENTS


def classify_payments(payments: DataFrame) -> DataFrame:
    """Set ``payment_status`` and ``days_late`` from each row's due and paid dates."""
    return payments.withColumns(payment_outcome())


def bound_customers(customers: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Truncate incomes and credit scores to integers and clamp them to ``limits``.

    Values that can't be cast become null and are never clamped to a limit.
    """
    income, score = (
        safe_cast(col(name), customers.schema[name].dataType, LongType())
        for name in ("monthly_income", "credit_score")
    )
    min_income = limits.min_income
    return customers.withColumns(
        {
            "monthly_income": when(income < min_income, min_income).otherwise(income),
            "credit_score": clamp(score, *limits.credit_scores).cast("int"),
        }
    )


def dense_ids(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Map existing IDs to consecutive IDs, ordering loans by customer and payments by loan.

    Each loan reserves an ID range sized to its payment count, so payments are sorted only within
    each loan, avoiding a global sort. Payments with no matching loan are excluded.
    """
    emi_counts = payments.groupBy("loan_id").agg(count("*").alias("total_emis"))
    per_loan = materialize(
        loans.select("loan_id", "customer_id").join(emi_counts, "loan_id", "left")
    )
    numbered_loans = allocate_sequence_numbers(
        per_loan,
        ["customer_id", "loan_id"],
        new_loan_id=lit(1),
        first_emi_id=zero_if_null("total_emis"),
    )
    payment_offsets = (
        payment_histories(payments).totals_before(earlier=lit(1)).join(numbered_loans)
    )

    new_emi_id = col("first_emi_id") + col("earlier")
    loan_ids = numbered_loans.select(
        lit(LOANS.name), "loan_id", "new_loan_id", "customer_id"
    )
    payment_ids = payment_offsets.select(
        lit(PAYMENTS.name), "emi_id", new_emi_id, "new_loan_id"
    )
    return loan_ids.union(payment_ids).toDF(
        "table_name", "old_id", "new_id", "parent_id"
    )
