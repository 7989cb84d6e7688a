"""Model feature definitions, grouped by source attribute.

Every feature is clamped so that bad values cannot dominate a fit, and binned so that a table of any
size aggregates to a bounded number of combinations. Features are scaled so that a weight of about
0.3 is plausible for each, which lets them share a single ridge penalty.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, greatest, isnotnull, lit, log2, when

from duebook.functions.numbers import clamp
from duebook.models.logistic import Features
from duebook.policy import LIMITS

RIDGE_PENALTY = 10.0


def bin_and_scale(
    value: Column, low: float, high: float, step: float, unit: float
) -> Column:
    """Clamp to [low, high], floor to ``step``, centre on the midpoint and divide by ``unit``."""
    return (floor(clamp(value, low, high) / step) * step - (low + high) / 2) / unit


def scaled_indicator(condition: Column, unit: float = 1) -> Column:
    """Return a 0/1 indicator for the condition, divided by ``unit``."""
    return condition.cast("double") / unit


def flatten(groups: Mapping[str, Features]) -> Features:
    """Merge feature groups into a single mapping."""
    return {name: value for group in groups.values() for name, value in group.items()}


def term_features() -> dict[str, Features]:
    """Build feature groups from the loan terms: category, interest rate and tenure."""
    categories = (product.category for product in LIMITS.products)
    rate = col("interest_rate").cast("double")
    return {
        "loan_category": {
            name: scaled_indicator(col("loan_category") == name) for name in categories
        },
        "interest_rate": {
            "rate": bin_and_scale(rate, *LIMITS.interest_rates, step=1, unit=10)
        },
        "tenure_months": {"long_tenure": scaled_indicator(col("tenure_months") >= 60)},
    }


def application_features() -> dict[str, Features]:
    """Build feature groups from the loan and borrower attributes known at disbursement."""
    loan_to_income = col("loan_amount") / greatest(
        col("monthly_income") * 12.0, lit(1.0)
    )
    log2_loan_to_income = when(
        isnotnull("monthly_income"), log2(greatest(loan_to_income, lit(0.25)))
    )
    employment = col("employment_type")
    return {
        "credit_score": {
            "score": bin_and_scale(
                col("credit_score"), *LIMITS.credit_scores, step=10, unit=40
            )
        },
        "loan_to_income": {
            "ratio": bin_and_scale(log2_loan_to_income, -2, 4, step=0.5, unit=1.5)
        },
        "age": {
            "years": bin_and_scale(col("age"), *LIMITS.ages, step=7, unit=40),
            "young": scaled_indicator(col("age") < 28),
        },
        "employment_type": {
            name: scaled_indicator(employment == name)
            for name in LIMITS.employment_types
        },
        **term_features(),
    }


def threshold_indicators(count: Column, prefix: str, *thresholds: int) -> Features:
    """Build one ``count >= threshold`` indicator per threshold to capture non-linear effects."""
    return {
        f"{prefix}_{threshold}": scaled_indicator(count >= threshold)
        for threshold in thresholds
    }
