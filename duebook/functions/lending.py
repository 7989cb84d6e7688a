"""Row-level lending rules, as column expressions over the book's schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnull,
    lit,
    rint,
    try_multiply,
    when,
)

from duebook.functions.dates import loan_months_since
from duebook.functions.numbers import (
    MONEY,
    clamp,
    from_cents,
    ratio_in_hundredths,
    safe_divide,
    to_wide_decimal,
)
from duebook.policy import (
    ACTIVE,
    DAYS_PER_MONTH,
    DEFAULTED,
    LATE,
    MISSED,
    ON_TIME,
    STREAK_RULE,
    StreakRule,
)

# Divisor that converts (annual rate in basis points * months) to a fraction of the principal.
BASIS_POINT_MONTHS = 10_000 * 12


def is_active() -> Column:
    """Check whether the loan is active. All status checks here use exact string matching."""
    return col("loan_status") == ACTIVE


def is_defaulted() -> Column:
    """Check whether the loan is in default."""
    return col("loan_status") == DEFAULTED


def is_missed() -> Column:
    """Check whether the instalment was missed."""
    return col("payment_status") == MISSED


def is_late() -> Column:
    """Check whether the instalment was paid after its due date."""
    return col("payment_status") == LATE


def flat_rate_instalment() -> Column:
    """Compute the flat-rate instalment as ``MONEY``.

    Simple interest accrues on the full principal for the full term, and principal plus interest is
    spread evenly over the tenure. Returns null on overflow or if the tenure is not positive.
    """
    numerator, denominator, estimate = _flat_rate_components()
    # Decimals are many times slower than 64-bit integers, so fall back to them only on overflow.
    cents = coalesce(
        ratio_in_hundredths(try_multiply("loan_amount", numerator), denominator),
        ratio_in_hundredths(to_wide_decimal("loan_amount") * numerator, denominator),
    )
    return when(F.abs(estimate) < 10.0**MONEY.precision, from_cents(cents))


def differs_from_flat_rate() -> Column:
    """Check whether ``emi_amount`` differs from the unrounded formula by more than one cent.

    Returns null if the tenure is missing or not positive.
    """
    numerator, denominator, estimate = _flat_rate_components()
    error_cents = F.abs(col("emi_amount").cast("double") - estimate) * 100
    scaled_error = (
        to_wide_decimal(col("emi_amount") * 100) * denominator
        - to_wide_decimal("loan_amount") * numerator * 100
    )
    boundary_check = when(
        error_cents.between(0.99, 1.01), F.abs(scaled_error) > denominator
    )
    return when(denominator > 0, boundary_check.otherwise(error_cents > 1))


def _flat_rate_components() -> tuple[Column, Column, Column]:
    """Return ``(numerator, denominator, estimate)`` for the flat-rate instalment.

    The integer fraction is the instalment per unit of principal. The estimate is the full
    instalment as a double.
    """
    tenure = col("tenure_months").cast("long")
    basis_points = rint(col("interest_rate").cast("double") * 100).cast("long")
    numerator = basis_points * tenure + BASIS_POINT_MONTHS
    denominator = tenure * BASIS_POINT_MONTHS
    return (
        numerator,
        denominator,
        col("loan_amount") * safe_divide(numerator, denominator),
    )


def elapsed_months(as_of: date) -> Column:
    """Return loan months since disbursement, capped at the tenure and then floored at 1."""
    return clamp(loan_months_since("disbursed_date", as_of), 1, col("tenure_months"))


def has_matured(as_of: Column) -> Column:
    """Check whether the loan's final instalment is due on or before ``as_of``."""
    return (
        datediff(as_of, "disbursed_date")
        >= col("tenure_months").cast("long") * DAYS_PER_MONTH
    )


def payment_outcome() -> dict[str, Column]:
    """Derive ``payment_status`` and ``days_late`` from the due and paid dates.

    Unpaid instalments count as missed, and early payments as on time. A payment without a due date
    can't be classified, so both columns are null.
    """
    delay = datediff("paid_date", "due_date")
    status = (
        when(isnull("paid_date"), MISSED)
        .when(delay > 0, LATE)
        .when(delay <= 0, ON_TIME)
    )
    return {"payment_status": status, "days_late": when(delay < 0, 0).otherwise(delay)}


def miss_streak_delta(missed: Column) -> Column:
    """Return the change in the miss streak: +1 for a missed instalment, otherwise -1."""
    return when(missed, 1).otherwise(-1)


def miss_chance(
    streak: Column, rule: StreakRule = STREAK_RULE, base_rate: Column | None = None
) -> Column:
    """Return the rule-based probability of missing the next instalment.

    ``base_rate`` optionally overrides the rule's base probability per loan.
    """
    probability = (
        lit(rule.base) if base_rate is None else base_rate
    ) + streak * rule.step
    return when(probability > 1, 1.0).otherwise(probability)
