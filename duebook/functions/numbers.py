"""Exact arithmetic for rates and money, and small conditional helpers."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_divide,
    try_multiply,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(38, 2)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def to_wide_decimal(value: Column | str) -> Column:
    """Cast to ``decimal(38,0)`` so that products of 64-bit values can't overflow."""
    return as_column(value).cast("decimal(38,0)")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to ``MONEY``, returning null on overflow."""
    return (cents.try_cast(DecimalType(MONEY.precision, 0)) * Decimal("0.01")).cast(
        MONEY
    )


def is_product_less_than(
    left: Column, left_factor: int, right: Column, right_factor: int
) -> Column:
    """Check ``left * left_factor < right * right_factor`` for integers, safe against overflow."""
    return coalesce(
        try_multiply(left, lit(left_factor)) < try_multiply(right, lit(right_factor)),
        to_wide_decimal(left) * left_factor < to_wide_decimal(right) * right_factor,
    )


def ratio_in_hundredths(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient of two integers in integer hundredths, rounding half away from zero.

    Returns null unless the denominator is positive. Uses only integer arithmetic to avoid double
    rounding: floating-point or decimal division could first round 0.00499... to 0.005.
    """
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    remainder = dividend % divisor
    rounding_offset = when(remainder < 0, -divisor).otherwise(divisor)
    integer_part = call_function("div", dividend, divisor)
    fractional_part = call_function(
        "div", remainder * 200 + rounding_offset, divisor * 2
    )
    return when(divisor > 0, integer_part * 100 + fractional_part)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient of two integers, rounded exactly to two decimal places."""
    return ratio_in_hundredths(numerator, denominator) / 100


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` for two counts, rounded exactly to two decimal places."""
    return rounded_ratio(as_column(part) * 100, total)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if ``denominator`` is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return the unrounded ``100 * part / total``, or null if ``total`` is zero."""
    return safe_divide(as_column(part).cast("double") * 100, total)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column exactly, returning zero for empty input."""
    return zero_if_null(F.sum(as_column(amount).cast(MONEY_TOTAL))).cast(MONEY_TOTAL)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to [lower, upper], preserving nulls."""
    return when(value.isNotNull(), greatest(least(value, lit(upper)), lit(lower)))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def band_index(value: Column, thresholds: Iterable[float]) -> Column:
    """Return the zero-based band index: the number of thresholds the value meets or exceeds."""
    return sum(((value >= threshold).cast("int") for threshold in thresholds), lit(0))
