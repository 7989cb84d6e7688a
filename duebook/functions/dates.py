"""Date expressions for calendar months, UTC dates and 30-day loan months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    pmod,
    trunc,
    unix_micros,
)

from duebook.policy import DAYS_PER_MONTH

MICROS_PER_DAY = 86_400_000_000


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of the month, a cheap grouping key to use before formatting."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a ``yyyy-MM`` string."""
    return date_format(date_col, "yyyy-MM")


def loan_months_since(start: Column | str, as_of: date) -> Column:
    """Count full 30-day periods from ``start`` to ``as_of``; negative if ``start`` is later."""
    return floor(datediff(lit(as_of), start) / DAYS_PER_MONTH).cast("int")


def instalment_due_date(disbursed_date: Column | str, month_number: Column) -> Column:
    """Return the due date of instalment ``month_number``."""
    return date_add(disbursed_date, month_number * DAYS_PER_MONTH)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def more_than_days_apart(start: Column | str, end: Column | str, days: int) -> Column:
    """Check whether ``end`` is more than ``days`` 24-hour periods after ``start``."""
    return unix_micros(end) - unix_micros(start) > days * MICROS_PER_DAY
