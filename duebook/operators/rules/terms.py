"""Instalment amounts, lifecycle status and repayment schedules derived from loan terms."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, sequence, when

from duebook.functions.dates import instalment_due_date
from duebook.functions.lending import elapsed_months, flat_rate_instalment
from duebook.functions.numbers import clamp
from duebook.plans.sizing import repartition_for_fanout
from duebook.policy import ACTIVE, BOOK_DATE, CLOSED, DEFAULTED, FIRST_DEFAULT_MONTH


def flat_rate_emi(loans: DataFrame) -> DataFrame:
    """Set ``emi_amount`` to principal plus full-term simple interest, divided by the tenure.

    The instalment is computed exactly and rounded once. It is null if an input is missing, the
    tenure is below 1 or the amount overflows the money type.
    """
    return loans.withColumn("emi_amount", flat_rate_instalment())


def months_elapsed(loans: DataFrame, as_of: date = BOOK_DATE) -> DataFrame:
    """Add ``months_elapsed``, from 1 to the tenure; null without a date or a positive tenure."""
    elapsed = when(col("tenure_months") >= 1, elapsed_months(as_of))
    return loans.withColumn("months_elapsed", elapsed)


def loan_lifecycle(
    loans: DataFrame,
    as_of: date = BOOK_DATE,
    flag_col: str = "default_flag",
    default_month_col: str = "default_month",
) -> DataFrame:
    """Set ``months_elapsed``, ``loan_status`` and ``instalments_due`` as of a date.

    A flagged loan is in default once it reaches ``FIRST_DEFAULT_MONTH``. Its instalments stop at
    the given default month, clamped between that minimum and the elapsed months. Any other loan is
    active until its full tenure has elapsed, and then closed.
    """
    elapsed = col("months_elapsed")
    in_default = col(flag_col) & (elapsed >= FIRST_DEFAULT_MONTH)
    status = (
        when(in_default, DEFAULTED)
        .when(elapsed == col("tenure_months"), CLOSED)
        .when(elapsed.isNotNull(), ACTIVE)
    )
    default_month = clamp(
        coalesce(default_month_col, elapsed), FIRST_DEFAULT_MONTH, elapsed
    )
    due = when(in_default, default_month).otherwise(elapsed)
    return months_elapsed(loans, as_of).withColumns(
        {"loan_status": status, "instalments_due": due}
    )


def emi_schedule(loans: DataFrame, count_col: str = "tenure_months") -> DataFrame:
    """Explode each loan into ``count_col`` instalments, adding ``month_number`` and ``due_date``.

    Loans without a disbursement date or a positive count produce no rows.
    """
    return (
        repartition_for_fanout(
            loans.filter(isnotnull("disbursed_date") & (col(count_col) >= 1))
        )
        .withColumn("month_number", explode(sequence(lit(1), count_col)))
        .withColumn(
            "due_date", instalment_due_date("disbursed_date", col("month_number"))
        )
    )
