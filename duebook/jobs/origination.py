"""Originate loans from bookings, assigning IDs and computing EMIs and repayment schedules."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from duebook.operators.audit.extract import BAD_VALUE, MISSING_VALUE, ORPHAN
from duebook.operators.rules.terms import emi_schedule, flat_rate_emi, loan_lifecycle
from duebook.plans.joins import skew_aware_join
from duebook.plans.numbering import allocate_sequence_numbers
from duebook.policy import BOOK_DATE
from duebook.sources.store import TableStore
from duebook.sources.tables import BOOKINGS, LOANS

ACCEPTED = "accepted_bookings"
REJECTED = "rejected_bookings"
SCHEDULE = "emi_schedule"

REQUIRED_COLUMNS = (
    "customer_id",
    "loan_category",
    "loan_amount",
    "interest_rate",
    "tenure_months",
    "disbursed_date",
)


def validate_bookings(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``emi_amount`` and the first rejection ``reason`` (null if valid) to each booking."""
    customer_keys_df = customers.select("customer_id", lit(True).alias("_known"))
    rejection_reason = (
        when(reduce(or_, map(isnull, REQUIRED_COLUMNS)), MISSING_VALUE)
        .when(isnull("emi_amount"), BAD_VALUE)
        .when(isnull("_known"), ORPHAN)
    )
    joined_df = skew_aware_join(
        bookings, customer_keys_df, ["customer_id"], "left", row_id="booking_id"
    )
    return (
        flat_rate_emi(joined_df).withColumn("reason", rejection_reason).drop("_known")
    )


def build_loan_book(
    bookings: DataFrame, customers: DataFrame, target: str, as_of: date = BOOK_DATE
) -> DataFrame:
    """Write the bookings to ``target`` as ``loans`` and their ``emi_schedule`` up to ``as_of``.

    IDs are deterministic across reruns: loans are numbered from 1 by customer and booking, and
    instalments by loan and month. Each loan reserves a range of instalment IDs, so the schedule can
    be expanded without a sort. Returns the stored loans.
    """
    store = TableStore(bookings.sparkSession, target)
    destination = when(isnull("reason"), ACCEPTED).otherwise(REJECTED)
    store.write_routed(
        validate_bookings(bookings, customers).withColumn("_destination", destination),
        "_destination",
        {
            ACCEPTED: [*BOOKINGS.columns, "emi_amount"],
            REJECTED: [*BOOKINGS.columns, "reason"],
        },
    )
    numbered_df = allocate_sequence_numbers(
        loan_lifecycle(store.read(ACCEPTED), as_of),
        ["customer_id", "booking_id"],
        loan_id=lit(1),
        first_emi_id=col("instalments_due"),
    )
    loans_df = store.write(
        LOANS.name,
        numbered_df.select(
            *LOANS.columns, "booking_id", "instalments_due", "first_emi_id"
        ),
    )
    emi_id = (col("first_emi_id") + col("month_number") - 1).alias("emi_id")
    schedule_df = emi_schedule(loans_df, "instalments_due")
    columns = [emi_id, "loan_id", "month_number", "due_date", "emi_amount"]
    store.write(SCHEDULE, schedule_df.select(columns))
    store.commit(as_of=as_of.isoformat())
    return loans_df
