"""Detection of duplicate loans and conflicting payment postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from duebook.functions.lending import is_missed
from duebook.plans.joins import skew_aware_join

DUPLICATE_KEY_COLUMNS = (
    "customer_id",
    "loan_category",
    "loan_amount",
    "interest_rate",
    "tenure_months",
    "disbursed_date",
)


def duplicate_loans(loans: DataFrame) -> DataFrame:
    """Find loans with the same borrower, terms and disbursement date as a loan with a lower id.

    Duplicates inflate all counts and exposures. Each is linked only to the lowest id, the likely
    original, so the output has one row per duplicate rather than one per pair.
    """
    duplicate_groups = (
        loans.groupBy(*DUPLICATE_KEY_COLUMNS)
        .agg(
            F.min("loan_id").alias("original_loan_id"), count("*").alias("times_booked")
        )
        .filter(col("times_booked") > 1)
    )
    return (
        skew_aware_join(
            loans, duplicate_groups, DUPLICATE_KEY_COLUMNS, row_id="loan_id"
        )
        .filter(col("loan_id") != col("original_loan_id"))
        .select(
            "loan_id", "original_loan_id", "times_booked", "customer_id", "loan_amount"
        )
    )


def conflicting_postings(payments: DataFrame) -> DataFrame:
    """Find loan months posted as both missed and not missed, and flag if the latest is a miss.

    Reports count every posting, so a miss that was later corrected still counts against the
    borrower.
    """
    last_missed_id, last_non_missed_id = (
        F.max(when(condition, col("emi_id")))
        for condition in (is_missed(), ~is_missed())
    )
    loan_months = payments.groupBy("loan_id", "month_number").agg(
        count("*").alias("postings"),
        count_if(is_missed()).alias("missed_postings"),
        (last_missed_id > last_non_missed_id).alias("ends_missed"),
    )
    return loan_months.dropna(subset="ends_missed")
