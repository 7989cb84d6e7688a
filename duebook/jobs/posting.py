"""Post the payment feed to the loan book's ledger and close matured loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from duebook.functions.lending import is_active, has_matured
from duebook.functions.numbers import first_match, sum_money, zero_if_null
from duebook.operators.measures import aggregate_payments_by_loan
from duebook.operators.rules.records import classify_payments
from duebook.plans.joins import skew_aware_join
from duebook.plans.numbering import allocate_sequence_numbers
from duebook.plans.workspace import materialize
from duebook.policy import CLOSED
from duebook.sources.store import TableStore
from duebook.sources.tables import PAYMENTS, Book

REJECTED_EVENTS = "rejected_events"
INSTALMENT_KEY = ["loan_id", "month_number"]
REQUIRED_COLUMNS = [*INSTALMENT_KEY, "due_date", "emi_amount"]


def post_payment_feed(
    book: Book, events: DataFrame, target: str, as_of: date
) -> DataFrame:
    """Apply payment events and write the updated book and rejected events to ``target``.

    Posting is an idempotent upsert: each instalment's latest event replaces its last ledger row, or
    inserts one if none exists. Active loans that have matured by ``as_of`` are closed regardless of
    the amount paid. Returns each loan's status and ledger totals from the stored tables.
    """
    store = TableStore(events.sparkSession, target)
    loan_keys_df = book.loans.select("loan_id", lit(True).alias("is_known"))
    rejection_rules = [(isnull(name), f"no {name}") for name in REQUIRED_COLUMNS]
    rejection_rules.append((isnull("is_known"), "orphan"))
    joined_df = skew_aware_join(
        events, loan_keys_df, ["loan_id"], "left", row_id="event_id"
    )
    validated_df = joined_df.select(
        *events.columns, first_match(rejection_rules).alias("reason")
    )
    store.write(REJECTED_EVENTS, validated_df.dropna(subset="reason").distinct())

    postings_df = _postings(book, events.dropna(subset=REQUIRED_COLUMNS))
    ledger_df = book.payments.join(postings_df, "emi_id", "left_anti").unionByName(
        postings_df
    )
    should_close = is_active() & has_matured(lit(as_of))
    status = when(should_close, CLOSED).otherwise(col("loan_status"))
    updated_book = Book(
        book.customers, book.loans.withColumn("loan_status", status), ledger_df
    )
    stored_book = Book(
        *(store.write(table.name, df) for table, df in updated_book.tables())
    )
    store.commit()

    paid_amount = sum_money(when(isnotnull("paid_date"), col("emi_amount"))).alias(
        "paid_amount"
    )
    metric_columns = ("total_emis", "missed_count", "late_count", "paid_amount")
    return stored_book.loans.join(
        aggregate_payments_by_loan(stored_book.payments, paid_amount), "loan_id", "left"
    ).select(
        "loan_id",
        "loan_status",
        *(zero_if_null(name).alias(name) for name in metric_columns),
    )


def _postings(book: Book, events: DataFrame) -> DataFrame:
    """Build one ledger row per instalment from its latest event, skipping unknown loans.

    Events and payments are both aggregated by instalment before the join.
    """
    latest_event = F.max(
        struct("event_time", "event_id", "due_date", "emi_amount", "paid_date")
    )
    last_emi_ids_df = book.payments.groupBy(INSTALMENT_KEY).agg(
        F.max("emi_id").alias("emi_id")
    )
    upserts_df = materialize(
        events.groupBy(INSTALMENT_KEY)
        .agg(latest_event.alias("event"))
        .join(last_emi_ids_df, INSTALMENT_KEY, "left")
        .join(book.loans, "loan_id", "left_semi")
        .select("emi_id", *INSTALMENT_KEY, "event.*")
    )
    inserts_df = allocate_sequence_numbers(
        upserts_df.filter(isnull("emi_id")), INSTALMENT_KEY, number=lit(1)
    )
    (max_emi_id,) = book.payments.agg(F.max("emi_id")).first()
    inserts_df = inserts_df.withColumn(
        "emi_id", col("number") + (max_emi_id or 0)
    ).drop("number")
    return PAYMENTS.conform(
        classify_payments(upserts_df.dropna(subset="emi_id").union(inserts_df))
    )
