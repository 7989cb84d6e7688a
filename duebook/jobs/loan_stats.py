"""Incrementally maintain per-loan payment statistics without rescanning the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from duebook.functions.lending import is_missed
from duebook.functions.numbers import safe_divide
from duebook.operators.measures import (
    roll_up_payment_totals,
    aggregate_payments_by_loan,
)
from duebook.operators.relations import PAYMENT_ORDER
from duebook.plans.workspace import materialize
from duebook.sources.folder import DataFolder
from duebook.sources.store import TableStore
from duebook.sources.tables import PAYMENTS

LOAN_STATS = "loan_stats"
LEDGER_FILES = "ledger_files"


def refresh_loan_stats(payments: DataFrame, target: str, batch: str) -> bool:
    """Merge new ledger rows into the statistics at ``target`` without reading earlier rows.

    ``batch`` is the batch ID. It is committed atomically with the statistics, so each batch is
    applied exactly once even if it is resubmitted. Returns whether the batch was new.
    """
    store = TableStore(payments.sparkSession, target)
    applied_batches = store.notes.get("batches", [])
    if batch in applied_batches:
        return False
    stats = aggregate_payments_by_loan(
        payments,
        F.min(when(is_missed(), col("month_number"))).alias("first_missed_month"),
        F.max(struct(*PAYMENT_ORDER, "payment_status")).alias("last_payment"),
    )
    if LOAN_STATS in store:
        stats = roll_up_payment_totals(
            store.read(LOAN_STATS).unionByName(stats),
            "loan_id",
            F.min("first_missed_month").alias("first_missed_month"),
            F.max("last_payment").alias("last_payment"),
        )
    store.write(LOAN_STATS, stats)
    store.commit(batches=[*applied_batches, batch])
    return True


def refresh_stats_from_ledger(
    data: DataFolder, target: str, starts: Sequence[date] = ()
) -> None:
    """Incrementally refresh the statistics at ``target``, reading only new ledger files.

    New files are recorded under a delivery ID, then merged in due-date batches split at each date
    in ``starts``. After a restart, the pending delivery is completed before new files are listed.
    If a tracked file was modified or deleted, its rows can't be retracted, so the statistics are
    fully recomputed.
    """
    _merge_pending_periods(data, target)
    store = TableStore(data.spark, target)
    files = materialize(data.files(PAYMENTS))
    delivery_id = store.notes.get("delivery", 0) + 1
    tracked_files = store.read(LEDGER_FILES) if LEDGER_FILES in store else None
    if (
        tracked_files is None
        or not tracked_files.join(files, files.columns, "left_anti").isEmpty()
    ):
        store.drop(LOAN_STATS)
        listing = files.withColumn("delivery", lit(delivery_id))
    else:
        listing = files.join(tracked_files, files.columns, "left").fillna(
            {"delivery": delivery_id}
        )
        if listing.filter(col("delivery") == delivery_id).isEmpty():
            return
    store.write(LEDGER_FILES, listing)
    store.commit(delivery=delivery_id, starts=sorted(map(str, starts)))
    _merge_pending_periods(data, target)


def _merge_pending_periods(data: DataFolder, target: str) -> None:
    """Merge any unprocessed due-date periods from the latest recorded delivery."""
    store = TableStore(data.spark, target)
    due_date = col("due_date")
    delivery_id = store.notes.get("delivery")
    periods = pairwise(
        [None, *map(date.fromisoformat, store.notes.get("starts", [])), None]
    )
    batches = {
        f"delivery {delivery_id}, part {index}": period
        for index, period in enumerate(periods)
    }
    if delivery_id is None or batches.keys() <= set(store.notes.get("batches", [])):
        return
    files = store.read(LEDGER_FILES).filter(col("delivery") == delivery_id)
    existing_files = (
        files.join(data.files(PAYMENTS), "path", "left_semi").select("path").toArrow()
    )
    payments = data.read_files(PAYMENTS, existing_files["path"].to_pylist())
    for batch, (start, end) in batches.items():
        batch_payments = payments.filter(due_date >= start) if start else payments
        refresh_loan_stats(
            batch_payments.filter(due_date < end) if end else batch_payments,
            target,
            batch,
        )


def read_loan_stats(spark: SparkSession, root: str) -> DataFrame:
    """Read the statistics stored at ``root``, one row per loan with payments."""
    stats = TableStore(spark, root).read(LOAN_STATS)
    return stats.select(
        "loan_id",
        "total_emis",
        "missed_count",
        "late_count",
        safe_divide("late_days_sum", "late_days_count").alias("avg_days_late"),
        "first_missed_month",
        col("last_payment.payment_status").alias("last_status"),
    )
