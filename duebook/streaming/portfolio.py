"""Portfolio reports updated incrementally from ledger postings and loan corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.lending import is_active, is_missed
from duebook.operators.measures import (
    roll_up_default_counts,
    default_counts,
    with_default_rate,
)
from duebook.plans.keyed import SortedLookupTable
from duebook.policy import EARLY_MONTHS
from duebook.sources.store import TableStore
from duebook.streaming.sink import IncrementalTable, start_streaming_job

EARLY_ALERTS = IncrementalTable(
    "early_alerts",
    "loan_id long, customer_id long, loan_category string, loan_amount long",
    sorted_by="loan_id",
)
CORRECTIONS = IncrementalTable(
    "loan_corrections",
    "loan_id long, newest struct<record_no: long, loan_category: string, loan_status: string>",
    keys=("loan_id",),
    combine={"newest": F.max},
    sorted_by="loan_id",
)
CATEGORY_COUNTS = IncrementalTable(
    "category_defaults",
    "loan_category string, total_loans long, defaults long",
    keys=("loan_category",),
    combine={"total_loans": F.sum, "defaults": F.sum},
)


def start_early_warning(
    payments: DataFrame,
    loans: DataFrame,
    target: str,
    interval: str | None = None,
    months: int = EARLY_MONTHS,
) -> StreamingQuery:
    """Append one alert per active loan that misses a payment in its first ``months`` months."""
    early_misses = payments.filter(
        is_missed() & (col("month_number") <= months)
    ).select("loan_id")
    alert_columns = ["loan_id", "customer_id", "loan_category", "loan_amount"]
    active = SortedLookupTable(
        loans.filter(is_active()).select(alert_columns), "loan_id"
    )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        alerted = EARLY_ALERTS.read(store, batch).select("loan_id")
        EARLY_ALERTS.add(
            store, active.join(batch.distinct()).join(alerted, "loan_id", "left_anti")
        )

    return start_streaming_job(early_misses, target, process_batch, interval)


def read_early_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Return all early-warning alerts raised so far."""
    return EARLY_ALERTS.read(TableStore(spark, root))


def start_category_defaults(
    changes: DataFrame, loans: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain loan and default counts per category from a stream of upserts to ``loans``.

    The ``loans`` snapshot is counted once, so it must not change during the job's lifetime. Each
    batch then subtracts its loans' previous contributions and adds their new ones. The record with
    the highest ``record_no`` per loan takes precedence, regardless of arrival order.
    """
    columns = ["loan_category", "loan_status"]
    loan_lookup = SortedLookupTable(loans.select("loan_id", *columns), "loan_id")

    def compute_signed_counts(df: DataFrame, sign: int) -> DataFrame:
        signed_columns = {name: col(name) * sign for name in CATEGORY_COUNTS.combine}
        return default_counts(df, "loan_category").withColumns(signed_columns)

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        loan_ids = batch.select("loan_id")
        prior_corrections = CORRECTIONS.read(store, loan_ids).select(
            "loan_id", "newest.*"
        )
        latest_record = F.max(struct("record_no", *columns)).alias("newest")
        updates = CORRECTIONS.add(store, batch.groupBy("loan_id").agg(latest_record))
        uncorrected = loan_lookup.join(updates).join(
            prior_corrections, "loan_id", "left_anti"
        )

        before = prior_corrections.select(columns).union(uncorrected.select(columns))
        after = CORRECTIONS.read(store, loan_ids).select("newest.*")
        deltas = compute_signed_counts(after, 1).union(
            compute_signed_counts(before, -1)
        )
        CATEGORY_COUNTS.add(store, roll_up_default_counts(deltas, "loan_category"))

    initial_store = TableStore(loans.sparkSession, target)
    if CATEGORY_COUNTS.name not in initial_store:
        CATEGORY_COUNTS.add(initial_store, compute_signed_counts(loans, 1))
        initial_store.commit()
    return start_streaming_job(
        changes.dropna(subset=["loan_id", *columns]), target, process_batch, interval
    )


def read_category_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Return the current default rate of each category that has loans."""
    counts = CATEGORY_COUNTS.read(TableStore(spark, root))
    return with_default_rate(counts.filter(col("total_loans") > 0))
