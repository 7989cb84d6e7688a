"""Streaming jobs that deduplicate events: payment ingestion and miss rates per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, isnull, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.dates import utc_day
from duebook.functions.numbers import first_match, sum_money, percent
from duebook.operators.rules.records import classify_payments
from duebook.plans.keyed import SortedLookupTable, prune_by_keys
from duebook.sources.store import TableStore
from duebook.streaming.sink import IncrementalTable, start_streaming_job

REQUIRED_COLUMNS = ("loan_id", "month_number", "due_date", "emi_amount")

_EVENT_SCHEMA = """event_id long, event_time timestamp, loan_id long, month_number int,
    due_date date, emi_amount decimal(12,2), paid_date date, remark string, event_day date"""

ACCEPTED_EVENTS = IncrementalTable(
    "accepted_events",
    f"{_EVENT_SCHEMA}, payment_status string, days_late int",
    sorted_by="event_id",
)
REJECTED_EVENTS = IncrementalTable(
    "rejected_events", f"{_EVENT_SCHEMA}, missing_column string", sorted_by="event_id"
)
COUNTED_EVENTS = IncrementalTable(
    "counted_events",
    "event_id long, event_day date, loan_id long, unpaid int",
    sorted_by="event_id",
)
CITY_WINDOWS = IncrementalTable(
    "city_windows",
    "window_start date, city string, event_count long, unpaid_count long",
    keys=("window_start", "city"),
    combine={"event_count": F.sum, "unpaid_count": F.sum},
)


def deduplicate_events(
    store: TableStore, batch: DataFrame, table: IncrementalTable
) -> DataFrame:
    """Deduplicate events by ``event_id``, within the batch and against the stored table.

    Only pages that may contain the batch's IDs are read, however late a duplicate arrives.
    """
    events = batch.dropDuplicates(["event_id"])
    if table.name not in store:
        return events
    existing = prune_by_keys(table.read(store), "event_id", batch)
    return events.join(existing.select("event_id"), "event_id", "left_anti")


def start_payment_ingest(
    events: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Store each event once with its status, or quarantine it if a required value is missing."""
    missing = first_match((isnull(name), name) for name in REQUIRED_COLUMNS)
    feed = events.withColumns(
        {"event_day": utc_day("event_time"), "missing_column": missing}
    )
    is_valid = isnull("missing_column")

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        accepted = deduplicate_events(store, batch.filter(is_valid), ACCEPTED_EVENTS)
        ACCEPTED_EVENTS.add(store, classify_payments(accepted))
        REJECTED_EVENTS.add(
            store, deduplicate_events(store, batch.filter(~is_valid), REJECTED_EVENTS)
        )

    return start_streaming_job(feed, target, process_batch, interval)


def read_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return the event count and total amount per UTC day and payment status or ``Rejected``."""
    store = TableStore(spark, root)
    accepted = ACCEPTED_EVENTS.read(store).withColumn("outcome", col("payment_status"))
    rejected = REJECTED_EVENTS.read(store).withColumn("outcome", lit("Rejected"))
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("event_day", "outcome")
        .agg(
            count("*").alias("event_count"),
            sum_money("emi_amount").alias("total_amount"),
        )
    )


def start_city_miss_rate(
    events: DataFrame,
    loans: DataFrame,
    customers: DataFrame,
    target: str,
    interval: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Count events and unpaid notices per city in sliding windows starting at each UTC midnight.

    Events are pre-aggregated by day before each join, so a hot loan, customer or city key is
    reduced to a few rows. Only the daily city totals are exploded into the overlapping windows.
    """
    feed = events.select(
        "event_id",
        utc_day("event_time").alias("event_day"),
        "loan_id",
        isnull("paid_date").cast("int").alias("unpaid"),
    ).dropna(subset="loan_id")
    customer_lookup = SortedLookupTable(
        loans.select("loan_id", "customer_id"), "loan_id"
    )
    city_lookup = SortedLookupTable(
        customers.select("customer_id", "city"), "customer_id"
    )

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in CITY_WINDOWS.combine)
        )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        new_events = COUNTED_EVENTS.add(
            store, deduplicate_events(store, batch, COUNTED_EVENTS)
        )
        counts = new_events.withColumns(
            {"event_count": lit(1), "unpaid_count": col("unpaid")}
        )
        with_customer = customer_lookup.join(sum_counts(counts, "loan_id", "event_day"))
        with_city = city_lookup.join(
            sum_counts(with_customer, "customer_id", "event_day")
        )
        start_day = explode(
            sequence(date_sub("event_day", window_days - 1), "event_day")
        )
        windowed = sum_counts(with_city, "city", "event_day").withColumn(
            "window_start", start_day
        )
        CITY_WINDOWS.add(store, sum_counts(windowed, *CITY_WINDOWS.keys))

    return start_streaming_job(feed, target, process_batch, interval)


def read_city_miss_rate(spark: SparkSession, root: str) -> DataFrame:
    """Return the percentage of events that are unpaid notices, per window and city."""
    windows = CITY_WINDOWS.read(TableStore(spark, root))
    return windows.withColumn("unpaid_pct", percent("unpaid_count", "event_count"))
