"""Streaming jobs based on the time between events: missed-payment recovery and loan inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    inline,
    isnull,
    lead,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.dates import more_than_days_apart, utc_day
from duebook.plans.joins import skew_aware_join
from duebook.plans.keyed import prune_by_keys
from duebook.policy import DAYS_PER_MONTH, LIMITS
from duebook.sources.store import TableStore
from duebook.streaming.instalments import INSTALMENT_KEY
from duebook.streaming.sink import IncrementalTable, start_streaming_job

# A performing loan's events are at most one month plus the maximum regular delay apart.
INACTIVITY_THRESHOLD_DAYS = DAYS_PER_MONTH + LIMITS.days_late[1]

PAYMENT_TIMES = IncrementalTable(
    "payment_times",
    "loan_id long, month_number int, event_time timestamp, event_day date",
    sorted_by="loan_id",
)
RECOVERIES = IncrementalTable(
    "miss_recoveries",
    "loan_id long, month_number int, notice_time timestamp, recovered_time timestamp",
    keys=INSTALMENT_KEY,
    sorted_by="loan_id",
)
ACTIVITY = IncrementalTable(
    "loan_activity",
    "loan_id long, period long, first_heard timestamp, last_heard timestamp",
    keys=("loan_id", "period"),
    combine={"first_heard": F.min, "last_heard": F.max},
    sorted_by="loan_id",
)
INACTIVITY_GAPS = IncrementalTable(
    "loan_silences",
    """loan_id long, last_heard timestamp,
    ended array<struct<silent_since: timestamp, resumed_at: timestamp>>""",
    keys=("loan_id",),
)
FEED_HIGH_WATERMARK = IncrementalTable(
    "feed_end", "feed int, latest timestamp", keys=("feed",), combine={"latest": F.max}
)


def start_miss_recovery(
    events: DataFrame,
    target: str,
    interval: str | None = None,
    window_days: int = DAYS_PER_MONTH,
) -> StreamingQuery:
    """Match each instalment's first unpaid notice to the next payment within ``window_days``.

    A batch can change a match only through a new payment or a new first notice. In both cases, the
    matching payment is either the existing match or no older than the batch's earliest event, so
    older history and other loans are not read.
    """
    feed = events.dropna(subset=INSTALMENT_KEY).withColumn(
        "event_day", utc_day("event_time")
    )
    is_notice = isnull("paid_date")
    is_after_window = more_than_days_apart("notice_time", "event_time", window_days)
    is_in_window = (col("event_time") > col("notice_time")) & ~is_after_window

    def get_earliest_times(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy(*INSTALMENT_KEY).agg(F.min("event_time").alias(output_column))

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        paid = (
            batch.filter(~is_notice)
            .select(*INSTALMENT_KEY, "event_time", "event_day")
            .distinct()
        )
        PAYMENT_TIMES.add(store, paid)
        (min_event_day,) = batch.agg(F.min("event_day")).first()
        recent = PAYMENT_TIMES.read(store).filter(
            col("event_day") >= lit(min_event_day)
        )
        recent = prune_by_keys(recent, "loan_id", batch)
        existing_recoveries = RECOVERIES.read(store, batch.select(*INSTALMENT_KEY))

        def union_stored_times(df: DataFrame, time_column: str) -> DataFrame:
            stored_times = existing_recoveries.select(*INSTALMENT_KEY, time_column)
            return df.select(*INSTALMENT_KEY, "event_time").union(stored_times)

        all_notices = union_stored_times(batch.filter(is_notice), "notice_time")
        notices = store.write(
            "notices_in_batch", get_earliest_times(all_notices, "notice_time")
        )
        payments = union_stored_times(recent, "recovered_time")
        matched = skew_aware_join(
            payments, notices, INSTALMENT_KEY, row_id="event_time", probe=recent
        )
        recovered = get_earliest_times(matched.filter(is_in_window), "recovered_time")
        RECOVERIES.add(store, notices.join(recovered, list(INSTALMENT_KEY), "left"))

    return start_streaming_job(feed, target, process_batch, interval)


def read_miss_recoveries(spark: SparkSession, root: str) -> DataFrame:
    """Return instalments with an unpaid notice. ``recovered_time`` is null if no payment matches."""
    return RECOVERIES.read(TableStore(spark, root))


def start_silent_loans(
    events: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Track each loan's last event time and closed gaps longer than ``INACTIVITY_THRESHOLD_DAYS``.

    Events are bucketed into periods of that length. No such gap fits inside one period, so only
    its first and last event times are needed. Each batch recomputes gaps only for its own loans.
    """
    period = floor(unix_date(utc_day("event_time")) / INACTIVITY_THRESHOLD_DAYS).alias(
        "period"
    )
    time_bounds = (
        F.min("event_time").alias("first_heard"),
        F.max("event_time").alias("last_heard"),
    )
    next_event_time = lead("first_heard").over(
        Window.partitionBy("loan_id").orderBy("period")
    )
    gap = struct(col("last_heard").alias("silent_since"), "resumed_at")
    exceeds_threshold = more_than_days_apart(
        "last_heard", "resumed_at", INACTIVITY_THRESHOLD_DAYS
    )
    closed_gaps = collect_list(when(exceeds_threshold, gap)).alias("ended")
    watermark_columns = (lit(0).alias("feed"), F.max("event_time").alias("latest"))

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        FEED_HIGH_WATERMARK.add(store, batch.select(*watermark_columns))
        has_history = ACTIVITY.name in store
        periods = (
            batch.dropna(subset="loan_id").groupBy("loan_id", period).agg(*time_bounds)
        )
        updates = ACTIVITY.add(store, periods)
        activity = (
            ACTIVITY.read(store, updates.select("loan_id")) if has_history else updates
        )
        by_loan = activity.withColumn("resumed_at", next_event_time).groupBy("loan_id")
        INACTIVITY_GAPS.add(
            store, by_loan.agg(F.max("last_heard").alias("last_heard"), closed_gaps)
        )

    return start_streaming_job(events, target, process_batch, interval)


def read_silent_loans(spark: SparkSession, root: str) -> DataFrame:
    """Return gaps longer than ``INACTIVITY_THRESHOLD_DAYS``. Open gaps have a null ``resumed_at``."""
    store = TableStore(spark, root)
    loans = INACTIVITY_GAPS.read(store)
    watermark = FEED_HIGH_WATERMARK.read(store).agg(F.max("latest")).scalar()
    open_gaps = loans.filter(
        more_than_days_apart("last_heard", watermark, INACTIVITY_THRESHOLD_DAYS)
    )
    return loans.select("loan_id", inline("ended")).union(
        open_gaps.select("loan_id", "last_heard", lit(None))
    )
