"""Streaming jobs for the current state of each instalment and the derived per-loan metrics.

An instalment's state is its latest event, ordered by event time and then event ID. Taking the
maximum is idempotent and order-independent, so redeliveries and out-of-order events need no special
handling. It also leaves one row per loan and month, however many events a pooled account sends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.lending import miss_chance, miss_streak_delta
from duebook.operators.rules.records import classify_payments
from duebook.policy import (
    MIN_CLUSTER_MISSES,
    MISS_CLUSTER_MONTHS,
    STREAK_RULE,
    StreakRule,
)
from duebook.sources.store import TableStore
from duebook.streaming.sink import BatchHandler, IncrementalTable, start_streaming_job

INSTALMENT_KEY = ("loan_id", "month_number")

LEDGER = IncrementalTable(
    "instalment_ledger",
    """loan_id long, month_number int, standing struct<event_time: timestamp, event_id: long,
    due_date: date, emi_amount: decimal(12,2), paid_date: date>""",
    keys=INSTALMENT_KEY,
    combine={"standing": F.max},
    sorted_by="loan_id",
)
ALERTS = IncrementalTable(
    "missed_alerts",
    "loan_id long, worst_6mo_missed_count long, first_alert_month int",
    keys=("loan_id",),
)
STREAKS = IncrementalTable(
    "missed_streaks",
    "loan_id long, last_month int, current_streak long, next_miss_probability double",
    keys=("loan_id",),
)


def start_instalment_ledger(
    events: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest event for each instalment. An older event never replaces a newer one."""
    return start_streaming_job(events, target, _upsert_instalments, interval)


def read_instalment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest state of each instalment with its derived payment status."""
    latest_events = LEDGER.read(TableStore(spark, root)).select(
        *INSTALMENT_KEY, "standing.*"
    )
    return classify_payments(latest_events.drop("event_time"))


def start_missed_alerts(
    events: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain alerts for loans with at least two unpaid instalments in any six consecutive ones."""
    window = (
        Window.partitionBy("loan_id")
        .orderBy("month_number")
        .rowsBetween(1 - MISS_CLUSTER_MONTHS, 0)
    )
    alert_month = when(col("recent") >= MIN_CLUSTER_MISSES, col("month_number"))

    def compute_alerts(instalments: DataFrame) -> DataFrame:
        # Loans without an alert are written too, so that their rows clear any earlier alert.
        return (
            instalments.withColumn("recent", count_if("unpaid").over(window))
            .groupBy("loan_id")
            .agg(
                F.max("recent").alias("worst_6mo_missed_count"),
                F.min(alert_month).alias("first_alert_month"),
            )
        )

    return start_streaming_job(
        events, target, _per_loan_handler(ALERTS, compute_alerts), interval
    )


def read_missed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Return the currently active missed-payment alerts."""
    return ALERTS.read(TableStore(spark, root)).dropna(subset="first_alert_month")


def start_missed_streak(
    events: DataFrame,
    target: str,
    interval: str | None = None,
    rule: StreakRule = STREAK_RULE,
) -> StreamingQuery:
    """Maintain each loan's missed-payment streak and its next-miss probability under ``rule``."""
    streak_delta = miss_streak_delta(col("unpaid"))
    suffix_window = Window.partitionBy("loan_id").orderBy(desc("month_number"))

    def compute_streaks(instalments: DataFrame) -> DataFrame:
        # The final value of a running sum floored at zero is its maximum suffix sum, or zero.
        return (
            instalments.withColumn("stretch", F.sum(streak_delta).over(suffix_window))
            .groupBy("loan_id")
            .agg(
                F.max("month_number").alias("last_month"),
                greatest(F.max("stretch"), lit(0)).alias("current_streak"),
            )
            .withColumn(
                "next_miss_probability", miss_chance(col("current_streak"), rule)
            )
        )

    return start_streaming_job(
        events, target, _per_loan_handler(STREAKS, compute_streaks), interval
    )


def read_missed_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Return the current missed-payment streak of every loan seen in the feed."""
    return STREAKS.read(TableStore(spark, root))


def _upsert_instalments(store: TableStore, batch: DataFrame) -> DataFrame:
    event = struct("event_time", "event_id", "due_date", "emi_amount", "paid_date")
    by_instalment = batch.dropna(subset=INSTALMENT_KEY).groupBy(*INSTALMENT_KEY)
    return LEDGER.add(store, by_instalment.agg(F.max(event).alias("standing")))


def _per_loan_handler(
    table: IncrementalTable, compute_metrics: Callable[[DataFrame], DataFrame]
) -> BatchHandler:
    """Build a handler that updates the ledger and recomputes ``table`` for the batch's loans."""

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        has_history = LEDGER.name in store
        updates = _upsert_instalments(store, batch)
        instalments = (
            LEDGER.read(store, updates.select("loan_id")) if has_history else updates
        )
        is_unpaid = isnull("standing.paid_date").alias("unpaid")
        table.add(
            store, compute_metrics(instalments.select(*INSTALMENT_KEY, is_unpaid))
        )

    return process_batch
