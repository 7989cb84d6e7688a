"""Test that streaming results are independent of arrival order, batch size, stops and restarts."""

from __future__ import annotations

import os
import time
from contextlib import AbstractContextManager
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from duebook import DataFolder
from duebook.jobs.load import load_book
from duebook.plans.keyed import PAGE_ROWS, prune_by_keys
from duebook.plans.sizing import create_local_df
from duebook.registry import get_area_queries, get_reference_sql
from duebook.sources.folder import write_book
from duebook.sources.store import TableStore
from duebook.sources.tables import CUSTOMERS, LOANS, PAYMENT_EVENTS, PAYMENTS, Table
from duebook.streaming import instalments, queries, sink
from tests.builders import (
    FEED_START,
    create_arrow_table,
    event,
    loan,
    read_rows,
    write_tables,
)
from tests.support import assert_matches_sql, to_tuples

STREAMING_JOBS = get_area_queries("streaming")
SOURCE_TABLES = (PAYMENT_EVENTS, PAYMENTS, LOANS.staged)


def write_source_file(source_dir: str, table: Table, rows: list[dict]) -> None:
    """Add a source file, with an mtime 30 days before the previous one to simulate a backfill."""
    table_dir = Path(source_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir.with_suffix(".draft")
    pq.write_table(create_arrow_table(table, rows), temp_path)
    os.utime(
        temp_path, (0, time.time() - timedelta(days=30 * file_index).total_seconds())
    )
    temp_path.rename(table_dir / f"{file_index}.parquet")


def crash_on_commit(after_commit: bool) -> AbstractContextManager:
    """Simulate a job failure immediately before or after a micro-batch commit."""
    original_commit = TableStore.commit

    def failing_commit(store: TableStore, **metadata: object) -> None:
        if after_commit or "batch" not in metadata:
            original_commit(store, **metadata)
        if "batch" in metadata:
            raise InterruptedError

    return patch.object(TableStore, "commit", failing_commit)


@pytest.fixture
def feed(tmp_path) -> str:
    return str(tmp_path / "feed")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_batch_result_after_out_of_order_data_and_crashes(
    spark, awkward_dir, feed, target, name
):
    write_tables(
        Path(feed),
        {table: read_rows(awkward_dir, table) for table in (CUSTOMERS, LOANS)},
    )
    for batch_id, crash in enumerate(
        [crash_on_commit(after_commit=True), crash_on_commit(after_commit=False), None]
    ):
        for table in SOURCE_TABLES:
            write_source_file(feed, table, read_rows(awkward_dir, table)[batch_id::3])
        if crash:
            with crash, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                STREAMING_JOBS[name](spark, feed, target)
    assert_matches_sql(
        STREAMING_JOBS[name](spark, feed, target), awkward_dir, get_reference_sql(name)
    )
    assert TableStore(spark, target).notes["batch"] == 2


def test_streaming_from_stored_book_matches_source_files(
    spark, awkward_dir, feed, target
):
    write_book(DataFolder(spark, awkward_dir).book, feed)
    alerts_df = queries.stream_early_warning(spark, feed, target)
    assert_matches_sql(
        alerts_df, awkward_dir, get_reference_sql("stream_early_warning")
    )


def test_streaming_from_compacted_book_reads_only_current_rows(
    spark, awkward_dir, feed, target
):
    load_book(spark, awkward_dir, feed)
    store = TableStore(spark, feed)
    compacted_df = store.write(
        PAYMENTS.name, store.read(PAYMENTS.name), store.parts(PAYMENTS.name)
    )
    store.leave_out(
        PAYMENTS.name, [Path(file).name for file in compacted_df.inputFiles()]
    )
    store.commit()
    data, streamed_rows = DataFolder(spark, feed), []
    query = sink.start_streaming_job(
        data.stream(PAYMENTS),
        target,
        lambda _, batch_df: streamed_rows.extend(to_tuples(batch_df)),
    )
    query.awaitTermination()
    assert sorted(streamed_rows) == sorted(to_tuples(data.payments)) != []


@pytest.mark.parametrize("history", [100_000, 1_000_000])
def test_lookup_scans_at_most_one_page_per_key_regardless_of_table_size(
    spark, target, history
):
    table = sink.IncrementalTable("t", "id long", sorted_by="id")
    store = TableStore(spark, target)
    table.add(store, spark.range(history))
    matched_df = prune_by_keys(
        table.read(store), "id", spark.range(7, history, history // 5)
    )
    assert len(matched_df.collect()) == 5
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 5 * PAGE_ROWS


def test_processes_backlog_in_micro_batches_and_compacts_parts(
    spark, awkward_dir, feed, target
):
    num_batches = sink.MERGE_WIDTH + 1
    for batch_id in range(num_batches):
        write_source_file(
            feed,
            PAYMENT_EVENTS,
            read_rows(awkward_dir, PAYMENT_EVENTS)[batch_id::num_batches],
        )
    events_df = DataFolder(spark, feed).stream(PAYMENT_EVENTS, batch_bytes=1)
    instalments.start_missed_streak(events_df, target).awaitTermination()
    streaks_df = instalments.read_missed_streaks(spark, target)
    assert_matches_sql(
        streaks_df, awkward_dir, get_reference_sql("stream_missed_streak")
    )
    assert len(TableStore(spark, target).parts(instalments.STREAKS.name)) == 2


def test_running_job_emits_and_retracts_alerts(spark, feed, target):
    write_source_file(
        feed,
        PAYMENT_EVENTS,
        [event(1, 5, paid=False), event(2, 35, month=2, paid=False)],
    )
    events_df = DataFolder(spark, feed).stream(PAYMENT_EVENTS)
    query = instalments.start_missed_alerts(
        events_df, target, interval="100 milliseconds"
    )

    def ingest_and_get_alerts(*new_events: dict) -> list[tuple]:
        write_source_file(feed, PAYMENT_EVENTS, list(new_events))
        query.processAllAvailable()
        return to_tuples(instalments.read_missed_alerts(spark, target))

    try:
        assert ingest_and_get_alerts(event(3, 4)) == [(1, 2, 2)]
        assert ingest_and_get_alerts(event(4, 5)) == []
    finally:
        query.stop()


def test_category_defaults_use_existing_loans_when_stream_is_empty(spark, feed, target):
    write_tables(Path(feed), {LOANS: [loan(1), loan(2, status="Defaulted")]})
    Path(feed, "staged_loans.parquet").mkdir()
    assert to_tuples(queries.stream_category_defaults(spark, feed, target)) == [
        ("Personal", 2, 1, 50)
    ]


def test_late_arriving_miss_event_matches_previously_ingested_payment(
    spark, feed, target
):
    def ingest_and_get_recovery_days(*new_events: dict) -> list[int]:
        write_source_file(feed, PAYMENT_EVENTS, list(new_events))
        ((_, _, *timestamps),) = to_tuples(
            queries.stream_miss_recovery(spark, feed, target)
        )
        return [(timestamp - FEED_START).days for timestamp in timestamps if timestamp]

    assert ingest_and_get_recovery_days(
        event(1, 40), event(2, 50, paid=False), event(3, 80)
    ) == [50, 80]
    assert ingest_and_get_recovery_days(event(4, 200)) == [50, 80]
    assert ingest_and_get_recovery_days(event(5, 35, paid=False)) == [35, 40]
    assert ingest_and_get_recovery_days(event(6, 9, paid=False)) == [9]


def test_late_arriving_event_retracts_inactivity_gap(spark, feed, target):
    write_source_file(feed, PAYMENT_EVENTS, [event(1, 0), event(2, 100)])
    expected_gap = (1, FEED_START, FEED_START + timedelta(days=100))
    assert to_tuples(queries.stream_silent_loans(spark, feed, target)) == [expected_gap]
    write_source_file(feed, PAYMENT_EVENTS, [event(3, 50)])
    assert to_tuples(queries.stream_silent_loans(spark, feed, target)) == []


def test_job_fails_when_existing_target_has_no_checkpoint(spark, feed, target):
    write_source_file(feed, PAYMENT_EVENTS, [event(1, 0)])
    TableStore(spark, target).commit(batch=0)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        queries.stream_instalment_ledger(spark, feed, target)


def test_job_fails_when_target_batch_id_does_not_match_checkpoint(spark, feed, target):
    write_source_file(feed, PAYMENT_EVENTS, [event(1, 0)])
    queries.stream_instalment_ledger(spark, feed, target)
    TableStore(spark, target).commit(batch=7)
    write_source_file(feed, PAYMENT_EVENTS, [event(2, 0)])
    with pytest.raises(StreamingQueryException, match="holds batch 7"):
        queries.stream_instalment_ledger(spark, feed, target)


def test_compaction_preserves_table_contents(spark, target, monkeypatch):
    monkeypatch.setattr(sink, "MERGE_WIDTH", 2)
    table = sink.IncrementalTable(
        "t", "key int, total long, last int", ("key",), {"total": F.sum}
    )
    store, part_counts = TableStore(spark, target), []
    for batch_id in range(5):
        table.add(
            store,
            create_local_df(spark, [(batch_id % 2, 10, -batch_id)], table.columns),
        )
        part_counts.append(len(store.parts("t")))
    assert part_counts == [1, 1, 2, 1, 2]
    assert sorted(to_tuples(table.read(store))) == [(0, 30, -4), (1, 20, -3)]
