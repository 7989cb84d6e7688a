"""Tests for batch job output, failure recovery and idempotency."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from duebook import DataFolder
from duebook.jobs import load, loan_stats, merge, origination
from duebook.registry import get_reference_sql
from duebook.sources.folder import write_book
from duebook.sources.store import TableStore
from duebook.sources.tables import BOOK_TABLES, BOOKINGS, CUSTOMERS, PAYMENTS
from tests.builders import (
    create_arrow_table,
    booking,
    customer,
    create_df,
    history,
    ledger,
    loan,
    staged,
    write_tables,
)
from tests.support import assert_matches_sql, to_tuples


@contextmanager
def watching_writes(fail_on: str | None = None) -> Iterator[list[str]]:
    """Record the names of written tables, raising InterruptedError on the `fail_on` table."""
    written_tables = []
    original_write = TableStore.write
    original_write_routed = TableStore.write_routed

    def record_write(name: str) -> None:
        if name == fail_on:
            raise InterruptedError(name)
        written_tables.append(name)

    def spy_write(store, name, *args, **kwargs):
        record_write(name)
        return original_write(store, name, *args, **kwargs)

    def spy_write_routed(store, df, destination, tables):
        record_write(next(iter(tables)))
        return original_write_routed(store, df, destination, tables)

    with patch.multiple(TableStore, write=spy_write, write_routed=spy_write_routed):
        yield written_tables


def write_extract(path, customers=(), loans=(), payments=()) -> str:
    tables = zip(BOOK_TABLES, (customers, loans, payments), strict=True)
    records = {
        table.staged: [
            staged(table, record_no, row) for record_no, row in enumerate(rows)
        ]
        for table, rows in tables
    }
    return write_tables(path, records)


def read_stored_keys(spark, root: str) -> list[list[int]]:
    return [
        sorted(row[0] for row in to_tuples(df)) for df in DataFolder(spark, root).book
    ]


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def first_extract(tmp_path) -> str:
    loans = [loan(1, 1, "Defaulted"), loan(2, 2)]
    payments = ledger(*(history(loan_row, "M") for loan_row in loans))
    return write_extract(
        tmp_path / "first", [customer(1), customer(2, age=None)], loans, payments
    )


def test_interrupted_load_preserves_previous_book(
    spark, first_extract, tmp_path, target
):
    second_extract = write_extract(tmp_path / "second", [customer(8)], [loan(9, 8)])
    load.load_book(spark, first_extract, target)
    with watching_writes(fail_on="emi_payments"), pytest.raises(InterruptedError):
        load.load_book(spark, second_extract, target)
    assert read_stored_keys(spark, target) == [[1], [1], [1]]

    rejected_rows = sorted(to_tuples(load.read_rejects(spark, target)))
    assert [row[2] for row in rejected_rows] == ["missing_value", "orphan", "orphan"]
    assert json.loads(rejected_rows[0][3]) == customer(2, age=None)

    load.load_book(spark, second_extract, target)
    assert read_stored_keys(spark, target) == [[8], [9], []]
    assert to_tuples(load.read_rejects(spark, target)) == []


def test_resume_reloads_changed_extract(spark, first_extract, tmp_path, target):
    load.load_book(spark, first_extract, target, resume=True)
    write_extract(tmp_path / "first", [customer(8)])
    load.load_book(spark, first_extract, target, resume=True)
    assert read_stored_keys(spark, target) == [[8], [], []]


def test_merge_is_retryable_and_idempotent(spark, portfolio, tmp_path, target):
    customers = [customer(1, city="Agra"), customer(6)]
    extract_dir = write_extract(
        tmp_path / "extract", customers, [loan(7, 5), loan(8, 6), loan(9, 99)]
    )
    extract = DataFolder(spark, extract_dir).extract
    with watching_writes(fail_on="emi_payments"), pytest.raises(InterruptedError):
        merge.merge_extract(extract, target, seed=portfolio)

    first_run, second_run = (
        to_tuples(merge.merge_extract(extract, target, portfolio)) for _ in range(2)
    )
    assert [row[1:6] for row in first_run] == [
        (1, 1, 0, 0, 6),
        (2, 0, 0, 1, 8),
        (0, 0, 0, 0, 32),
    ]
    assert [row[1:6] for row in second_run] == [
        (0, 0, 2, 0, 6),
        (0, 0, 2, 1, 8),
        (0, 0, 0, 0, 32),
    ]
    assert min(to_tuples(DataFolder(spark, target).customers)) == tuple(
        customers[0].values()
    )


def test_merge_rewrites_only_affected_files(spark, portfolio, tmp_path, target):
    customers_df = create_df(
        spark, CUSTOMERS, map(customer, range(40))
    ).repartitionByRange(4, "customer_id")
    write_book(portfolio._replace(customers=customers_df), target)
    (original_part,) = TableStore(spark, target).parts("customers")
    expected_cities = dict.fromkeys(range(40), "Pune")

    def upsert_city(city: str, *customer_ids: int) -> tuple[bool, int]:
        """Upsert customers with `city`. Return (original part still in use, excluded file count)."""
        extract_dir = write_extract(
            tmp_path / city,
            [customer(customer_id, city=city) for customer_id in customer_ids],
        )
        merge.merge_extract(DataFolder(spark, extract_dir).extract, target)
        expected_cities.update(dict.fromkeys(customer_ids, city))
        store = TableStore(spark, target)
        stored_df = store.read("customers").select("customer_id", "city")
        assert sorted(to_tuples(stored_df)) == sorted(expected_cities.items())
        assert store.read("emi_payments").count() == 32
        return original_part in store.parts("customers"), len(
            store.left_out("customers")
        )

    assert upsert_city("Agra", 0, 77) == (True, 1)
    assert upsert_city("Goa", 0, 1) == (True, 3)
    assert upsert_city("Kochi", *range(5, 40)) == (False, 0)


def test_stored_schedule_has_consecutive_ids(spark, awkward_dir, as_if_large, target):
    data = DataFolder(spark, awkward_dir)
    loans_df = origination.build_loan_book(
        data.bookings.repartition(3), data.customers, target
    )
    schedule_sql = f"""
        SELECT row_number() OVER (ORDER BY loan_id, month_number) AS emi_id, loan_id, month_number,
            disbursed_date + 30 * month_number AS due_date, emi_amount
        FROM (SELECT *, unnest(generate_series(1, instalments_due))::INT AS month_number
              FROM ({get_reference_sql("build_loan_book")}) JOIN loan_bookings USING (booking_id))"""
    store = TableStore(spark, target)
    assert_matches_sql(store.read(origination.SCHEDULE), awkward_dir, schedule_sql)
    assert (
        loans_df.count() + store.read(origination.REJECTED).count()
        == data.bookings.count()
    )


def test_build_loan_book_respects_as_of_date(spark, target):
    bookings_df = create_df(spark, BOOKINGS, [booking(1)])
    customers_df = create_df(spark, CUSTOMERS, [customer(1)])
    loans_df = origination.build_loan_book(
        bookings_df, customers_df, target, as_of=date(2024, 3, 1)
    )
    assert to_tuples(loans_df.select("loan_status", "instalments_due")) == [
        ("Active", 2)
    ]


def test_loan_stats_ingest_new_files_and_rebuild_on_modified_files(
    spark, tmp_path, target
):
    payments = ledger(history(loan(1), "L4 M O L8"))
    payments_dir = tmp_path / "book" / "emi_payments.parquet"
    payments_dir.mkdir(parents=True)

    def write_and_refresh(file_name: str, *rows: dict) -> list[tuple]:
        pq.write_table(create_arrow_table(PAYMENTS, rows), payments_dir / file_name)
        loan_stats.refresh_stats_from_ledger(
            DataFolder(spark, str(payments_dir.parent)), target, [date(2024, 3, 15)]
        )
        return to_tuples(loan_stats.read_loan_stats(spark, target))

    assert write_and_refresh("a 1%.parquet", payments[0], payments[2]) == [
        (1, 2, 0, 1, 4.0, None, "On-Time")
    ]
    with patch.object(loan_stats, "refresh_loan_stats", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            write_and_refresh("b.parquet", payments[3])
    assert write_and_refresh("late.parquet", payments[1]) == [
        (1, 4, 1, 2, 6.0, 2, "Late")
    ]
    assert write_and_refresh("b.parquet") == [(1, 3, 1, 1, 4.0, 2, "On-Time")]


def test_payment_batch_is_applied_exactly_once(spark, target):
    payments = ledger(history(loan(1), "L4 M O L8"))
    later_df = create_df(spark, PAYMENTS, payments[2:])
    earlier_df = create_df(spark, PAYMENTS, payments[:2])
    assert loan_stats.refresh_loan_stats(later_df, target, "a")
    with patch.object(TableStore, "commit", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            loan_stats.refresh_loan_stats(earlier_df, target, "b")
    assert loan_stats.refresh_loan_stats(earlier_df, target, "b")
    assert not loan_stats.refresh_loan_stats(later_df, target, "a")
    assert to_tuples(loan_stats.read_loan_stats(spark, target)) == [
        (1, 4, 1, 2, 6.0, 2, "Late")
    ]
