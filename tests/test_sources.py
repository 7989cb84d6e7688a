"""Tests for DataFolder reads, schema validation and TableStore commit guarantees."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import DecimalType, IntegerType

from duebook import DataFolder
from duebook.operators.audit.queries import typed_scan
from duebook.sources.folder import write_book
from duebook.sources.store import TableStore
from duebook.sources.tables import CUSTOMERS, LOANS, PAYMENT_EVENTS, PAYMENTS, Table
from tests.builders import (
    create_arrow_table,
    book,
    customer,
    history,
    ledger,
    loan,
    payment,
    staged,
    write_tables,
)
from tests.support import to_tuples


def test_string_dates_and_float_amounts_are_cast_to_schema(spark, tmp_path):
    raw_table = Table(LOANS.name, LOANS.staged.types)
    data_dir = write_tables(
        tmp_path / "odd [name]", {raw_table: [staged(LOANS, 1, loan(1))]}
    )
    loans_df = DataFolder(spark, data_dir).loans
    assert loans_df.schema == LOANS.schema
    assert to_tuples(loans_df) == [tuple(loan(1).values())]


def test_typed_scan_accepts_already_typed_extract(spark, tmp_path):
    typed_table = Table(
        PAYMENTS.staged_name, {**PAYMENTS.staged.types, **PAYMENTS.types}
    )
    (row,) = ledger(history(loan(1), "L5"))
    data_dir = write_tables(tmp_path, {typed_table: [{"record_no": 9, **row}]})
    assert to_tuples(typed_scan(spark, data_dir)) == [(9, *row.values(), 0)]


def test_typed_scan_casts_compatible_numeric_types(spark, tmp_path):
    types = {
        **PAYMENTS.staged.types,
        "loan_id": IntegerType(),
        "emi_amount": DecimalType(20, 3),
    }
    row = staged(PAYMENTS, 1, payment(loan(1), 1), emi_amount=Decimal("2.675"))
    typed_df = typed_scan(
        spark, write_tables(tmp_path, {Table(PAYMENTS.staged_name, types): [row]})
    )
    assert typed_df.select(PAYMENTS.columns).schema == PAYMENTS.schema
    assert to_tuples(typed_df.select("emi_amount", "bad_values")) == [
        (Decimal("2.68"), 0)
    ]


def test_stream_raises_on_missing_paid_date_column(spark, tmp_path):
    incomplete_table = create_arrow_table(PAYMENT_EVENTS, []).drop_columns("paid_date")
    pq.write_table(incomplete_table, tmp_path / "payment_events.parquet")
    with pytest.raises(ValueError, match="lacks the columns paid_date"):
        DataFolder(spark, str(tmp_path)).stream(PAYMENT_EVENTS)


def test_stream_raises_on_missing_source_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        DataFolder(spark, str(tmp_path)).stream(PAYMENT_EVENTS)


def test_typed_scan_raises_on_missing_column(spark, tmp_path):
    incomplete_table = create_arrow_table(PAYMENTS.staged, []).drop_columns("paid_date")
    pq.write_table(incomplete_table, tmp_path / "staged_payments.parquet")
    with pytest.raises(ValueError, match="lacks the columns paid_date"):
        typed_scan(spark, str(tmp_path))


def test_read_staged_raises_on_incompatible_column_type(spark, tmp_path):
    types = {**CUSTOMERS.staged.types, "age": CUSTOMERS.types["city"]}
    data_dir = write_tables(tmp_path, {Table(CUSTOMERS.staged_name, types): []})
    with pytest.raises(ValueError, match="age has the unexpected type string"):
        DataFolder(spark, data_dir).read_staged(CUSTOMERS)


def test_data_folder_reads_latest_stored_book(spark, portfolio, tmp_path):
    write_book(book(spark, [customer(77)]), str(tmp_path))
    write_book(portfolio, str(tmp_path))
    for stored_df, original_df in zip(
        DataFolder(spark, str(tmp_path)).book, portfolio, strict=True
    ):
        assert sorted(to_tuples(stored_df)) == to_tuples(original_df)


def test_readers_see_only_committed_tables(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    writer.write("numbers", spark.range(1))
    with pytest.raises(LookupError):
        TableStore(spark, str(tmp_path)).read("numbers")

    writer.commit(batch=1)
    earlier_reader = TableStore(spark, str(tmp_path))
    writer.write("numbers", spark.range(2))
    writer.save_progress("second try")
    assert TableStore(spark, str(tmp_path)).read("numbers").count() == 1

    writer.commit()
    later_reader = TableStore(spark, str(tmp_path))
    assert [
        store.read("numbers").count() for store in (earlier_reader, later_reader)
    ] == [1, 2]
    assert later_reader.notes == {"batch": 1}
    assert later_reader.obsolete_folders() == [
        writer.location(*earlier_reader.parts("numbers"))
    ]


def test_saved_progress_resumes_only_for_matching_job_id(spark, tmp_path):
    interrupted_writer = TableStore(spark, str(tmp_path))
    interrupted_writer.write("numbers", spark.range(1))
    interrupted_writer.save_progress("monday")
    assert TableStore(spark, str(tmp_path)).resume("tuesday") == set()
    assert TableStore(spark, str(tmp_path)).resume("monday") == {"numbers"}
    assert TableStore(spark, str(tmp_path)).obsolete_folders() == []


def test_concurrent_commit_fails_for_second_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
