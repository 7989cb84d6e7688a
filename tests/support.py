"""Test helpers for comparing Spark results with DuckDB and inspecting query plans."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.plans.sizing import SPLIT_ROWS_SETTING
from duebook.sources.tables import (
    BOOK_TABLES,
    BOOKINGS,
    LOAN_DEFAULTS,
    PAYMENT_EVENTS,
    RECOVERIES,
    SERVICE_CITIES,
)

# Force large-data code paths on small tables: split hot keys and disable automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    SPLIT_ROWS_SETTING: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ALL_TABLES = (
    *BOOK_TABLES,
    *(table.staged for table in BOOK_TABLES),
    BOOKINGS,
    PAYMENT_EVENTS,
    SERVICE_CITIES,
    LOAN_DEFAULTS,
    RECOVERIES,
)


def run_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, preserving order. Timestamps are in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows nulls first, ignoring float columns so rounding error cannot affect the order."""
    column_indices = range(len(rows[0])) if rows else []
    key_indices = [
        i for i in column_indices if not any(isinstance(row[i], float) for row in rows)
    ]
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in key_indices]
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], in_order: bool = False
) -> None:
    """Assert that both lists contain the same rows, comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    if not in_order:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert got == wanted or all(map(_same_value, got, wanted)), f"{got} != {wanted}"


def assert_matches_sql(
    df: DataFrame, data_dir: str | Path, sql: str, in_order: bool = False
) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected), in_order)


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDFs."""
    forbidden_operators = (
        r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
    )
    assert not re.findall(forbidden_operators, physical_plan(df))
