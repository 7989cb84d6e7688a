"""Type casting, record validation and constraint checks for raw extracts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from duebook.functions.numbers import zero_if_null
from duebook.functions.parsing import safe_cast
from duebook.operators.audit.violations import count_violations, with_table_name
from duebook.plans.joins import skew_aware_join
from duebook.sources.tables import Book, BookTable

MISSING_VALUE = "missing_value"
BAD_VALUE = "bad_value"
SUPERSEDED = "superseded"
ORPHAN = "orphan"


def typed_scan(staged: DataFrame, table: BookTable) -> DataFrame:
    """Cast records to the table's schema and deduplicate. ``bad_values`` counts failed casts."""
    return _cast_to_schema(staged, table).drop("raw").distinct()


def validate_records(
    staged: DataFrame, table: BookTable, parent_df: DataFrame | None
) -> DataFrame:
    """Cast and deduplicate records, adding the first rejection ``reason``, or null if valid.

    The reasons are, in order: a missing required value, a failed cast, a newer valid record with
    the same primary key, and a foreign key with no match in ``parent_df``. Rejected records keep
    their original values in the ``raw`` struct.

    The latest record per key is found by aggregation and joined back on its unique record number,
    which avoids skew from frequently updated keys or large numbers of null keys.
    """
    is_incomplete = reduce(or_, (isnull(f"raw.{name}") for name in table.required))
    reason = when(is_incomplete, MISSING_VALUE).when(col("bad_values") > 0, BAD_VALUE)
    latest_records = (
        _cast_to_schema(staged, table)
        .filter(reason.isNull())
        .groupBy(table.key)
        .agg(F.max("record_no").alias("record_no"))
        .select("record_no", lit(True).alias("_newest"))
    )
    # To limit shuffle size, carry raw copies only of the columns whose type changes.
    cast_cols = [
        name
        for name in table.columns
        if staged.schema[name].dataType != table.types[name]
    ]
    records = (
        _cast_to_schema(staged.dropDuplicates(["record_no"]), table)
        .withColumns(
            {"_flaw": reason, **{f"_{name}": col("raw")[name] for name in cast_cols}}
        )
        .drop("raw")
        .join(latest_records, "record_no", "left")
    )
    reason = when(isnotnull("_flaw"), col("_flaw")).when(isnull("_newest"), SUPERSEDED)
    if table.parent is not None:
        foreign_key = table.parent.key
        parent_keys = parent_df.select(foreign_key, lit(True).alias("_has_parent"))
        records = skew_aware_join(
            records,
            parent_keys,
            [foreign_key],
            "left",
            row_id="record_no",
            probe=staged,
        )
        reason = reason.when(isnull("_has_parent"), ORPHAN)

    raw_cols = (
        col(f"_{name}" if name in cast_cols else name).alias(name)
        for name in table.columns
    )
    raw = when(isnotnull("reason"), struct(*raw_cols)).alias("raw")
    return records.withColumn("reason", reason).select(
        *table.columns, "record_no", "reason", raw
    )


def constraint_violations(extract: Book) -> DataFrame:
    """Count the distinct records in each staged table that violate each schema constraint.

    ``not_null:<column>`` counts nulls, ``primary_key`` counts records beyond the first per key, and
    ``foreign_key`` counts records with no staged parent. The rules are evaluated independently.
    """
    return _audit_constraints(extract, staged=True)


def book_constraint_violations(book: Book) -> DataFrame:
    """Run the ``constraint_violations`` checks on a typed book, as Parquet doesn't enforce keys."""
    return _audit_constraints(book, staged=False)


def _audit_constraints(book: Book, staged: bool) -> DataFrame:
    tables = dict(book.tables())
    audits = (
        with_table_name(
            table.staged_name if staged else table.name,
            _count_constraint_violations(df, table, tables.get(table.parent), staged),
        )
        for table, df in tables.items()
    )
    return reduce(DataFrame.unionByName, audits)


def _count_constraint_violations(
    df: DataFrame, table: BookTable, parent_df: DataFrame | None, staged: bool
) -> DataFrame:
    def filter_records(condition: Column, *columns: str) -> DataFrame:
        """Filter rows and, if staged, deduplicate them, pruning columns before the shuffle."""
        filtered = df.filter(condition)
        return filtered.select("record_no", *columns).distinct() if staged else filtered

    def count_by(column: str) -> DataFrame:
        return filter_records(isnotnull(column), column).groupBy(column).count()

    def sum_violations(counts: DataFrame, rule: str, violations: Column) -> DataFrame:
        return counts.select(lit(rule), zero_if_null(F.sum(violations)))

    null_rules = {f"not_null:{name}": isnull(name) for name in table.required}
    audit = count_violations(
        filter_records(reduce(or_, null_rules.values()), *table.required), null_rules
    )
    audit = audit.union(
        sum_violations(count_by(table.key), "primary_key", col("count") - 1)
    )
    if table.parent is None:
        return audit
    foreign_key = table.parent.key
    orphans = count_by(foreign_key).join(
        parent_df.select(foreign_key).distinct(), foreign_key, "left_anti"
    )
    return audit.union(sum_violations(orphans, "foreign_key", col("count")))


def _cast_to_schema(staged: DataFrame, table: BookTable) -> DataFrame:
    """Cast to the table's schema, with a failure count in ``bad_values`` and inputs in ``raw``."""
    table.staged.require_columns(staged)
    source_types = {name: staged.schema[name].dataType for name in table.columns}
    cast_exprs = (
        safe_cast(col(name), source_type, table.types[name]).alias(name)
        for name, source_type in source_types.items()
    )
    typed = staged.select("record_no", *cast_exprs, struct(*table.columns).alias("raw"))
    cast_failures = (
        (isnotnull(f"raw.{name}") & isnull(name)).cast("int")
        for name, source_type in source_types.items()
        if source_type != table.types[name]
    )
    return typed.withColumn("bad_values", sum(cast_failures, lit(0)))
