"""Merge a raw extract into an existing loan book."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when

from duebook.functions.numbers import sum_money
from duebook.jobs.load import quarantine_table_name, validate_and_store_records
from duebook.sources.store import FILE_NAME_COLUMN, TableStore, in_files
from duebook.sources.tables import BOOK_TABLES, Book, BookTable

# Compaction thresholds: a table with more parts or excluded files than this is fully rewritten.
MAX_PARTS = 200
MAX_LEFT_OUT_FILES = 20_000


def merge_extract(extract: Book, target: str, seed: Book | None = None) -> DataFrame:
    """Upsert an extract's valid rows by primary key into the book stored at ``target``.

    If the target has no book yet, the merge starts from ``seed``, which is not modified. Records are
    validated as in a load, except that foreign keys may also reference existing rows in the book.
    The merge is idempotent, deletes nothing and commits all tables atomically.

    Overwritten rows are retained in ``replaced_<table>`` until the next merge.
    Returns inserted, updated, unchanged and rejected row counts and control totals for each table.
    """
    store = TableStore(extract.loans.sparkSession, target)
    seed_tables = dict(seed.tables()) if seed else {}
    for table, staged_df in extract.tables():
        parent_df = store.read(table.parent.name) if table.parent else None
        incoming_df = validate_and_store_records(
            store, staged_df, table, _incoming_table_name(table), parent_df
        )
        keys_df = incoming_df.select(table.key)
        if table in seed_tables and table.name not in store:
            _rewrite_excluding_keys(
                store, table, seed_tables[table], keys_df, table.name
            )
        else:
            _delete_rows_by_key(store, table, keys_df)
        store.extend(table.name, _incoming_table_name(table))
    store.commit()
    return reduce(
        DataFrame.unionByName, (_summarise_merge(store, table) for table in BOOK_TABLES)
    )


def _delete_rows_by_key(
    store: TableStore, table: BookTable, keys_df: DataFrame
) -> None:
    """Delete rows with the given keys, rewriting only the affected files where worthwhile."""
    stored_df = store.read(table.name)
    files = _find_files_to_rewrite(store, table, keys_df)
    if files is None:
        _rewrite_excluding_keys(store, table, stored_df, keys_df, table.name)
        return
    retained_name = f"surviving_{table.name}"
    _rewrite_excluding_keys(
        store, table, stored_df.filter(in_files(files)), keys_df, retained_name
    )
    store.leave_out(table.name, files)
    store.extend(table.name, retained_name)


def _find_files_to_rewrite(
    store: TableStore, table: BookTable, keys_df: DataFrame
) -> list[str] | None:
    """Return the files containing the given keys, scanning only the key column.

    Returns None if a full rewrite is needed because over half of the table's files would be
    excluded or its manifest would grow too large.
    """
    if not 0 < len(store.parts(table.name)) < MAX_PARTS:
        return None
    stored_df = store.read(table.name)
    max_excluded_files = min(len(stored_df.inputFiles()) // 2, MAX_LEFT_OUT_FILES)
    file_limit = max_excluded_files - len(store.left_out(table.name))
    matched_df = stored_df.select(table.key, FILE_NAME_COLUMN).join(
        keys_df, table.key, "left_semi"
    )
    files = [
        name for (name,) in matched_df.drop(table.key).distinct().take(file_limit + 1)
    ]
    return files if len(files) <= file_limit else None


def _rewrite_excluding_keys(
    store: TableStore,
    table: BookTable,
    df: DataFrame,
    keys_df: DataFrame,
    output_name: str,
) -> None:
    """Write rows with the given keys to ``replaced_<table>`` and the rest to ``output_name``.

    For a small extract, Spark broadcasts the keys, which avoids shuffling the table.
    """
    replaced_name = _replaced_table_name(table)
    routed_df = df.join(
        keys_df.withColumn("_destination", lit(replaced_name)), table.key, "left"
    )
    store.write_routed(
        routed_df.fillna({"_destination": output_name}),
        "_destination",
        {output_name: table.columns, replaced_name: table.columns},
    )


def _incoming_table_name(table: BookTable) -> str:
    return f"incoming_{table.name}"


def _replaced_table_name(table: BookTable) -> str:
    return f"replaced_{table.name}"


def _summarise_merge(store: TableStore, table: BookTable) -> DataFrame:
    def read_as_struct(name: str, alias: str) -> DataFrame:
        return store.read(name).select(table.key, struct(*table.columns).alias(alias))

    comparison_df = read_as_struct(_incoming_table_name(table), "new").join(
        read_as_struct(_replaced_table_name(table), "old"), table.key, "left"
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    metrics_df = (
        store.read(table.name)
        .select(lit("row_count").alias("fact"), table.amount)
        .union(comparison_df.select(change_type, lit(None)))
        .union(
            store.read(quarantine_table_name(table)).select(lit("rejected"), lit(None))
        )
    )
    count_metrics = ("inserted", "updated", "unchanged", "rejected", "row_count")
    return metrics_df.select(
        lit(table.name).alias("table_name"),
        *(count_if(col("fact") == metric).alias(metric) for metric in count_metrics),
        sum_money(table.amount).alias("amount_total"),
    )
