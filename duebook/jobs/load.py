"""Load a raw extract as a new book."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, to_json, when

from duebook.operators.audit.extract import validate_records
from duebook.operators.reports.summary import portfolio_summary
from duebook.sources.folder import DataFolder
from duebook.sources.store import TableStore
from duebook.sources.tables import BOOK_TABLES, BookTable


def quarantine_table_name(table: BookTable) -> str:
    """Return the name of the quarantine table for a book table's rejected records."""
    return f"rejected_{table.name}"


def validate_and_store_records(
    store: TableStore,
    staged: DataFrame,
    table: BookTable,
    output_name: str,
    parents: DataFrame | None,
) -> DataFrame:
    """Write a staged table's valid records to ``output_name`` and quarantine the rest.

    Returns the valid rows, read back from the store.
    """
    return _store_validated_records(
        store,
        validate_records(staged, table, parents),
        table,
        output_name,
        table.columns,
    )


def check_extract(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Validate the extract in ``source``, write its rejected records to ``target`` and return them.

    Only the keys of valid records are written, for foreign key checks on child tables.
    """
    store = TableStore(spark, target)
    parent_keys = None
    for table, staged in DataFolder(spark, source).extract.tables():
        validated = validate_records(staged, table, parent_keys)
        parent_keys = _store_validated_records(
            store, validated, table, f"acceptable_{table.name}", [table.key]
        )
    store.commit()
    return read_rejects(spark, target)


def load_book(
    spark: SparkSession, source: str, target: str, resume: bool = False
) -> DataFrame:
    """Overwrite the book at ``target`` with the extract in ``source`` and return a summary.

    The book and its quarantine tables are committed atomically; until then, readers see the
    previous load. With ``resume``, the load is skipped if it already completed for the same files.
    """
    data = DataFolder(spark, source)
    store = TableStore(spark, target)
    source_fingerprint = data.fingerprint(table.staged for table in BOOK_TABLES)

    def get_provenance() -> list:
        return [source_fingerprint, *(store.parts(table.name) for table in BOOK_TABLES)]

    if not resume or store.notes.get("loaded") != get_provenance():
        parents = None
        for table, staged in data.extract.tables():
            parents = validate_and_store_records(
                store, staged, table, table.name, parents
            )
        store.commit(loaded=get_provenance())
    return portfolio_summary(DataFolder(spark, target).book)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Read the records rejected by the last job at ``root``, with ``raw`` values as JSON."""
    store = TableStore(spark, root)
    rejected_dfs = (
        store.read(quarantine_table_name(table)).select(
            lit(table.staged_name).alias("table_name"),
            "record_no",
            "reason",
            to_json("raw", {"ignoreNullFields": "false"}).alias("raw"),
        )
        for table in BOOK_TABLES
    )
    return reduce(DataFrame.unionByName, rejected_dfs)


def _store_validated_records(
    store: TableStore,
    validated: DataFrame,
    table: BookTable,
    output_name: str,
    columns: list[str],
) -> DataFrame:
    quarantine_name = quarantine_table_name(table)
    quarantine_columns = ["record_no", "reason", "raw"]
    destination = (
        when(isnull("reason"), output_name)
        .otherwise(quarantine_name)
        .alias("_destination")
    )
    routed = validated.select(*columns, *quarantine_columns, destination)
    store.write_routed(
        routed,
        "_destination",
        {output_name: columns, quarantine_name: quarantine_columns},
    )
    return store.read(output_name)
