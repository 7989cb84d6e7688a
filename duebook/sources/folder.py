"""Read the lender's tables from a directory, enforcing their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import NumericType

from duebook.plans.sizing import create_local_df
from duebook.sources.files import HadoopFolder, escape_glob
from duebook.sources.store import TableStore, in_files
from duebook.sources.tables import (
    BOOK_TABLES,
    BOOKINGS,
    CUSTOMERS,
    LOAN_DEFAULTS,
    LOANS,
    PAYMENT_EVENTS,
    PAYMENTS,
    RECOVERIES,
    SERVICE_CITIES,
    Book,
    BookTable,
    Table,
)

# Cap the micro-batch size, so that a failure during a backlog loses only one batch of work.
MAX_BATCH_BYTES = 256 * 2**30

# By default a stream skips files over a week older than its newest, which would drop backfills.
UNLIMITED_FILE_AGE = "365000d"


class DataFolder:
    """Reads tables from a directory of ``<name>.parquet`` files or subdirectories, or a store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._store = TableStore(spark, root)

    @cached_property
    def customers(self) -> DataFrame:
        """One row per borrower."""
        return self.read(CUSTOMERS)

    @cached_property
    def loans(self) -> DataFrame:
        """One row per loan."""
        return self.read(LOANS)

    @cached_property
    def payments(self) -> DataFrame:
        """The ledger: one row per posted instalment."""
        return self.read(PAYMENTS)

    @cached_property
    def bookings(self) -> DataFrame:
        """Loans that were agreed but not yet assigned an ID, priced or scheduled."""
        return self.read(BOOKINGS)

    @cached_property
    def events(self) -> DataFrame:
        """The payment events received so far, as a batch DataFrame."""
        return self.read(PAYMENT_EVENTS)

    @cached_property
    def service_cities(self) -> DataFrame:
        """The cities that the lender serves, with their sales zones."""
        return self.read(SERVICE_CITIES)

    @cached_property
    def defaults(self) -> DataFrame:
        """The date on which each loan was declared in default."""
        return self.read(LOAN_DEFAULTS)

    @cached_property
    def recoveries(self) -> DataFrame:
        """The amounts recovered after a default."""
        return self.read(RECOVERIES)

    @property
    def book(self) -> Book:
        """Customers, loans and payments, conformed to their declared schemas."""
        return Book(self.customers, self.loans, self.payments)

    @property
    def extract(self) -> Book:
        """The three staging tables, with their raw values."""
        return Book(*(self.read_staged(table) for table in BOOK_TABLES))

    def read(self, table: Table) -> DataFrame:
        """Read a table and conform it to its declared schema."""
        return table.conform(self._open(table))

    def read_staged(self, table: BookTable) -> DataFrame:
        """Read a raw extract table. Numbers may be any numeric type, and dates typed or strings."""
        staged = table.staged
        raw_df = self._open(staged)
        staged.require_columns(raw_df)
        for name, expected in staged.types.items():
            actual = raw_df.schema[name].dataType
            both_numeric = isinstance(actual, NumericType) and isinstance(
                expected, NumericType
            )
            if not both_numeric and actual not in (expected, table.types.get(name)):
                column = f"{staged.name}.{name}"
                raise ValueError(
                    f"{column} has the unexpected type {actual.simpleString()}"
                )
        return raw_df.select(*staged.columns)

    def stream(self, table: Table, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream a table's files as they arrive, regardless of file age.

        A table in a store is streamed from the snapshot committed when this instance was created.
        """
        try:
            table.require_columns(self._open(table))
        except AnalysisException as error:
            # A source directory that is still empty has no schema to validate.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        reader = self.spark.readStream.schema(table.schema)
        reader = reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
        )
        if table.name in self._store:
            return self._store.stream(table.name, reader)
        # Spark streams from a single file only if the path is a glob pattern, hence the braces.
        return reader.parquet(f"{escape_glob(self.root)}/{{{table.name}.parquet}}")

    def files(self, table: Table) -> DataFrame:
        """List each table file's ``path``, ``length`` and ``modificationTime``. Opens no files."""
        schema = "path string, length long, modificationTime timestamp"
        paths, excluded_files = [self._path(table)], []
        if table.name in self._store:
            paths = list(map(escape_glob, self._store.locations(table.name)))
            excluded_files = self._store.left_out(table.name)
        if not paths:
            return create_local_df(self.spark, [], schema)
        files_df = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        return files_df.filter(~in_files(excluded_files)).select(
            "path", "length", "modificationTime"
        )

    def read_files(self, table: Table, paths: Iterable[str]) -> DataFrame:
        """Read a subset of a table's ``files`` and conform the rows to its declared schema."""
        reader = self.spark.read.schema(self._open(table).schema)
        is_folder = HadoopFolder(self.spark, self.root).is_folder(
            f"{table.name}.parquet"
        )
        if is_folder and table.name not in self._store:
            # Set basePath to preserve the partition columns encoded in directory names.
            reader = reader.option("basePath", f"{self.root}/{table.name}.parquet")
        return table.conform(reader.parquet(*map(escape_glob, paths)))

    def fingerprint(self, tables: Iterable[Table]) -> str:
        """Return a fingerprint that changes whenever any table file does. Reads metadata only."""
        tables = list(tables)
        components = [
            part for table in tables for part in self._store.parts(table.name)
        ]
        paths = [self._path(table) for table in tables if table.name not in self._store]
        if paths:
            files_df = self.spark.read.load(
                paths, format="binaryFile", recursiveFileLookup=True
            )
            digest = bit_xor(xxhash64("path", "length", "modificationTime"))
            components.extend(files_df.agg(count("*"), digest).first())
        return " ".join(map(str, components))

    def _path(self, table: Table) -> str:
        return escape_glob(f"{self.root}/{table.name}.parquet")

    def _open(self, table: Table) -> DataFrame:
        if table.name in self._store:
            return self._store.read(table.name)
        return self.spark.read.parquet(self._path(table))


def write_book(book: Book, root: str) -> Book:
    """Atomically replace all tables of the book at ``root`` and return the stored book."""
    store = TableStore(book.loans.sparkSession, root)
    stored_dfs = [
        store.write(table.name, table.conform(df)) for table, df in book.tables()
    ]
    store.commit()
    return Book(*stored_dfs)
