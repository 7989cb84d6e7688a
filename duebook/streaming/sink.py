"""An exactly-once micro-batch sink whose write cost scales with the batch size."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from duebook.plans.keyed import SMALL_PAGE_OPTIONS, prune_by_keys
from duebook.plans.sizing import create_local_df
from duebook.sources.files import HadoopFolder
from duebook.sources.store import TableStore

# Size-tiered compaction: once this many parts of similar size accumulate, they are merged into one.
# A table of n batches then has O(log n) parts, and each row is rewritten O(log n) times.
MERGE_WIDTH = 8

CHECKPOINT_SUBDIR = "_checkpoint"

BatchHandler = Callable[[TableStore, DataFrame], None]


def start_streaming_job(
    feed: DataFrame, target: str, handler: BatchHandler, interval: str | None = None
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, committing its writes to the store at ``target``.

    A committed batch that Spark replays after a restart is detected by its batch ID and skipped.
    """
    spark = feed.sparkSession
    if "batch" in TableStore(spark, target).notes and not HadoopFolder(
        spark, target
    ).exists(CHECKPOINT_SUBDIR):
        raise RuntimeError(
            f"{target} has lost its checkpoint, so its batches can't be told apart"
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, target)
        last_id = store.notes.get("batch", -1)
        if batch_id not in (last_id, last_id + 1):
            raise RuntimeError(
                f"{target} holds batch {last_id}, but its checkpoint offers {batch_id}"
            )
        if batch_id > last_id:
            handler(store, batch)
            store.commit(batch=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = feed.writeStream.foreachBatch(process_batch_once).trigger(**trigger)
    return writer.option("checkpointLocation", f"{target}/{CHECKPOINT_SUBDIR}").start()


def latest(column: str) -> Column:
    """Return an aggregate that selects the most recently appended value of ``column``."""
    return max_by(column, "_addition")


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that appends batches without a full rewrite.

    Attributes:
        columns: The schema, as a DDL string.
        keys: Optional merge keys. Rows with the same key are merged when the table is read. Keys
            must be unique within each append.
        combine: The aggregate function for each non-key column. Defaults to ``latest``.
        sorted_by: The integer sort key used for lookups, if any.
    """

    name: str
    columns: str
    keys: tuple[str, ...] = ()
    combine: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    sorted_by: str | None = None

    def add(self, store: TableStore, rows: DataFrame) -> DataFrame:
        """Append rows, compact the table if needed, and return the appended rows as stored."""
        counter_key = f"{self.name} additions"
        append_count = store.notes[counter_key] = store.notes.get(counter_key, 0) + 1
        versioned = rows.select(
            *self._schema.names, lit(append_count).alias("_addition")
        )
        appended = self._write(store, versioned, keep=store.parts(self.name))
        while append_count % MERGE_WIDTH == 0:
            parts = store.parts(self.name)
            merged = self._combined(store.read(self.name, parts[-MERGE_WIDTH:]))
            merged = (
                merged.repartitionByRange(self.sorted_by) if self.sorted_by else merged
            )
            self._write(store, merged, keep=parts[:-MERGE_WIDTH])
            append_count //= MERGE_WIDTH
        return appended.drop("_addition")

    def read(
        self, store: TableStore, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally semi-joined to ``lookup_keys`` on all of its columns.

        ``lookup_keys`` must include ``sorted_by``. Only pages that may contain its values are read.
        """
        if self.name not in store:
            return create_local_df(store.spark, [], self._schema)
        rows = store.read(self.name)
        if lookup_keys is not None:
            rows = prune_by_keys(rows, self.sorted_by, lookup_keys)
            rows = rows.join(lookup_keys.distinct(), lookup_keys.columns, "left_semi")
        if len(store.parts(self.name)) > 1:
            rows = self._combined(rows)
        return rows.select(*self._schema.names)

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def _write(self, store: TableStore, rows: DataFrame, keep: list[str]) -> DataFrame:
        if self.sorted_by is None:
            return store.write(self.name, rows, keep)
        sorted_rows = rows.sortWithinPartitions(self.sorted_by)
        return store.write(self.name, sorted_rows, keep, **SMALL_PAGE_OPTIONS)

    def _combined(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        value_columns = (name for name in rows.columns if name not in self.keys)
        return rows.groupBy(*self.keys).agg(
            *(
                self.combine.get(name, latest)(name).alias(name)
                for name in value_columns
            )
        )
