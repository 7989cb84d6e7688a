"""A Parquet table store with atomic multi-table commits.

Overwriting Parquet in place exposes partial writes to readers and loses the old data if the job
fails. A store instead writes every change to a new subdirectory, and then adds one small manifest
listing the subdirectories (*parts*) that make up each table. Readers use the latest manifest::

    <root>/_commits/0000000002.json
    <root>/data/loans-5f1c.../part-*.parquet

Files are never overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from duebook.plans.sizing import create_local_df
from duebook.sources.files import HadoopFolder, escape_glob

# The hidden metadata column that holds each row's source file name.
FILE_NAME_COLUMN = "_metadata.file_name"


def in_files(file_names: Sequence[str]) -> Column:
    """Return a predicate on the source file name. Spark evaluates it before opening a file."""
    return col(FILE_NAME_COLUMN).isin(*file_names)


class TableStore:
    """The latest committed snapshot at ``root``, plus this instance's uncommitted changes.

    Attributes:
        notes: Commit metadata recorded by jobs, such as the last batch applied.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = HadoopFolder(spark, root)
        latest = self._folder.last_match("_commits/*.json")
        manifest = (
            json.loads(self._folder.read_text(f"_commits/{latest}")) if latest else {}
        )
        self._manifest = {
            "version": 0,
            "notes": {},
            "tables": {},
            "progress": {},
            **manifest,
        }
        self._changes: dict[str, dict] = {}
        self.notes: dict[str, Any] = dict(self._manifest["notes"])

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def root(self) -> str:
        """The store's root directory."""
        return self._folder.root

    @property
    def names(self) -> list[str]:
        """The names of all tables, sorted."""
        return sorted(self._tables)

    def parts(self, name: str) -> list[str]:
        """Return the subdirectories that make up a table, oldest first."""
        return list(self._tables[name]["parts"]) if name in self else []

    def left_out(self, name: str) -> list[str]:
        """Return the names of the logically deleted files in a table's parts."""
        return list(self._tables[name].get("left_out", []))

    def location(self, part: str) -> str:
        """Return the full path of a part."""
        return self._folder.path(f"data/{part}")

    def locations(self, name: str) -> list[str]:
        """Return the full paths of a table's parts."""
        return [self.location(part) for part in self.parts(name)]

    def read(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of a table, or of the given parts. Later changes don't affect it."""
        if name not in self:
            raise LookupError(f"No table {name} has been stored in {self.root}")
        schema = StructType.fromJson(self._tables[name]["schema"])
        parts = self.parts(name) if parts is None else parts
        if not parts:
            return create_local_df(self.spark, [], schema)
        paths = (escape_glob(self.location(part)) for part in parts)
        return self._current(name, self.spark.read.schema(schema).parquet(*paths))

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Read a table's current files as a stream."""
        parts = ",".join(self.parts(name)) or "no-parts"
        return self._current(
            name, reader.parquet(f"{escape_glob(self.root)}/data/{{{parts}}}")
        )

    def write(
        self, name: str, rows: DataFrame, keep: Sequence[str] = (), **options: object
    ) -> DataFrame:
        """Replace a table, retaining the parts in ``keep``, and return the new rows as stored."""
        part = f"{name}-{uuid.uuid4().hex}"
        rows.write.options(**options).parquet(self.location(part))
        entry = self._tables[name] if keep else {}
        self._changes[name] = {
            **entry,
            "schema": rows.schema.jsonValue(),
            "parts": [*keep, part],
        }
        return self.read(name, [part])

    def write_routed(
        self,
        rows: DataFrame,
        routing_column: str,
        table_columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Replace several tables in one pass. ``routing_column`` holds each row's target table.

        ``table_columns`` maps each table to the columns of ``rows`` in its schema.
        """
        output_dir = f"{next(iter(table_columns))}-{uuid.uuid4().hex}"
        writer = rows.withColumnRenamed(routing_column, "table").write.partitionBy(
            "table"
        )
        writer.parquet(self.location(output_dir))
        for name, columns in table_columns.items():
            part = f"{output_dir}/table={name}"
            self._changes[name] = {
                "schema": StructType(
                    [rows.schema[column] for column in columns]
                ).jsonValue(),
                "parts": [part] if self._folder.exists(f"data/{part}") else [],
            }

    def extend(self, name: str, source: str) -> None:
        """Append the table ``source``, which must have the same columns, without copying files."""
        self._changes[name] = {
            **self._tables[name],
            "parts": self.parts(name) + self.parts(source),
        }

    def leave_out(self, name: str, files: Sequence[str]) -> None:
        """Logically delete the named files from a table. The files remain in storage."""
        self._changes[name] = {
            **self._tables[name],
            "left_out": [*self.left_out(name), *files],
        }

    def drop(self, name: str) -> None:
        """Drop a table if it exists. Its files remain in storage."""
        self._changes[name] = {}

    def commit(self, **notes: Any) -> None:
        """Atomically publish all pending changes, with ``notes`` as commit metadata."""
        self.notes.update(notes)
        self._add_manifest(tables=self._tables, notes=dict(self.notes), progress={})
        self._changes = {}

    def save_progress(self, job_key: str) -> None:
        """Checkpoint pending changes under ``job_key`` for a restart, without publishing them."""
        self._add_manifest(progress={job_key: dict(self._changes)})

    def resume(self, job_key: str) -> set[str]:
        """Restore the changes checkpointed under ``job_key`` and return the changed table names."""
        self._changes.update(self._manifest["progress"].get(job_key, {}))
        return set(self._changes)

    def obsolete_manifests(self) -> list[str]:
        """Return the paths of all manifests except the latest, which is the only one read."""
        names = self._folder.matches("_commits/*.json")[:-1]
        return [self._folder.path(f"_commits/{name}") for name in names]

    def obsolete_folders(self) -> list[str]:
        """Return unreferenced data directories, for retention cleanup while no other job runs."""
        pending = (
            table
            for changes in self._manifest["progress"].values()
            for table in changes.values()
        )
        tables = (*self._tables.values(), *pending)
        used = {part.split("/")[0] for table in tables for part in table["parts"]}
        return [
            self.location(name)
            for name in self._folder.matches("data/*")
            if name not in used
        ]

    @property
    def _tables(self) -> dict[str, dict]:
        tables = {**self._manifest["tables"], **self._changes}
        return {name: table for name, table in tables.items() if table}

    def _current(self, name: str, rows: DataFrame) -> DataFrame:
        excluded_files = self.left_out(name)
        return rows.filter(~in_files(excluded_files)) if excluded_files else rows

    def _add_manifest(self, **entries: dict) -> None:
        version = self._manifest["version"] + 1
        manifest = {**self._manifest, **entries, "version": version}
        self._folder.create(
            f"_commits/{version:010d}.json", json.dumps(manifest).encode()
        )
        self._manifest = manifest
