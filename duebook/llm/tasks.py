"""Run Python functions on Arrow batches inside Spark tasks, with bounded memory use."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.plans.workspace import new_scratch_path
from duebook.sources.files import HadoopFolder

# Vectorised code uses about 20x its input size in memory, and is fastest within the CPU cache.
CHUNK_BYTES = 2**19
OUTPUT_BATCH_ROWS = 1_024
ARCHIVE_NAME = "duebook-tasks.zip"

_SHIP_LIBRARY_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per Spark context.

    Skipped if the library was imported from an archive, as ``--py-files`` already distributed it.
    """
    package_root = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        if not package_root.is_dir() or any(
            path.endswith(ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_root.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_root.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = HadoopFolder(spark, new_scratch_path(spark, "library"))
        folder.create(ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.path(ARCHIVE_NAME))


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most ``size`` bytes plus its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def release_memory() -> None:
    """Return unused Arrow memory to the OS, so a reused worker doesn't retain it in later stages."""
    pa.default_memory_pool().release_unused()


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def add_computed_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    text_col: str,
    *other_cols: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text_col`` and any ``other_cols``.

    ``func`` receives the input columns as Arrow arrays, one chunk at a time, and returns one
    sequence per output column. The remaining columns never leave the JVM.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0])
        )
        combined = pa.concat_arrays(
            [record_batch(result, arrow_schema).to_struct_array() for result in results]
        )
        release_memory()
        return combined

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    udf_expr = arrow_udf(compute_batch, spark_schema).asNondeterministic()(
        col(text_col).cast("string"), *other_cols
    )
    result_col = unique_column_name(df, "result")
    output_cols = {name: col(result_col)[name] for name in spark_schema.names}
    return df.withColumn(result_col, udf_expr).withColumns(output_cols).drop(result_col)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each group's rows, sorted by ``order``, through ``func``.

    Unlike ``applyInArrow``, this puts many small groups in one Arrow batch, and keeps only as much
    of a group in memory as ``func`` retains.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), OUTPUT_BATCH_ROWS)
            for record in batch.slice(start, OUTPUT_BATCH_ROWS).to_pylist()
        )
        groups = groupby(records, lambda record: [record[key] for key in keys])
        results = (result for _, group in groups for result in func(group))
        while output_rows := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield record_batch(list(zip(*output_rows, strict=True)), arrow_schema)
        release_memory()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
