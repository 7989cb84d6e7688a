"""Size limits for partitioning, broadcasting and collecting results."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPLIT_ROWS_SETTING = "spark.duebook.minPieceRows"
DEFAULT_SPLIT_ROWS = 100_000

TASK_ROWS_SETTING = "spark.duebook.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Approximate cap on the number of hot-key splits, regardless of table size. A table with one row
# per split is therefore a few megabytes, and safe to broadcast or to sort in one task.
MAX_SPLITS = 65_536


def get_rows_per_split(spark: SparkSession, row_count: int) -> int:
    """Return the maximum number of rows a task may receive for one key before the key is split."""
    min_rows = int(spark.conf.get(SPLIT_ROWS_SETTING, str(DEFAULT_SPLIT_ROWS)))
    return max(min_rows, math.ceil(row_count / MAX_SPLITS))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to sort or group ``row_count`` rows in fixed memory per task.

    Spark sizes tasks by compressed bytes, but narrow rows are over ten times larger in memory.
    """
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition, by ``keys`` if given, before a step that multiplies the row count.

    Spark sizes tasks by their input, so a few tasks would otherwise produce all the output. Small
    inputs get one partition per core, and others at least ``spark.sql.shuffle.partitions``.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    if not fits_broadcast(df):
        num_partitions = max(
            num_partitions,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
    return df.repartition(num_partitions, *keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def collect_bounded(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect a summary whose size doesn't grow with the data; raise if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows of {df.columns}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the plan, which needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
