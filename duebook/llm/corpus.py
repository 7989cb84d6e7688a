"""Helpers for reading, joining and splitting corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64

from duebook.sources.files import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or subfolder ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir.rstrip('/')}/{name}.parquet"))


def row_key() -> Column:
    """Return a document join key that handles null or duplicate ``doc_id`` values."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("hash"))


def held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
