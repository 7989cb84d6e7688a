"""Helpers for counting violations of multiple rules in a single pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, inline, lit, struct


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per ``rule``, counting the rows that match its condition as ``violations``."""
    counts = (
        struct(lit(rule).alias("rule"), count_if(condition).alias("violations"))
        for rule, condition in rules.items()
    )
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def with_table_name(table_name: str, violations: DataFrame) -> DataFrame:
    """Prepend a ``table_name`` column that identifies the audited table."""
    return violations.select(lit(table_name).alias("table_name"), "*")
