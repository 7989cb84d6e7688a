"""Strict casts for raw input values. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

# Matches an entire yyyy-MM-dd string, excluding year 0000.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The smallest double above the 64-bit integer range. A plain cast would accept it as the max long.
LONG_OVERFLOW_BOUND = float(2**63)


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a raw input value to its type in the book's schema.

    Strings convert to dates only if they are valid dates in exact ``yyyy-MM-dd`` format.
    Floating-point values are truncated toward zero for integral types. For decimal types, their
    shortest decimal representation is rounded half away from zero. NaN, infinity and overflow
    return null.
    """
    if source_type == target_type:
        return value
    converted = value.try_cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        return when(value.rlike(ISO_DATE_PATTERN), converted)
    if isinstance(source_type, DoubleType) and isinstance(target_type, IntegralType):
        return when(value < LONG_OVERFLOW_BOUND, converted)
    return converted
