"""Key lookups on large Parquet tables without a full scan.

Parquet stores min/max statistics for each page. When a table is sorted by key and written with
small pages, range predicates on that key skip the pages that can't contain a match.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebook.plans.workspace import materialize_as_parquet

PAGE_ROWS = 1_024
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": PAGE_ROWS}

# Above this many keys nearly every page is read anyway, so skip pruning and rely on the join.
MAX_KEYS = 100_000
MAX_RANGES = 128


def prune_by_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to ranges covering the integer ``key`` values in ``keys_df``.

    The result may include non-matching rows.
    """
    distinct_keys = (
        keys_df.select(key).dropna().distinct().limit(MAX_KEYS + 1).toArrow()[key]
    )
    if len(distinct_keys) > MAX_KEYS:
        return rows
    if not len(distinct_keys):
        return rows.filter(lit(False))
    sorted_keys = np.sort(distinct_keys.to_numpy())
    widest_gap_indices = np.argsort(-np.diff(sorted_keys.astype(float)))[
        : MAX_RANGES - 1
    ]
    key_ranges = np.split(sorted_keys, np.sort(widest_gap_indices) + 1)
    return rows.filter(
        " OR ".join(f"{key} >= {r[0]} AND {key} <= {r[-1]}" for r in key_ranges)
    )


class SortedLookupTable:
    """A static lookup table shared across batches. A sorted copy is written on the second join."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._rows, self._key, self._uses = rows, key, 0

    def join(self, batch_df: DataFrame) -> DataFrame:
        """Inner join ``batch_df`` to the lookup table on its key."""
        self._uses += 1
        if self._uses == 1:
            return batch_df.join(self._rows, self._key)
        if self._uses == 2:
            sorted_df = self._rows.repartitionByRange(self._key).sortWithinPartitions(
                self._key
            )
            self._rows = materialize_as_parquet(
                sorted_df, "keyed-copy", **SMALL_PAGE_OPTIONS
            )
        return batch_df.join(prune_by_keys(self._rows, self._key, batch_df), self._key)
