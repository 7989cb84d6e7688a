"""Exact window functions over ordered groups of any size.

A plain window sends a whole group to one task, which fails on skewed data, such as a pooled account
holding a third of the ledger, or when the group is the entire table. Here an oversized group is
range-partitioned into consecutive *slices*, and the window runs per slice. State from preceding
slices is supplied separately: a starting offset for running aggregates, or copies of the last few
rows for lag expressions. Groups of ordinary size are a single slice and avoid this overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from duebook.functions.numbers import zero_if_null
from duebook.plans.sizing import get_rows_per_split

SLICE_COLUMN = "_slice"
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class _SliceBoundaries:
    """The range boundaries at which oversized groups are split.

    ``table`` holds a sorted array per oversized group, with one entry for each slice after the
    first: ``start`` is its first row, and ``lead_in`` is a row early enough to cover its lookback.
    There are at most about ``MAX_SPLITS`` entries, so the table can always be broadcast.
    """

    table: DataFrame
    longest: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], max_lag: int
    ) -> _SliceBoundaries | None:
        """Use every nth sampled row of a group as a boundary; return None if no group is split."""
        spark, row_count = df.sparkSession, df.count()
        slice_size = get_rows_per_split(spark, row_count)
        stride = max(SAMPLES_PER_SLICE, 4 * max_lag)
        if row_count <= slice_size:
            return None
        window = Window.partitionBy(*keys).orderBy(*order_by)
        sort_key = struct(*order_by)
        overlap_start = lag(sort_key, max_lag).over(window)
        boundary = struct(sort_key.alias("start"), overlap_start.alias("lead_in"))
        boundaries = (
            df.select(*keys, *order_by)
            .sample(min(1.0, stride / slice_size), seed=0)
            .withColumns({"_seen": row_number().over(window) - 1, "_cut": boundary})
            .filter((col("_seen") > 0) & (col("_seen") % stride == 0))
            .groupBy(*keys)
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
            .toArrow()
        )
        max_boundaries = max(
            (len(group_bounds) for group_bounds in boundaries["_cuts"]), default=0
        )
        return (
            cls(spark.createDataFrame(boundaries), max_boundaries)
            if max_boundaries
            else None
        )

    def attach(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        """Join each row to its group's slice boundaries."""
        if keys:
            return df.join(broadcast(self.table), list(keys), how)
        return df.withColumn("_cuts", self.table.scalar())

    def locate(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign slices by binary search of the attached boundaries, one projection per step."""
        slice_id = col(SLICE_COLUMN)
        sort_key = struct(*order_by)
        df = df.withColumn(SLICE_COLUMN, lit(0))
        for bit in reversed(range(self.longest.bit_length())):
            in_upper_half = get("_cuts", slice_id + (2**bit - 1))["start"] <= sort_key
            df = df.withColumn(
                SLICE_COLUMN, slice_id + when(in_upper_half, 2**bit).otherwise(0)
            )
        next_bound = get("_cuts", slice_id)
        flags = {
            "_last_slice": next_bound.isNull(),
            "_leads_in": next_bound["lead_in"] <= sort_key,
        }
        return df.withColumns(flags).drop("_cuts")


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a total ordering within each group. Methods add columns to ``rows``.

    All methods share one shuffle and one sort of the rows. Expressions passed to them may refer to
    the original columns only.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _reach: int
    _cuts: _SliceBoundaries | None = None
    _cut_rows: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_lag: int = 1,
    ) -> OrderedGroups:
        """Slice ``df``, which is counted and sampled eagerly and so should be cheap to read.

        The ``order_by`` columns sort ascending and must be unique within a group. Without ``keys``
        the whole table is one group. ``max_lag`` is how many preceding rows ``look_back`` can read.
        """
        keys, order_by = tuple(keys), tuple(order_by)
        boundaries = _SliceBoundaries.find(df, keys, order_by, max_lag)
        if boundaries is None:
            single_slice_df = df.withColumns(
                {SLICE_COLUMN: lit(0), "_last_slice": lit(True)}
            )
            return cls(single_slice_df, keys, order_by, max_lag)
        all_groups_df = boundaries.locate(boundaries.attach(df, keys, "left"), order_by)
        split_groups_df = boundaries.locate(
            boundaries.attach(df, keys, "inner"), order_by
        )
        return cls(all_groups_df, keys, order_by, max_lag, boundaries, split_groups_df)

    @property
    def slice_keys(self) -> list[str]:
        """The partition columns; grouping by them needs no shuffle."""
        return [*self.keys, SLICE_COLUMN] if self._cuts else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def mark_ends(self) -> OrderedGroups:
        """Add ``is_first`` and ``is_last``, flagging the first and last row of each whole group."""
        is_slice_start = lag(lit(False), default=True).over(self.window)
        is_slice_end = lead(lit(False), default=True).over(self.window)
        flags = {
            "is_first": when(is_slice_start, col(SLICE_COLUMN)).eqNullSafe(0),
            "is_last": is_slice_end & col("_last_slice"),
        }
        return replace(self, rows=self.rows.withColumns(flags))

    def look_back(self, **columns: Column) -> OrderedGroups:
        """Add expressions over ``window`` that read up to ``max_lag`` prior rows. Call this first.

        The rows just before each slice are temporarily replicated into it for the computation.
        """
        if self._cuts is None:
            return replace(self, rows=self.rows.withColumns(columns))
        shifts = when(col("_leads_in"), lit([0, 1])).otherwise(lit([0]))
        padded_df = self.rows.withColumn("_lent", explode(shifts))
        result_df = padded_df.withColumn(
            SLICE_COLUMN, col(SLICE_COLUMN) + col("_lent")
        ).withColumns(columns)
        return replace(self, rows=result_df.filter(col("_lent") == 0).drop("_lent"))

    def totals_before(self, **values: Column) -> OrderedGroups:
        """Add each value's running total over the group's preceding rows (0 for the first row)."""

        def compute_offsets(split_groups_df: DataFrame) -> DataFrame:
            slices_df = split_groups_df.groupBy(*self.slice_keys).agg(
                *_sum_expressions(values)
            )
            return self._earlier_sums(slices_df, values)

        df = self._with_openings(
            self._sums_within(self.rows, values), compute_offsets, values
        )
        return replace(self, rows=_add_slice_offsets(df, values))

    def balance_before(
        self, name: str, step: Column, **values: Column
    ) -> OrderedGroups:
        """Add a balance that starts at 0, changes by ``step`` after each row and is floored at 0.

        The balance equals the running sum minus its running minimum, so two windows replace a
        row-by-row loop. ``totals_before`` is computed for any ``values`` in the same pass over the
        sliced groups.
        """

        def compute_offsets(split_groups_df: DataFrame) -> DataFrame:
            slices_df = self._earlier_sums(
                self._slice_walks(split_groups_df, step, *_sum_expressions(values)),
                values,
            )
            running_min = F.min(col("_start") + col("_low")).over(self._earlier)
            return slices_df.withColumn(
                name, col("_start") - least(running_min, lit(0))
            )

        running_df = self.rows.withColumn(
            "_sum", F.sum(step).over(self._up_to_row) - step
        )
        running_df = running_df.withColumn("_low", F.min("_sum").over(self._up_to_row))
        df = self._with_openings(
            self._sums_within(running_df, values), compute_offsets, [name, *values]
        )
        balance = col("_sum") + greatest(-col("_low"), col("_opening")[name])
        df = df.withColumn(name, balance).drop("_sum", "_low")
        return replace(self, rows=_add_slice_offsets(df, values))

    def closing_balances(self, name: str, step: Column) -> DataFrame:
        """Return each group's last value of the leading sort column and its closing balance."""
        min_sum = least(F.min(col("_start") + col("_low")), lit(0))
        last_sort_value = F.max(self.order[0]).alias(self.order[0])
        slices_df = self._slice_walks(self.rows, step, last_sort_value)
        return slices_df.groupBy(*self.keys).agg(
            last_sort_value, (F.sum("_net") - min_sum).alias(name)
        )

    def join(self, parent_df: DataFrame) -> DataFrame:
        """Inner-join to one parent row per group, replicating it across the group's slices."""
        if self._cuts:
            slice_ids = sequence(lit(0), zero_if_null(array_size("_cuts")))
            parent_df = self._cuts.attach(parent_df, self.keys, "left").select(
                *parent_df.columns, explode(slice_ids).alias(SLICE_COLUMN)
            )
        return self.rows.join(parent_df, self.slice_keys).drop(
            SLICE_COLUMN, "_last_slice", "_leads_in"
        )

    @property
    def _up_to_row(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def _earlier(self) -> WindowSpec:
        """The window over a group's preceding slices, for a table with one row per slice."""
        window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _sums_within(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        preceding = self.window.rowsBetween(Window.unboundedPreceding, -1)
        sums = {
            name: zero_if_null(F.sum(value).over(preceding))
            for name, value in values.items()
        }
        return df.withColumns(sums)

    def _earlier_sums(self, slices_df: DataFrame, names: Iterable[str]) -> DataFrame:
        return slices_df.withColumns(
            {name: F.sum(name).over(self._earlier) for name in names}
        )

    def _slice_walks(
        self, df: DataFrame, step: Column, *extra_aggs: Column
    ) -> DataFrame:
        """Aggregate each slice to its starting offset, net change and minimum local running sum."""
        return (
            df.withColumn("_sum", F.sum(step).over(self._up_to_row))
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(F.sum(step).alias("_net"), F.min("_sum").alias("_low"), *extra_aggs)
            .withColumn("_start", zero_if_null(F.sum("_net").over(self._earlier)))
        )

    def _with_openings(
        self,
        df: DataFrame,
        compute_offsets: Callable[[DataFrame], DataFrame],
        names: Iterable[str],
    ) -> DataFrame:
        """Add the ``_opening`` struct with each slice's starting offsets for the named columns."""
        if self._cut_rows is None:
            return df.withColumn(
                "_opening", struct(*(lit(0).alias(name) for name in names))
            )
        offsets_df = compute_offsets(self._cut_rows).select(
            *self.slice_keys, struct(*names).alias("_opening")
        )
        return df.join(broadcast(offsets_df), self.slice_keys, "left")


def _sum_expressions(values: Mapping[str, Column]) -> list[Column]:
    return [F.sum(value).alias(name) for name, value in values.items()]


def _add_slice_offsets(df: DataFrame, names: Iterable[str]) -> DataFrame:
    totals = {name: col(name) + zero_if_null(col("_opening")[name]) for name in names}
    return df.withColumns(totals).drop("_opening")
