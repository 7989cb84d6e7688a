"""Global sequence numbers and exact ntiles without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from duebook.functions.numbers import band_index
from duebook.plans.ordered_groups import OrderedGroups


def allocate_sequence_numbers(
    df: DataFrame, order_by: Sequence[str], **counts: Column
) -> DataFrame:
    """Allocate consecutive numbers from 1 to rows sorted by ``order_by``, which must be unique.

    Each keyword defines an independent sequence. Its value is how many numbers to reserve for a
    row, and the output column of the same name holds the first number in that range. ``df`` is
    evaluated multiple times.
    """
    offsets = OrderedGroups.of(df, [], order_by).totals_before(**counts).rows
    return offsets.select(
        *df.columns, *((col(name) + 1).alias(name) for name in counts)
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[str], num_tiles: int, output_col: str
) -> DataFrame:
    """Add an ``ntile``-equivalent column: tile sizes differ by at most one, larger tiles first."""
    tile_size, remainder = divmod(df.count(), num_tiles)
    tile_starts = [
        1 + tile * tile_size + min(tile, remainder) for tile in range(num_tiles)
    ]
    numbered = allocate_sequence_numbers(df, order_by, _position=lit(1))
    tile = band_index(col("_position"), tile_starts).cast("long")
    return numbered.select(*df.columns, tile.alias(output_col))
