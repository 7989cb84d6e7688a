"""Pack tokenized documents into training sequences with as little padding as possible.

Pieces are hash-partitioned into *pools* of bounded size, each a representative sample of lengths.
Each pool is packed by an island-model genetic algorithm, with one Spark group per *island*. Between
epochs, each island's best packing migrates to the next island in a ring, and the best final packing
is selected for the pool. The search uses only lengths; token ids are joined back to its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from duebook.llm.genetic import Island
from duebook.llm.tasks import ship_library, unique_column_name
from duebook.plans.sizing import repartition_for_fanout
from duebook.plans.workspace import materialize, materialize_as_parquet


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``children`` is the offspring count per island per epoch."""

    pool_pieces: int = 8_192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 16
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 4096,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding each piece's ``sequence_id`` and token ``offset``.

    Sequences hold at most ``max_tokens`` and are filled contiguously from offset 0, longest piece
    first, with ties in input order. Duplicate rows are packed separately, null lengths count as 0,
    and empty input gives empty output. An oversized piece raises ``ValueError``; use
    ``tokenize_pieces`` to split long texts.
    """
    ship_library(pieces.sparkSession)
    key_col = unique_column_name(pieces, "piece_key")
    keyed_df = pieces.drop("sequence_id", "offset").withColumn(
        key_col, monotonically_increasing_id()
    )
    materialized_df = materialize_as_parquet(keyed_df, "pieces")
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    items = materialized_df.select(length, col(key_col).alias("key"))
    is_valid_length = col("length").between(0, max_tokens)
    piece_count, invalid_count = items.agg(
        count("*"), count_if(~is_valid_length)
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have a length outside 0 to {max_tokens}"
        )

    pool_count = max(1, math.ceil(piece_count / config.pool_pieces))
    pools = items.groupBy(pmod(xxhash64("key"), lit(pool_count)).alias("pool")).agg(
        sort_array(collect_list(struct("length", "key"))).alias("items")
    )
    pools = materialize_as_parquet(pools, "pools")
    best_packings = _find_best_packings(
        pools.select("pool", "items.length"), max_tokens, config
    )
    sequence_window = Window.partitionBy("pool", "packing").orderBy(
        desc("length"), "key"
    )
    assignments = (
        pools.join(best_packings, "pool")
        .select("pool", inline(arrays_zip("items", "packing")))
        .select("pool", "packing", "items.*")
        .select(
            col("key").alias(key_col),
            (col("packing").cast("long") * pool_count + col("pool")).alias(
                "sequence_id"
            ),
            (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
        )
    )
    return materialized_df.join(
        materialize_as_parquet(assignments, "places"), key_col
    ).drop(key_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each pool's best ``packing``: one bin index per element of its ``length`` array."""
    islands = pools.withColumns(
        {
            "population": array().cast("array<array<int>>"),
            "cost": array().cast("array<double>"),
        }
    ).withColumn("island", explode(sequence(lit(0), lit(config.islands - 1))))
    for epoch in range(config.epochs):
        if epoch:
            next_island = (col("island") + 1) % config.islands
            migrant_cols = {
                "island": next_island,
                "population": F.slice("population", 1, 1),
            }
            islands = islands.union(islands.withColumns(migrant_cols))
        islands = materialize(_run_epoch(islands, epoch, capacity, config))
    best_packing = min_by(col("population")[0], struct("cost", "island"))
    return islands.groupBy("pool").agg(best_packing.alias("packing"))


def _run_epoch(
    islands: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(group["length"][0].values.to_numpy(), capacity, rng)
        population = island.evolve(
            list(_iter_packings(group)), config.population, config.children
        )
        return pa.table(
            {
                "pool": group["pool"][:1],
                "island": group["island"][:1],
                "length": pa.array([island.lengths]),
                "population": pa.array(
                    [[packing.astype(np.int32) for packing in population]]
                ),
                "cost": pa.array([island.cost(population[0])], pa.list_(pa.float64())),
            }
        )

    schema = """pool long, island int, length array<long>,
        population array<array<int>>, cost array<double>"""
    grouped = repartition_for_fanout(islands, "pool", "island").groupBy(
        "pool", "island"
    )
    return grouped.applyInArrow(evolve_island, schema)


def _iter_packings(group: pa.Table) -> Iterator[np.ndarray]:
    """Yield the packings in an island's population, along with any incoming migrant."""
    for population in group["population"]:
        for packing in population:
            yield packing.values.to_numpy().astype(np.int64)
