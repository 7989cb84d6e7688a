"""Batch approximate nearest neighbour search by cosine similarity.

Vectors are hash-partitioned into bounded shards. The hash includes the id, so identical vectors do
not cause skew. Each shard is indexed for collision counting and searched with every block of
queries, and each query's top results are then merged across shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.llm.collisions import CollisionIndex, CollisionSearchConfig
from duebook.llm.tasks import ship_library
from duebook.plans.sizing import repartition_for_fanout
from duebook.plans.top_rows import top_n_per_group

BLOCK_VECTORS = 4_096
MAX_TILE_BLOCKS = 8

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search_config: CollisionSearchConfig = CollisionSearchConfig(),
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding`` columns. The score is the cosine similarity
    in double precision, with ties broken by the smaller id. A query's candidates are the vectors
    with the same dimension and a different id. If there are fewer than ``k``, all are returned.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain
    non-finite values. Rows with the same id are deduplicated, keeping the highest score. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    ship_library(vectors.sparkSession)
    row_counts = vectors.count(), queries.count()
    # Prefer larger tiles to reduce row replication, as long as there are enough tiles for all cores.
    tile_size = math.isqrt(
        math.prod(row_counts) // vectors.sparkSession.sparkContext.defaultParallelism
    )
    tile_size = min(max(tile_size // 2, block_vectors), MAX_TILE_BLOCKS * block_vectors)
    shard_count, block_count = (1 + count // tile_size for count in row_counts)

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        bucket_count: int,
        replica_col: str,
        replica_count: int,
    ) -> DataFrame:
        tiled = df.where(
            col("vec_id").isNotNull() & (array_size("embedding") > 0)
        ).select(
            col("vec_id").cast("long").alias("id"),
            col("embedding").alias("vector"),
            pmod(xxhash64("vec_id", "embedding"), lit(bucket_count))
            .cast("int")
            .alias(bucket_col),
            explode(sequence(lit(0), lit(replica_count - 1))).alias(replica_col),
        )
        return repartition_for_fanout(tiled, "shard", "block")

    def search_tile(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        query_blocks = [
            ([[] for _ in ids], ids, matrix)
            for ids, matrix in _iter_vector_blocks(query_table, block_vectors)
        ]
        for vector_ids, vector_matrix in _iter_vector_blocks(
            vector_table, block_vectors
        ):
            index = CollisionIndex(vector_ids, vector_matrix, search_config)
            for top_k, query_ids, query_matrix in query_blocks:
                if query_matrix.shape[1] == vector_matrix.shape[1]:
                    index.improve(top_k, query_ids, query_matrix, k)
        results = [
            (query_id, *neighbour)
            for top_k, query_ids, _ in query_blocks
            for query_id, neighbours in zip(query_ids.tolist(), top_k, strict=True)
            for neighbour in neighbours
        ]
        return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))

    candidates = (
        assign_tiles(vectors, "shard", shard_count, "block", block_count)
        .groupBy("shard", "block")
        .cogroup(
            assign_tiles(queries, "block", block_count, "shard", shard_count).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(search_tile, from_arrow_schema(_RESULT_SCHEMA))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], [desc("score"), col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _iter_vector_blocks(
    table: pa.Table, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(ids, matrix)`` blocks of up to ``block_size`` valid vectors of equal dimension."""
    vectors = table["vector"].combine_chunks()
    ids = table["id"].to_numpy()
    id_order = np.argsort(ids, kind="stable")
    dims = vectors.value_lengths().to_numpy()[id_order]
    for dim, count in zip(*np.unique(dims, return_counts=True), strict=True):
        for indices in np.array_split(
            id_order[dims == dim], math.ceil(count / block_size)
        ):
            values = vectors.take(indices).flatten().to_numpy(zero_copy_only=False)
            matrix = values.astype(np.float64).reshape(-1, dim)
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            if is_valid.any():
                yield ids[indices][is_valid], matrix[is_valid]
