"""Near-duplicate document clustering using similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are deduplicated first. Each band bucket then uses its most
central member as its *pivot*, and buckets with the same pivot form a *cell*. Every candidate pair
falls within a cell, but each text is shuffled to a few cells rather than to all of its buckets.
Tasks compare full shingle sets and emit one edge per document, so pairs are never materialised.

Each task processes a bounded *tile* of a cell. Larger cells are resolved in three exact steps:

1. Compare each block of the cell with the pivot. Members connected to the pivot are already in
   the same component. The rest are unresolved and flagged as ``loose``.
2. Rebuild cells that have unresolved members using the members' rarest shingles (prefix filtering).
   Any similar pair shares one of these, while documents that share only boilerplate are separated.
3. Compare each block of still-unresolved members with every block of their cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    collect_list,
    count_if,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from duebook.llm.groups import (
    GroupSummary,
    connected_components,
    find_component_roots,
    materialise_with_metric,
)
from duebook.llm.similarity import SimilarityConfig
from duebook.llm.tasks import add_computed_columns, map_groups
from duebook.plans.workspace import materialize, materialize_as_parquet

BLOCK_DOCUMENTS = 128
BLOCK_BYTES = 2**21


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the minimum id in the connected component, and that document is the one
    kept. Texts are tokenised on ASCII whitespace with A-Z lowercased, and are never truncated.

    Null or blank texts have no shingles and no edges. Rows with a null id have no edges and are
    always kept. Rows with the same id count as one document, with the edges of all its texts.
    Other columns are ignored, and empty input produces empty output. ``block_documents`` only
    controls task size.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    schema = "n_shingles long, digest binary, buckets array<long>"
    sketched = add_computed_columns(
        texts, partial(_sketch_texts, similarity), schema, "text"
    ).drop("text")
    sketches = materialize_as_parquet(sketched, "sketches")

    valid_sketches = sketches.filter(
        F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    )
    bands = first("buckets").alias("bands")
    distinct_sets = GroupSummary.of(
        valid_sketches, "digest", F.min("id").alias("root"), bands
    )
    duplicate_sets = replace(
        distinct_sets,
        table=distinct_sets.table.filter(F.col("members") > 1).drop("bands"),
    )
    exact_edges = duplicate_sets.join(valid_sketches.select("id", "digest")).select(
        "id", "root"
    )

    band_buckets = distinct_sets.table.select(
        F.col("root").alias("id"), explode("bands").alias("bucket")
    )
    near_edges = _CandidateVerifier(similarity, block_documents).links(
        band_buckets, texts
    )
    component_id = coalesce("root", "id")
    return sketches.join(
        connected_components(exact_edges.union(near_edges)), "id", "left"
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` flags as ``kept``, with all their columns.

    Rows with the same id and text are also deduplicated.
    """
    duplicates = find_near_duplicates(documents, similarity).filter(~F.col("kept"))
    duplicates = materialize_as_parquet(duplicates.select("doc_id"), "near-duplicates")
    retained = documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return retained.dropDuplicates(["doc_id", "text"])


def _sketch_texts(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[list, list, list]:
    shingle_sets = similarity.sets(texts)
    digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
    return (
        list(map(len, shingle_sets)),
        digests,
        list(map(similarity.band_keys, shingle_sets)),
    )


def _assign_pivots(memberships: DataFrame) -> DataFrame:
    """Return ``(pivot, id)`` rows such that any two ids in the same ``bucket`` share a pivot."""
    documents = (
        GroupSummary.of(memberships, "bucket", having="members > 1")
        .join(memberships)
        .groupBy("id")
        .agg(
            F.sum("members").alias("centrality"),
            collect_list("bucket").alias("buckets"),
        )
    )
    shared_buckets = documents.select(
        "id", "centrality", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize_as_parquet(shared_buckets, "shared-buckets")
    pivot = F.max(struct("centrality", "id"))["id"].alias("pivot")
    return (
        GroupSummary.of(shared_buckets, "bucket", pivot)
        .join(shared_buckets)
        .select("pivot", "id")
        .distinct()
    )


def _assign_block(block_count: Column) -> Column:
    return pmod(xxhash64("id"), block_count)


def _all_blocks(block_count: Column) -> Column:
    return sequence(lit(0), block_count - 1)


@dataclass(frozen=True)
class _CandidateVerifier:
    """Finds enough verified edges to connect all similar documents that share a bucket."""

    similarity: SimilarityConfig
    block_documents: int

    def links(self, band_buckets: DataFrame, texts: DataFrame) -> DataFrame:
        edges, unresolved = self._around_pivots(band_buckets, texts)
        if unresolved is not None:
            texts = materialize_as_parquet(
                unresolved.select("id", "text").distinct(), "unsettled"
            )
            prefix_edges, unresolved = self._around_pivots(
                self._rarest_shingles(texts), texts
            )
            edges = edges.union(prefix_edges)
        if unresolved is not None:
            edges = edges.union(
                self._across_blocks(materialize_as_parquet(unresolved, "unsettled"))
            )
        return edges

    def _around_pivots(
        self, memberships: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the edges within each block, and all members of unresolved cells (or ``None``)."""
        byte_load = least(octet_length("text") / BLOCK_BYTES, lit(0.25))
        load = greatest(lit(1 / self.block_documents), byte_load)
        members = materialize_as_parquet(
            _assign_pivots(memberships).join(texts, "id").withColumn("load", load),
            "cells",
        )
        required_blocks = ceil(F.sum("load")).alias("blocks")
        large_cells = GroupSummary.of(
            members, "pivot", required_blocks, having="blocks > 1"
        )
        block_count = coalesce("blocks", lit(1))
        tiles = when(F.col("id") == F.col("pivot"), _all_blocks(block_count))
        tiles = tiles.otherwise(array(_assign_block(block_count)))
        results = self._verify(
            large_cells.join(members, "left"), tiles, is_split=block_count > 1
        )
        results, unresolved_count = materialise_with_metric(
            results, "verdicts", count_if("loose")
        )

        edges = results.select("id", "root")
        unresolved = results.filter("loose").drop("root")
        if not unresolved_count:
            return edges, None
        unresolved_cells = large_cells.table.join(
            unresolved.select("pivot").distinct(), "pivot"
        )
        cell_members = replace(
            large_cells, table=materialize_as_parquet(unresolved_cells, "open-cells")
        ).join(members)
        return edges, cell_members.drop("members").join(
            unresolved, ["pivot", "id"], "left"
        )

    def _rarest_shingles(self, texts: DataFrame) -> DataFrame:
        """Return ``(id, bucket)`` for each shingle that could be the rarest a similar pair shares.

        If it is, the pair's intersection is at most the ``left`` shingles from it onwards in
        ascending frequency order, and the union contains the rarer shingles plus all of the other
        document's. Together these give an upper bound on the Jaccard similarity.
        """

        def compute_shingles(batch: pa.Array) -> list[list]:
            return [
                [shingles.view(np.int64) for shingles in self.similarity.sets(batch)]
            ]

        shingle_sets = add_computed_columns(
            texts, compute_shingles, "shingles array<long>", "text"
        )
        shingle_sets = materialize(
            shingle_sets.select("id", xxhash64("text").alias("version"), "shingles")
        )
        postings = shingle_sets.withColumn(
            "size", size("shingles").cast("long")
        ).select("id", "version", "size", explode("shingles").alias("bucket"))
        frequencies = GroupSummary.of(
            postings, "bucket", F.min("size").alias("smallest"), having="members > 1"
        )
        frequency_window = Window.partitionBy("id", "version").orderBy(
            desc("members"), "bucket"
        )
        max_overlap = row_number().over(frequency_window).cast("long")
        ranked = frequencies.join(postings).withColumn("left", max_overlap)
        min_union_size = greatest(
            "size", F.col("size") - F.col("left") + F.col("smallest")
        )
        can_meet_threshold = (
            100 * F.col("left") >= self.similarity.percent * min_union_size
        )
        return materialize(ranked.filter(can_meet_threshold).select("id", "bucket"))

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Return the edges between each block of unresolved members and each block of their cell."""
        unresolved_blocks = ceil(F.sum(when(F.col("loose"), F.col("load")))).alias(
            "loose_blocks"
        )
        grid_rows = F.col("loose_blocks")
        grid_cols = F.col("blocks")
        member_tiles = transform(
            _all_blocks(grid_rows),
            lambda row: row * grid_cols + _assign_block(grid_cols),
        )
        unresolved_tiles = transform(
            _all_blocks(grid_cols),
            lambda col: _assign_block(grid_rows) * grid_cols + col,
        )
        tiles = when(
            F.col("loose"), array_union(member_tiles, unresolved_tiles)
        ).otherwise(member_tiles)
        with_block_counts = GroupSummary.of(members, "pivot", unresolved_blocks).join(
            members
        )
        return self._verify(with_block_counts, tiles, is_split=lit(False)).select(
            "id", "root"
        )

    def _verify(self, members: DataFrame, tiles: Column, is_split: Column) -> DataFrame:
        tiled_members = members.select(
            "pivot",
            "id",
            "text",
            is_split.alias("is_split"),
            explode(tiles).alias("tile"),
        )
        schema = "pivot long, id long, root long, loose boolean"
        return map_groups(tiled_members, ["pivot", "tile"], self._connect_tile, schema)

    def _connect_tile(self, rows: Iterator[dict]) -> Iterator[tuple]:
        """Yield each non-root or unresolved member with its component's minimum id in the tile."""
        members = list({(row["id"], row["text"]): row for row in rows}.values())
        pivot = members[0]["pivot"]
        is_split = members[0]["is_split"]
        ids = np.array([member["id"] for member in members])
        shingle_sets = self.similarity.sets(
            pa.array([member["text"] for member in members], pa.string())
        )
        has_words = np.array([len(shingles) > 0 for shingles in shingle_sets])
        adjacency = self.similarity.linked(shingle_sets) & has_words | np.eye(
            len(ids), dtype=bool
        )
        ids, roots = find_component_roots(ids[np.stack(np.nonzero(adjacency))])
        is_unresolved = is_split & ~np.isin(roots, roots[ids == pivot])
        for i in np.flatnonzero(is_unresolved | (roots != ids)):
            yield pivot, int(ids[i]), int(roots[i]), bool(is_unresolved[i])
