"""Skew-aware joins to per-group aggregates, and connected components over edge lists."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from duebook.llm.tasks import ship_library
from duebook.plans.joins import salted_join
from duebook.plans.sizing import get_rows_per_split
from duebook.plans.workspace import materialize, materialize_as_parquet


@dataclass(frozen=True)
class GroupSummary:
    """A materialized table with one row per ``key``, and the largest group size (``members``)."""

    table: DataFrame
    key: str
    largest: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, *aggregates: Column, having: str = "true"
    ) -> GroupSummary:
        """Eagerly aggregate by ``key``, keeping the groups that satisfy ``having``."""
        groups = (
            df.groupBy(key).agg(count("*").alias("members"), *aggregates).filter(having)
        )
        materialized_df, max_group_size = materialise_with_metric(
            groups, f"by-{key}", F.max("members")
        )
        return cls(materialized_df, key, max_group_size or 0)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the group aggregates to ``df``, salting skewed keys. Requires an ``id`` column."""
        rows_per_split = get_rows_per_split(df.sparkSession, self.largest)
        if self.largest <= rows_per_split:
            return df.join(self.table, self.key, how)
        splits_per_key = self.table.select(
            self.key, (col("members") / rows_per_split).alias("pieces")
        )
        return salted_join(
            df, self.table, [self.key], how, row_id="id", loads=splits_per_key
        )


def materialise_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, int | None]:
    """Materialize ``df`` as Parquet and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize_as_parquet(
        df.observe(observation, metric.alias("value")), label
    )
    return materialized_df, observation.get["value"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(id, root)``, return one row per id with its component's minimum id as ``root``.

    The minimum id itself has no row. Each task first contracts its own size-bounded partition of
    the edges. Large-star and small-star steps (Kiveris et al., 2014) then merge the results until
    only stars remain. Neither step increases the edge count, and each halves long chains.
    """
    ship_library(edges.sparkSession)
    edges, edge_count = materialise_with_metric(edges, "links", count("*"))
    num_partitions = max(
        1, math.ceil(edge_count / get_rows_per_split(edges.sparkSession, edge_count))
    )
    edges = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, "id long, root long"
    )
    edges = materialize_as_parquet(edges, "stars")
    while num_partitions > 1:
        nodes = GroupSummary.of(
            edges.union(_reverse_edges(edges)), "root", F.min("id").alias("least")
        )
        if nodes.table.filter(
            (col("least") < col("root")) & (col("members") > 1)
        ).isEmpty():
            break
        large_star_edges = nodes.join(edges).withColumn("root", least("root", "least"))
        reversed_edges = materialize(_reverse_edges(large_star_edges))
        nodes = GroupSummary.of(reversed_edges, "root", F.min("id").alias("least"))
        small_star_edges = (
            nodes.join(reversed_edges)
            .select("id", "least")
            .union(nodes.table.select("root", "least"))
        )
        edges = materialize(
            small_star_edges.toDF("id", "root").filter("id <> root").distinct()
        )
    return edges


def find_component_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in a (2, n) edge array and the minimum id in each one's component."""
    ids, node_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while (roots[node_indices[0]] != roots[node_indices[1]]).any():
        np.minimum.at(
            roots, roots[node_indices].max(axis=0), roots[node_indices].min(axis=0)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return ids, ids[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        ids, roots = find_component_roots(np.hstack(edge_arrays))
        yield pa.record_batch({"id": ids[ids != roots], "root": roots[ids != roots]})


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select("root", "id").toDF("id", "root")
