"""Tests for collision-counting nearest neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.collisions import REACH, CollisionIndex, CollisionSearchConfig
from duebook.llm.neighbours import find_nearest_neighbours
from duebook.plans.sizing import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, run_duckdb, to_tuples

EXACT_NEIGHBOURS_SQL = """
    SELECT q.vec_id, e.vec_id,
           list_cosine_similarity(q.embedding::DOUBLE[], e.embedding::DOUBLE[]) AS score
    FROM embeddings q JOIN embeddings e ON q.vec_id <> e.vec_id WHERE q.vec_id % 50 = 0
    QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, e.vec_id) <= 5"""


def create_vectors_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def test_recall_and_scores_on_sample_data(spark, large_sample_dir):
    exact_scores = {
        row[:2]: row[2]
        for row in to_tuples(run_duckdb(large_sample_dir, EXACT_NEIGHBOURS_SQL))
    }
    neighbours = to_tuples(queries.nearest_embeddings(spark, large_sample_dir))
    actual_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in neighbours
    }
    assert len(actual_scores) == len(exact_scores)
    num_recalled = sum(
        actual_scores.get(pair) == pytest.approx(exact_scores[pair], 1e-12)
        for pair in exact_scores
    )
    assert num_recalled >= 0.95 * len(exact_scores)


def test_recall_with_multiple_indexes_per_tile(spark):
    vectors = np.random.default_rng(1).standard_normal((1_000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_neighbours = np.argsort(-vectors @ vectors.T)[:, 1:6]
    vectors_df = create_vectors_df(spark, list(enumerate(vectors.tolist())))
    neighbours = to_tuples(
        find_nearest_neighbours(vectors_df, vectors_df, block_vectors=100)
    )
    assert len(neighbours) == exact_neighbours.size
    assert (
        np.mean(
            [
                vec_id in exact_neighbours[query_id]
                for query_id, _, vec_id, _ in neighbours
            ]
        )
        > 0.95
    )


def test_collision_counts_match_brute_force_and_prune_most_candidates():
    vectors = np.random.default_rng(0).standard_normal((200, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    config = CollisionSearchConfig(projections=301)
    index = CollisionIndex(np.arange(200), vectors, config)
    projections = index._directions @ vectors.T
    counts = index.collisions(projections[:, :20], np.ones(20))
    assert (
        counts
        == (np.abs(projections[:, :20, None] - projections[:, None]) <= REACH).sum(
            axis=0
        )
    ).all()
    assert (counts >= config.threshold).mean() < 0.03


def test_handles_ties_duplicates_and_edge_cases_across_shards(spark):
    identical_vector_rows = [(i, [3.0, 4.0]) for i in range(100, 160)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    other_dimension_rows = [
        (20, [1e300, 0.0, 0.0]),
        (21, [-1e-300, 0.0, 0.0]),
        (22, [0.0, 1.0, 0.0]),
        (30, [1.0]),
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            *identical_vector_rows,
            *identical_vector_rows[:3],
            *enumerate(invalid_vectors),
            (None, [3.0, 4.0]),
            *other_dimension_rows,
        ],
    )
    queries_df = vectors_df.filter(
        "vec_id IS NULL OR vec_id <= 20 OR vec_id IN (30, 101)"
    )
    expected = [(20, 1, 22, 0.0), (20, 2, 21, -1.0)]
    expected += [(101, 1, 100, 1.0), (101, 2, 102, 1.0), (101, 3, 103, 1.0)]
    assert_same_rows(
        to_tuples(
            find_nearest_neighbours(vectors_df, queries_df, k=3, block_vectors=8)
        ),
        expected,
    )


def test_empty_vectors_or_queries_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert (
        to_tuples(find_nearest_neighbours(vectors_df, empty_df))
        == to_tuples(find_nearest_neighbours(empty_df, vectors_df))
        == []
    )
