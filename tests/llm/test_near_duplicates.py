"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from duebook.llm import near_duplicates, queries
from duebook.llm.groups import connected_components
from duebook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from duebook.llm.similarity import EMPTY_BIN, SimilarityConfig, fast_sketch
from duebook.plans.sizing import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, run_duckdb, to_tuples


def brute_force_clusters(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1))
        return {b" ".join(words[start : start + shingle_size]) for start in starts} - {
            b""
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        is_candidate = (
            left
            and None not in (left_id, right_id)
            and 0.8 <= len(right) / len(left) <= 1.25
        )
        if is_candidate and 180 * len(left & right) >= 80 * (len(left) + len(right)):
            min_root, max_root = sorted([cluster_ids[left_id], cluster_ids[right_id]])
            cluster_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in cluster_ids.items()
            }
    return [
        (doc_id, len(shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = to_tuples(run_duckdb(sample_dir, "SELECT doc_id, text FROM documents"))
    assert_same_rows(
        to_tuples(queries.near_duplicate_groups(spark, sample_dir)),
        brute_force_clusters(rows, 4),
    )


def test_matches_brute_force_with_skew_transitive_matches_and_edge_cases(
    spark, as_if_large, monkeypatch
):
    rng = Random(1)
    base_text = generate_text(rng, 100)
    boilerplate = generate_text(rng, 70)
    long_text = generate_text(rng, 60_000)
    texts = [
        replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(90)
    ] + [base_text.upper()] * 40
    prefixed_texts = [f"{boilerplate} {generate_text(rng, 25)}" for _ in range(25)]
    texts += [
        *prefixed_texts,
        *(replace_random_words(rng, text, 1) for text in prefixed_texts),
        long_text,
        replace_random_words(rng, long_text, 99),
    ]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    clauses = [generate_text(rng, 40) for _ in range(7)]
    texts += [" ".join(rng.sample(clauses, 4)) for _ in range(70)]
    texts += [
        "a b",
        "A\tB",
        "a b c",
        "é",
        "É",
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, base_text),
        (9001, base_text),
        (9002, prefixed_texts[0]),
    ]

    calls = []
    original_across_blocks = near_duplicates._CandidateVerifier._across_blocks
    monkeypatch.setattr(
        near_duplicates._CandidateVerifier,
        "_across_blocks",
        lambda *args: calls.append(1) or original_across_blocks(*args),
    )
    clusters_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(4), block_documents=4
    )
    assert_same_rows(to_tuples(clusters_df), brute_force_clusters(rows, 4))
    assert calls


def test_empty_input_returns_no_rows(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, []))
    assert (deduplicated_df.columns, deduplicated_df.count()) == (
        documents(spark, []).columns,
        0,
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(30), 30)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 140)),
        (7, 7),
        (500, 500),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "id long, root long")
    )
    expected = dict.fromkeys(range(1, 30), 0) | dict.fromkeys(
        [*range(101, 140), 999], 100
    )
    assert sorted(to_tuples(components_df)) == sorted(expected.items())


@pytest.mark.parametrize("union", [5, 100, 5_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_within_minhash_variance(union):
    rng = np.random.default_rng(union)
    jaccard_estimates = []
    for _ in range(300):
        elements = rng.integers(2**64, size=union, dtype=np.uint64)
        full_sketch = fast_sketch(elements, 128)
        subset_sketch = fast_sketch(elements[: union * 4 // 5], 128)
        assert EMPTY_BIN not in subset_sketch
        jaccard_estimates.append((full_sketch == subset_sketch).mean())
    assert np.mean(jaccard_estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(jaccard_estimates) < 1.15 * np.sqrt(0.8 * 0.2 / 128)
