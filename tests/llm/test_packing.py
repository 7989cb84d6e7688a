"""Tests that packing preserves document tokens and uses a near-minimal number of sequences."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from duebook.llm import queries
from duebook.llm.genetic import UNPLACED, Island
from duebook.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from duebook.llm.tokens import TokenizerConfig, tokenize_pieces
from duebook.plans.sizing import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, run_duckdb, to_tuples

# Synthetic fragments that could tokenize differently if the text is split first.
FRAGMENTS = [
    *"aZ9.,'! \n\x1c\xa0\u2003\u0301ΣİßÉ\U0001f3e0",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|EndOfText|>",
]


def reference_chunks(rows: list[tuple], max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(TokenizerConfig.standard().file))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_tokens):
            piece = ids[start : start + max_tokens]
            pieces.append(
                (doc_id, start // max_tokens, start, len(piece), piece.tobytes())
            )
    return pieces


def count_sequences(packed_rows: list, max_tokens: int) -> int:
    """Count the sequences, asserting that each is contiguous and within ``max_tokens``."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= max_tokens
    return len(sequences)


def generate_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate three lengths per bin that sum to 100, a hard case for greedy bin packing."""
    pairs = np.random.default_rng(0).integers(26, 38, size=(num_bins, 2))
    return np.column_stack([pairs, 100 - pairs.sum(axis=1)]).ravel()


@pytest.mark.parametrize("wordwise", [True, False])
def test_tokenize_pieces_matches_reference_tokenizer(spark, wordwise):
    rng = Random(9)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(500)]
    rows = [
        *enumerate([*texts, "a " * 63, "a " * 64, generate_text(rng, 20_000)]),
        *EDGE_CASE_ROWS,
    ]
    config = replace(TokenizerConfig.standard(), wordwise=wordwise)
    pieces_df = tokenize_pieces(documents(spark, rows), config, max_tokens=64)
    assert_same_rows(to_tuples(pieces_df), reference_chunks(rows, 64))


def test_sample_corpus_packs_into_minimum_sequences(spark, sample_dir):
    expected = reference_chunks(
        to_tuples(run_duckdb(sample_dir, "SELECT doc_id, text FROM documents")), 4096
    )
    packed_rows = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    assert count_sequences(packed_rows, 4096) == math.ceil(
        sum(row.length for row in packed_rows) / 4096
    )


def test_packing_across_multiple_pools_preserves_all_pieces(spark):
    rng = Random(10)
    rows = [
        *((doc_id, generate_text(rng, rng.randrange(50))) for doc_id in range(150)),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = tokenize_pieces(
        documents(spark, rows), TokenizerConfig.standard(), max_tokens=64
    )
    conflicting_df = pieces_df.selectExpr(
        "*", "'mine' AS piece_key", "'mine' AS offset"
    )
    packed_df = pack_pieces(conflicting_df, 64, EvolutionConfig(pool_pieces=60))
    packed_rows = packed_df.collect()
    token_bytes = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked_pieces = [
        (*row[:4], token_bytes[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert_same_rows(unpacked_pieces, reference_chunks(rows, 64))
    assert count_sequences(packed_rows, 64) == len(token_bytes)
    assert {row.piece_key for row in packed_rows} == {"mine"}


def test_genetic_packing_outperforms_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(60)
    greedy_assignment = Island(lengths, 100, np.random.default_rng(0)).best_fit(
        np.full(180, UNPLACED), noise=0
    )
    pieces_df = create_local_df(
        spark, [(length,) for length in lengths.tolist()], "length long"
    )
    packed_rows = pack_pieces(pieces_df, 100, EvolutionConfig(children=300)).collect()
    assert count_sequences(packed_rows, 100) < len(set(greedy_assignment)) - 2


def test_crossover_assigns_each_item_once_within_capacity():
    island = Island(generate_triplet_lengths(40), 100, np.random.default_rng(1))
    parents = [island.best_fit(np.full(120, UNPLACED)) for _ in range(2)]
    for _ in range(100):
        parents = [parents[1], island.crossover(*parents)]
        bin_loads = np.bincount(parents[1], island.lengths)
        assert 0 < bin_loads.min() <= bin_loads.max() <= 100


def test_packing_handles_empty_null_and_oversized_input(spark):
    def pack(*lengths: int | None) -> list[tuple]:
        pieces_df = create_local_df(
            spark, [(length,) for length in lengths], "length long"
        )
        return to_tuples(pack_pieces(pieces_df, 10, EvolutionConfig(epochs=1)))

    assert pack() == []
    assert set(pack(None, 10)) == {(10, 0, 0), (None, 0, 10)}
    with pytest.raises(ValueError, match="length outside"):
        pack(11)
