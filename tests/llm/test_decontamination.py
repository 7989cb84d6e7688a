"""Tests for benchmark decontamination against a brute-force comparison of every window."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from duebook.llm import decontamination, queries
from duebook.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
    with_long_lines,
)
from duebook.llm.line_dedup import drop_repeated_lines
from duebook.plans.sizing import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_scalable_plan, run_duckdb, to_tuples


def benchmark(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


def brute_force_matches(
    spark, rows: list[tuple], items: list[tuple], rule: MatchRule
) -> list[tuple]:
    def tokenize(records: list[tuple]) -> set[tuple]:
        tokenized = (
            (key, tuple(re.findall(r"\w+", (text or "").lower())))
            for key, text in records
        )
        return {
            (key, words) for key, words in tokenized if len(words) >= rule.shingle_words
        }

    def get_shingles(words: tuple) -> set:
        return set(zip(*(words[i:] for i in range(rule.shingle_words)), strict=False))

    def compute_simhash(words: tuple) -> np.ndarray:
        return 2 * sum(hash_bits[word] for word in words) > len(words)

    def sum_idf_weights(shingles: set) -> int:
        idfs = (
            math.log1p(len(items) / max(1, item_frequency[shingle]))
            for shingle in shingles
        )
        return sum(math.ceil(255 * (idf / math.log1p(len(items)))) for idf in idfs)

    rows, items, best_matches = tokenize(rows), tokenize(items), {}
    vocabulary = list({(word,) for _, words in rows | items for word in words})
    hashes = to_tuples(
        create_local_df(spark, vocabulary, "word string").select(
            "word", xxhash64("word")
        )
    )
    hash_bits = {word: np.int64(value) >> np.arange(64) & 1 for word, value in hashes}
    item_frequency = Counter(
        shingle for _, words in items for shingle in get_shingles(words)
    )
    for doc_id, words in rows:
        for item_id, item in items:
            item_shingles = get_shingles(item)
            for start in range(
                len(words) if item_shingles & get_shingles(words) else 0
            ):
                window_shingles = get_shingles(
                    window := words[start : start + len(item)]
                )
                shared_weight = sum_idf_weights(window_shingles & item_shingles)
                similarity = shared_weight and shared_weight / sum_idf_weights(
                    window_shingles | item_shingles
                )
                if similarity >= rule.min_similarity:
                    hamming = int(
                        (compute_simhash(window) != compute_simhash(item)).sum()
                    )
                    within_radius = rule.radius is None or hamming <= rule.radius
                    if (
                        within_radius
                        and similarity > best_matches.get((doc_id, item_id), [0])[0]
                    ):
                        best_matches[doc_id, item_id] = (
                            similarity,
                            hamming,
                            start,
                            len(window),
                        )
    return [(*pair, *match) for pair, match in best_matches.items()]


@pytest.mark.parametrize(
    ("rule", "broadcast"),
    [(MatchRule(), 10**6), (MatchRule(3, 0.3, radius=9, blocks=8), 0)],
)
def test_finds_edited_and_truncated_items_at_any_offset(
    spark, monkeypatch, rule, broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_VALUES", broadcast)
    rng = Random(2)
    texts = [
        f"which of these is true: {generate_text(rng, size)}"
        for size in (9, 25, 25, 60, 150)
    ]
    items = [
        *enumerate(texts),
        (0, texts[0]),
        (None, generate_text(rng, 5)),
        (7, None),
        (8, "a row"),
    ]
    leaks = (
        replace_random_words(rng, rng.choice(texts), rng.randrange(5))
        for _ in range(40)
    )
    contaminated_texts = [
        f"{generate_text(rng, rng.randrange(320))} {leak} {generate_text(rng, 9)}"
        for leak in leaks
    ]
    contaminated_texts += [
        texts[3][:-60],
        texts[1].upper().replace(" ", "!! "),
        f"{texts[0]}\n" * 30,
    ]
    rows = [
        *enumerate([*contaminated_texts, generate_text(rng, 300)]),
        *EDGE_CASE_ROWS,
        (0, contaminated_texts[0]),
        (None, items[6][1]),
    ]

    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), rule
    )
    expected = brute_force_matches(spark, rows, items, rule)
    assert_scalable_plan(matches_df)
    assert_same_rows(to_tuples(matches_df), expected)
    assert 20 < len(expected) < len(contaminated_texts)


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_finds_similar_windows_regardless_of_hamming_distance(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_VALUES", broadcast)
    rng = Random(7)
    items = [
        (i, f"which of these is true: {generate_text(rng, 35)}") for i in range(10)
    ]
    excerpts = (
        " ".join(text.split()[start : start + 29])
        for _, text in items
        for start in range(12)
    )
    rows = list(
        enumerate(
            f"{generate_text(rng, 110)} {excerpt} {generate_text(rng, 20)}"
            for excerpt in excerpts
        )
    )

    matches_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    expected = brute_force_matches(spark, rows, items, MatchRule(radius=64))
    assert_same_rows(to_tuples(matches_df), expected)
    assert len(expected) == len(rows)
    assert max(row[3] for row in expected) > 19


def test_attributes_partial_and_edited_passages_to_source_item(spark, tmp_path):
    rng = Random(6)
    words = generate_text(rng, 57).split()
    lines = [generate_text(rng, size) for size in (30, 20, 30)]
    short_item = generate_text(rng, 26).split()
    items = [
        (1, " ".join(words)),
        (2, "\n".join(lines)),
        (3, " ".join(short_item)),
        (4, None),
    ]
    # The excerpts and word substitutions are synthetic test data.
    leaks = [(1, words[start : start + 13], 1.0, 13) for start in range(45)] + [
        (1, words[:34], 1.0, 13),
        (1, words, 1.0, 57),
        (1, [*words[:30], "changed", *words[31:]], 48 / 58, 57),
        (1, [words[0], "changed", *words[2:13]], 7 / 11, 13),
        (2, lines[1].split(), 1.0, 20),
        (
            3,
            [
                *short_item[:13],
                "changed",
                *short_item[14:19],
                "changed",
                *short_item[20:],
            ],
            1.0,
            13,
        ),
    ]
    passages = [leak[1] for leak in leaks] + [words[20:28]]
    texts = (
        f"{generate_text(rng, 120)} {' '.join(passage)} {generate_text(rng, 90)}"
        for passage in passages
    )
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark(spark, items).write.parquet(str(tmp_path / "benchmark.parquet"))

    matches_df = queries.benchmark_leaks(spark, str(tmp_path)).drop("hamming")
    expected = [
        (doc_id, item_id, similarity, 120, size)
        for doc_id, (item_id, _, similarity, size) in enumerate(leaks)
    ]
    assert_same_rows(to_tuples(matches_df), expected)


def test_drops_only_contaminated_rows(spark):
    rng = Random(3)
    item = generate_text(rng, 20)
    long_text = generate_text(rng, 100_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, f"{long_text} {item}"),
        (9005, item),
        (None, item),
    ]
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark, [(1, item)]))
    assert_same_rows(to_tuples(clean_df), to_tuples(documents(spark, rows[:-3])))


def test_adds_long_lines_as_extra_item_rows(spark):
    rng = Random(4)
    long_line, short_line = (
        " ".join(generate_text(rng, size).split()) for size in (13, 12)
    )
    items = [
        (1, f"{long_line}\n{short_line}\n{long_line}"),
        (2, long_line),
        (3, None),
        (None, ""),
    ]
    assert_same_rows(
        to_tuples(with_long_lines(benchmark(spark, items))), [*items, (1, long_line)]
    )
    assert to_tuples(with_long_lines(benchmark(spark, []))) == []


def test_finds_remaining_item_lines_after_line_dedup(spark):
    rng = Random(5)
    lines = [" ".join(generate_text(rng, size).split()) for size in (14, 40, 6)]
    item = "\n".join(lines)
    passages = enumerate([item, item, item, lines[2]])
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
        for doc_id, text in passages
    ]
    deduplicated_df = drop_repeated_lines(documents(spark, rows))
    benchmark_df = benchmark(spark, [(1, item)])
    assert drop_contaminated(deduplicated_df, benchmark_df).count() == 3
    assert to_tuples(
        drop_contaminated(deduplicated_df, with_long_lines(benchmark_df)).select(
            "doc_id"
        )
    ) == [(3,)]


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    rows = [(1, "one two three four five six")]
    assert (
        to_tuples(find_contamination(documents(spark, rows), benchmark(spark, [])))
        == []
    )
    assert (
        to_tuples(find_contamination(documents(spark, []), benchmark(spark, rows)))
        == []
    )


def test_finds_all_verbatim_items_in_sample_data(spark, sample_dir):
    verbatim_sql = """SELECT doc_id, item_id
        FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"""
    expected = set(to_tuples(run_duckdb(sample_dir, verbatim_sql)))
    actual = {row[:2] for row in to_tuples(queries.benchmark_leaks(spark, sample_dir))}
    assert expected <= actual
    assert len(actual) <= 1.1 * len(expected)
