"""Tests for licence detection, match spans, and banded alignment against an unbanded reference."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import queries
from duebook.llm.license_templates import STANDARD_TEMPLATES
from duebook.llm.licenses import align, scan_licenses, winnow
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import run_duckdb, to_tuples

WORDS = st.lists(st.integers(1, 4), min_size=1, max_size=14).map(np.array)
PLAIN = [
    re.sub(r"[\[\]]", "", template.text).strip(" \n./")
    for template in STANDARD_TEMPLATES
]


def scan(spark, texts: list[str]) -> list[list[tuple]]:
    scanned = scan_licenses(documents(spark, enumerate(texts))).collect()
    return [
        [
            (name, coverage, row.text[start:end])
            for name, coverage, start, end in row.licenses
        ]
        for row in scanned
    ]


@given(WORDS, WORDS)
@settings(deadline=None)
def test_wide_band_alignment_matches_full_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal_score = scores[i, j] + (2 if template[i] == text[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    score, pairs = align(template, text, shift=0, band=14)
    assert score == scores.max()
    assert (template[pairs[:, 0]] == text[pairs[:, 1]]).all()
    assert (np.diff(pairs, axis=0) > 0).all()


def test_winnowing_selects_a_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(0).integers(2**62, size=1_000), window=4)
    assert np.diff([-1, *positions, 1_000]).max() <= 4
    assert len(positions) < 450


def test_distinguishes_similar_templates(spark):
    rng = Random(7)
    matches = scan(
        spark,
        [
            f"{generate_text(rng, 30)}\n{text}. {generate_text(rng, 30)}"
            for text in PLAIN
        ],
    )
    names = (template.license for template in STANDARD_TEMPLATES)
    assert matches == [
        [(name, 1, text)] for name, text in zip(names, PLAIN, strict=True)
    ]


def test_handles_edited_truncated_repeated_and_long_texts(spark):
    rng = Random(8)
    mit_words = PLAIN[0].split()
    notice = "All rights reserved"
    edited_text = " * ".join(
        [*mit_words[:20], generate_text(rng, 9), *mit_words[20:50], *mit_words[56:]]
    ).upper()
    texts = [
        edited_text,
        " ".join(mit_words[:30]),
        "Released under the Other License",
        f"{notice}. " * 40,
    ]
    matches = scan(spark, [*texts, f"{generate_text(rng, 100_000)} {notice}"])
    assert matches[0] == [("MIT", pytest.approx(157 / 163), edited_text)]
    assert matches[1:3] == [[], []]
    assert [[match[2] for match in doc_matches] for doc_matches in matches[3:]] == [
        [notice] * 40,
        [notice],
    ]


def test_span_and_coverage_include_disclaimer(spark):
    terms = """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies"""
    full_text = f"""{terms}. The software is provided "as is" and the author disclaims all warranties
        with regard to this software including all implied warranties of merchantability and
        fitness. In no event shall the author be liable for any special, direct, indirect, or
        consequential damages or any damages whatsoever resulting from loss of use, data or profits,
        whether in an action of contract, negligence or other tortious action, arising out of or in
        connection with the use or performance of this software"""
    coverage = len(re.findall(r"\w+", terms)) / len(re.findall(r"\w+", full_text))
    assert scan(spark, [full_text, terms]) == [
        [("ISC", 1, full_text)],
        [("ISC", coverage, terms)],
    ]


def test_terms_without_disclaimer_match_with_partial_coverage(spark):
    parts = (
        re.split(r"\.\s+(?:THE|THIS) SOFTWARE IS PROVIDED", text) for text in PLAIN
    )
    texts = [terms for terms, *disclaimer in parts if disclaimer]
    mit_words = texts[0].split()
    # This corrupted copy is synthetic test data.
    texts.append(
        " * ".join(
            [
                *mit_words[:20],
                generate_text(Random(8), 9),
                *mit_words[20:50],
                *mit_words[56:],
            ]
        ).upper()
    )
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MIT"]
    matches = [match for (match,) in scan(spark, texts)]
    assert [(name, span) for name, _, span in matches] == list(
        zip(names, texts, strict=True)
    )
    assert all(0.25 < coverage < 0.55 for _, coverage, _ in matches)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_have_no_matches(spark, rows):
    scanned_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "licenses", "result"
    )
    assert to_tuples(scanned_df) == [(doc_id, [], "mine") for doc_id, _ in rows]


def test_finds_notices_in_sample_data(spark, sample_dir):
    notices_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, 'License|rights reserved')"
    matches_df = queries.license_matches(spark, sample_dir).dropna().select("doc_id")
    assert set(to_tuples(matches_df)) == set(
        to_tuples(run_duckdb(sample_dir, notices_sql))
    )
