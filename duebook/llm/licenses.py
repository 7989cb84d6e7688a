"""Licence detection using winnowed fingerprints and banded local alignment.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each window of a
template's word trigrams, so any sufficiently long run of its words contains a fingerprint. Every
document trigram is looked up in an inverted index of these fingerprints. Hits identify candidate
templates and their start offsets, and a banded alignment around each offset finds the matching words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from duebook.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from duebook.llm.tasks import add_computed_columns
from duebook.llm.words import Words, lookup_indices

NGRAM_WORDS = 3
MAX_WINDOW = 4
BAND_WORDS = 24
MATCH_SCORE, MISMATCH_SCORE, GAP_COST = 2, -1, 1

_RESULT_SCHEMA = (
    "licenses array<struct<license string, coverage double, start long, end long>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add a ``licenses`` array with each match's ``license``, ``coverage``, ``start`` and ``end``.

    Coverage is the fraction of template words matched, ignoring case and punctuation. The full
    text is scanned, and spans are code point offsets listed in text order. Overlapping matches are
    resolved by highest alignment score, then highest coverage, then earliest template. A text that
    meets ``min_coverage`` only for a template's ``terms`` is also reported, with coverage measured
    against the full template.

    Null or empty texts have no matches. Only ``text`` is read, so null ids and duplicate rows are
    scanned normally. Other columns are preserved, except that an existing ``licenses`` column is
    replaced. Empty input produces empty output.
    """
    return add_computed_columns(
        documents, _LicenseScanner(templates, min_coverage).scan, _RESULT_SCHEMA, "text"
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of the minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, window)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(
    template: np.ndarray, text: np.ndarray, shift: int, band: int
) -> tuple[int, np.ndarray]:
    """Find the best local alignment with template word ``i`` within ``band`` of ``i + shift``.

    Returns the score and the matching words as rows of (template position, text position).
    """
    diagonals = np.arange(2 * band + 1)
    positions = np.arange(len(template))[:, None] + (shift - band + diagonals)
    is_match = (text.take(positions, mode="clip") == template[:, None]) & (
        positions >= 0
    )
    is_match &= positions < len(text)
    pair_scores = np.where(is_match, MATCH_SCORE, MISMATCH_SCORE)
    gap_costs = GAP_COST * diagonals
    scores = np.zeros((len(template) + 1, len(diagonals) + 1), np.int64)
    for prev_row, row, row_pair_scores in zip(
        scores, scores[1:], pair_scores, strict=False
    ):
        from_prev_row = np.maximum(
            np.maximum(prev_row[:-1] + row_pair_scores, prev_row[1:] - GAP_COST), 0
        )
        row[:-1] = np.maximum.accumulate(from_prev_row + gap_costs) - gap_costs

    word_idx, diagonal = divmod(int(scores.argmax()), scores.shape[1])
    best_score = int(scores[word_idx, diagonal])
    pairs = []
    while (score := scores[word_idx, diagonal]) > 0:
        if (
            score
            == scores[word_idx - 1, diagonal] + pair_scores[word_idx - 1, diagonal]
        ):
            word_idx -= 1
            if is_match[word_idx, diagonal]:
                pairs.append((word_idx, positions[word_idx, diagonal]))
        elif score == scores[word_idx - 1, diagonal + 1] - GAP_COST:
            word_idx, diagonal = word_idx - 1, diagonal + 1
        else:
            diagonal -= 1
    return best_score, np.array(pairs[::-1], np.int64).reshape(-1, 2)


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    first: int
    last: int


class _CompiledTemplate:
    """Word hashes, required word positions and fingerprints for a template or its terms."""

    def __init__(self, template: LicenseTemplate, text: str) -> None:
        words = Words.normalised(pa.array([text]))
        if len(words.starts) < NGRAM_WORDS:
            raise ValueError(
                f"A template of {template.license} has under {NGRAM_WORDS} words"
            )
        segments = Words.normalised(pa.array(re.split(r"[\[\]]", text)))
        self.license = template.license
        self.words = words.hashes
        self.whole_words = len(Words.normalised(pa.array([template.text])).starts)
        self.required = np.flatnonzero(segments.owners % 2)
        ngrams = words.grams(NGRAM_WORDS)[: len(self.words) - NGRAM_WORDS + 1]
        # Keep more trigrams for short notices so that one changed word can't prevent a match.
        positions = winnow(ngrams, min(MAX_WINDOW, 1 + len(ngrams) // 8))
        self.fingerprints = list(
            zip(ngrams[positions].tolist(), positions.tolist(), strict=True)
        )

    def matches(
        self, text: np.ndarray, hits: dict[int, list[int]], min_coverage: float
    ) -> Iterator[_Match]:
        """Align at each shift by descending hit count, skipping those covered by earlier matches."""
        covered = set()
        for shift, positions in sorted(hits.items(), key=lambda item: -len(item[1])):
            if covered.issuperset(positions):
                continue
            window_start = max(0, shift - BAND_WORDS)
            window = text[window_start : shift + len(self.words) + BAND_WORDS].copy()
            window[[i for i in range(len(window)) if window_start + i in covered]] = 0
            window_words = set(window.tolist())
            candidate_positions = [
                i for i, word in enumerate(self.words.tolist()) if word in window_words
            ]
            if not self._suffice(candidate_positions, min_coverage):
                continue
            score, pairs = align(self.words, window, shift - window_start, BAND_WORDS)
            if self._suffice(pairs[:, 0].tolist(), min_coverage):
                first = window_start + int(pairs[0, 1])
                last = window_start + int(pairs[-1, 1])
                covered.update(range(first, last + 1))
                yield _Match(
                    score, len(pairs) / self.whole_words, self.license, first, last
                )

    def _suffice(self, positions: list[int], min_coverage: float) -> bool:
        meets_coverage = len(positions) >= max(1, min_coverage * len(self.words))
        return meets_coverage and set(positions).issuperset(self.required.tolist())


class _LicenseScanner:
    """Scans texts using an inverted index from fingerprint to (template, position) postings."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._patterns = []
        self._min_coverage = min_coverage
        for template in templates:
            self._patterns.append(_CompiledTemplate(template, template.text))
            if template.terms:
                self._patterns.append(_CompiledTemplate(template, template.terms))
        postings = defaultdict(list)
        for pattern_idx, pattern in enumerate(self._patterns):
            for fingerprint, position in pattern.fingerprints:
                postings[fingerprint].append((pattern_idx, position))
        self._fingerprints = np.array(list(postings), np.uint64)
        self._postings = list(postings.values())

    def scan(self, texts: pa.Array) -> list[list]:
        words = Words.normalised(texts)
        posting_indices = lookup_indices(self._fingerprints, words.grams(NGRAM_WORDS))
        candidates = defaultdict(lambda: defaultdict(list))
        for word_idx in np.flatnonzero(posting_indices >= 0).tolist():
            text_idx = int(words.owners[word_idx])
            text_pos = word_idx - int(words.offsets[text_idx])
            for pattern_idx, pattern_pos in self._postings[posting_indices[word_idx]]:
                candidates[text_idx, pattern_idx][text_pos - pattern_pos].append(
                    text_pos
                )

        matches_by_text = [[] for _ in range(len(texts))]
        for (text_idx, pattern_idx), hits in sorted(candidates.items()):
            hashes = words.hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            matches_by_text[text_idx].extend(
                self._patterns[pattern_idx].matches(hashes, hits, self._min_coverage)
            )
        results = [
            [
                (
                    match.license,
                    match.coverage,
                    *words.span(offset + match.first, offset + match.last),
                )
                for match in _drop_overlapping_matches(matches)
            ]
            for matches, offset in zip(
                matches_by_text, words.offsets.tolist(), strict=False
            )
        ]
        return [results]


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    covered, selected = set(), []
    for match in sorted(matches, key=lambda match: (-match.score, -match.coverage)):
        if covered.isdisjoint(span := range(match.first, match.last + 1)):
            covered.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
