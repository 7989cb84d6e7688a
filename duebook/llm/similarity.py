"""Word shingling, fast similarity sketches and exact Jaccard comparison."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    distinct,
    mix,
    counts_to_offsets,
    offsets_to_parent_indices,
)

EMPTY_BIN = np.iinfo(np.uint64).max
VALUE_BITS = 44
MATRIX_COLUMNS = 8_192


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``percent``. Each band has ``band_rows`` sketch values, and the number of bands limits
    the false negative rate to ``miss_rate`` for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and a percentage from 1 to 100"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet ``miss_rate``."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes. A text shorter than a shingle counts as one."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        ngrams = words.grams(self.shingle_words)
        return [
            distinct(ngrams[start:end][: max(1, end - start - self.shingle_words + 1)])
            for start, end in pairwise(words.offsets.tolist())
        ]

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band of the set's sketch, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        sketch = fast_sketch(shingles, self.bands * self.band_rows)
        return mix(sketch).reshape(-1, self.band_rows).sum(axis=1).view(np.int64)

    def linked(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the adjacency matrix of a few non-empty sets, using exact Jaccard similarity."""
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets, sizes)
        return 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )


def fast_sketch(elements: np.ndarray, bins: int) -> np.ndarray:
    """Compute the fast similarity sketch of a non-empty set of hashes (Dahlgaard et al., 2017).

    Each pass hashes every element to a bin, and a bin keeps the minimum value from the first pass
    that fills it. Pass ``bins + b`` assigns all elements to bin ``b``, so no bin stays empty. Two
    sketches match in a bin with probability equal to the Jaccard similarity, and the number of
    matches satisfies Chernoff bounds. The expected time is ``O(len(elements) + bins * log(bins))``.
    """
    sketch = np.full(bins, EMPTY_BIN, np.uint64)
    passes_per_batch = math.ceil(bins * (math.log(bins) + 2) / len(elements))
    multipliers, pass_prefixes = _build_pass_params(bins)
    for start in range(0, bins, passes_per_batch):
        passes = slice(start, min(start + passes_per_batch, bins))
        hashes = elements * multipliers[passes] >> 64 - VALUE_BITS
        bin_indices = (hashes * bins >> VALUE_BITS).view(np.int64)
        np.minimum.at(
            sketch, bin_indices.ravel(), (hashes | pass_prefixes[passes]).ravel()
        )
        if sketch.max() < EMPTY_BIN:
            return sketch
    fallback = (
        elements * multipliers[bins:] >> 64 - VALUE_BITS | pass_prefixes[bins:]
    ).min(axis=1)
    return np.minimum(sketch, fallback)


@cache
def _build_pass_params(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each pass's odd hash multiplier and its pass number shifted above the value bits."""
    pass_numbers = np.arange(1, 2 * bins + 1, dtype=np.uint64)[:, None]
    return mix(pass_numbers * GOLDEN_RATIO_64) | 1, pass_numbers << VALUE_BITS


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared elements."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_duplicate = np.diff(elements[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    rows = offsets_to_parent_indices(counts_to_offsets(sizes))[order][
        equals_prev | equals_next
    ]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    num_columns = columns.max(initial=-1) + 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, num_columns, MATRIX_COLUMNS):
        block = slice(*np.searchsorted(columns, [start, start + MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets), min(MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
