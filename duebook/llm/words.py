"""Vectorized word and n-gram extraction using NumPy arrays of offsets and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

_NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every bit affects every other."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment boundaries in ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def lookup_indices(vocabulary: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in the vocabulary, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(vocabulary)).fill_null(-1).to_numpy()


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8 bytes, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


class Words:
    """Word boundaries for a chunk of texts stored in the newline-separated buffer ``data``.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at ``text_starts[t]`` and contains
    the words from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, word_mask_fn: Callable[[bytes], np.ndarray]
    ) -> None:
        encoded = encode_utf8(texts)
        # Pad the buffer so an eight-byte read from any position in a word stays in bounds.
        joined = b"\n".join([b"", *encoded, b"\n" * 8])
        word_mask = word_mask_fn(joined)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.text_starts = counts_to_offsets([len(text) + 1 for text in encoded]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, preserving case and punctuation."""
        return cls(
            texts, lambda data: np.frombuffer(data.translate(_NON_SPACE_MASK), bool)
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Lowercase texts and split them on whitespace and punctuation."""
        return cls(pc.utf8_lower(texts), _non_punctuation_mask)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word, as a little-endian integer."""
        return self.read(self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word."""
        sums = mix(self.heads) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        block_offsets = counts_to_offsets((self.lengths[long_words] - 1) // 8)
        parent_indices = offsets_to_parent_indices(block_offsets)
        byte_offsets = 8 * (
            np.arange(len(parent_indices)) - block_offsets[parent_indices] + 1
        )
        word_indices = long_words[parent_indices]
        tail_blocks = self.read(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        sums[long_words] += np.add.reduceat(
            mix(mix(tail_blocks) + byte_offsets.astype(np.uint64)), block_offsets[:-1]
        )
        return mix(sums)

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset in ``data`` as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        ngrams = self.hashes.copy()
        for step in range(1, n):
            ngrams *= GOLDEN_RATIO_64
            ngrams[:-step] += self.hashes[step:] * (
                self.owners[step:] == self.owners[:-step]
            )
        return mix(ngrams)

    def span(self, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the start and end code point offsets of an inclusive word range in its text."""
        byte_offsets = np.array(
            [
                self.text_starts[self.owners[first_word]],
                self.starts[first_word],
                self.ends[last_word],
            ]
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)
        ).tolist()
        return start - text_start, end - text_start

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data >> 6 == 2)


def _non_punctuation_mask(data: bytes) -> np.ndarray:
    """Build a byte mask excluding ASCII, Latin-1, General Punctuation and CJK spaces and symbols."""
    word_mask = np.frombuffer(data.translate(_ALPHANUMERIC_MASK), bool).copy()
    values = np.frombuffer(data, np.uint8)
    latin1_starts = np.flatnonzero(values == 0xC2)
    three_byte_starts = np.flatnonzero(
        ((values[:-1] == 0xE2) | (values[:-1] == 0xE3)) & (values[1:] == 0x80)
    )
    word_mask[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                three_byte_starts,
                three_byte_starts + 1,
                three_byte_starts + 2,
            ]
        )
    ] = False
    return word_mask
