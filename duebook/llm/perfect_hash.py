"""Minimal perfect hashing of 128-bit keys using cascaded bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from duebook.llm.words import mix, counts_to_offsets

BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known keys to unique slots from 0 to n - 1, using about 3.3 bits per key.

    Each level hashes the remaining keys into a bit array and passes colliding keys to the next
    level. A key's slot is its rank: the number of set bits before its own. Each key is a row of two
    64-bit integers.
    """

    bits: np.ndarray
    level_offsets: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            num_bits = 64 * (BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_to_positions(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        bits = np.concatenate([np.empty(0, "<u8"), *levels])
        return cls(bits, counts_to_offsets(list(map(len, levels))))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_offsets.tolist())):
            word, bit = np.divmod(
                _hash_to_positions(keys[pending], level, 64 * (end - start))
                + 64 * start,
                64,
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            found = self.bits[word] & bit_mask > 0
            ranks = self._ranks[word] + np.bitwise_count(self.bits[word] & bit_mask - 1)
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
        return slots

    @cached_property
    def _ranks(self) -> np.ndarray:
        return counts_to_offsets(np.bitwise_count(self.bits))


def _hash_to_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    high, low = keys.view(np.uint64).T
    return (mix(mix(high + level) ^ low) % num_bits).astype(np.int64)
