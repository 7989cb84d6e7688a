"""Nearest-neighbour search in one block of vectors using query-aware LSH (Huang et al., 2015).

Each random projection is stored as a sorted array. A vector *collides* with a query in a projection
if it falls within a window centred on the query's projected value. Nearby vectors collide in more
projections than distant ones. Widening the windows (*virtual rehashing*) increases the search
radius without rebuilding the index. Only candidates that reach the collision threshold are verified
by computing their exact cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Windows are expanded to page boundaries in the sorted arrays.
PAGES = 256
# Window half-width per unit of radius, chosen to best discriminate between similar distances.
REACH = 1.5
QUERY_BATCH_SIZE = 8


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Tuning parameters for a search over unit vectors, whose distances range from 0 to 2.

    The collision threshold is ``margin`` standard deviations below the expected count for a vector
    at the search radius. With the defaults, such a vector is verified with about 98% probability.
    """

    projections: int = 256
    margin: float = 2.0
    first_radius: float = 0.25
    growth: float = 2.0
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum collision count for a vector to become a candidate."""
        collision_prob = math.erf(REACH / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(self.projections * collision_prob - self.margin * stddev)


class CollisionIndex:
    """An index of sorted random projections over non-zero vectors of the same dimension."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: CollisionSearchConfig
    ) -> None:
        self._ids, self._search = ids, config
        self._vectors, self._norms = _rescale_vectors(vectors)
        rng = np.random.default_rng(config.seed)
        self._directions = rng.standard_normal((config.projections, vectors.shape[1]))
        projected = self._directions @ self._vectors.T / self._norms
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)

        # Store a prefix bitmap at each page boundary, so any window is the XOR of two bitmaps.
        self._page_size = math.ceil(len(ids) / PAGES)
        bitmaps = np.zeros(
            (config.projections, PAGES + 1, math.ceil(len(ids) / 64)), np.uint64
        )
        self._rows = np.arange(config.projections)[:, None]
        indices = (self._rows, np.arange(len(ids)) // self._page_size + 1, order // 64)
        bits = np.uint64(1) << (order % 64).astype(np.uint64)
        np.add.at(
            bitmaps.ravel(),
            np.ravel_multi_index(indices, bitmaps.shape).ravel(),
            bits.ravel(),
        )
        self._before = np.cumsum(bitmaps, axis=1, out=bitmaps)

    def improve(
        self, top_k: list[list], ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        """Update each query's top ``k`` (id, cosine similarity) pairs in place, excluding its own ID.

        A query's radius grows until its k-th neighbour lies within it, or all vectors are verified.
        """
        queries, norms = _rescale_vectors(queries)
        centres = self._directions @ queries.T / norms
        unverified = ids[:, None] != self._ids
        radii = np.array([_kth_best_distance(neighbours, k) for neighbours in top_k])
        radii[np.isinf(radii) | (radii < self._search.first_radius)] = (
            self._search.first_radius
        )
        active = list(range(len(ids)))
        while active:
            counts = self.collisions(centres[:, active], radii[active])
            candidate_masks = (counts >= self._search.threshold) & unverified[active]
            unverified[active] &= ~candidate_masks
            query_indices, active = active, []
            for query_idx, candidate_mask in zip(
                query_indices, candidate_masks, strict=True
            ):
                if candidate_mask.any():
                    similarities = (
                        self._vectors[candidate_mask] * queries[query_idx]
                    ).sum(axis=1)
                    similarities /= self._norms[candidate_mask] * norms[query_idx]
                    top_k[query_idx][:] = _merge_top_k(
                        top_k[query_idx], self._ids[candidate_mask], similarities, k
                    )
                kth_distance = _kth_best_distance(top_k[query_idx], k)
                if kth_distance > radii[query_idx] and unverified[query_idx].any():
                    radii[query_idx] = min(
                        kth_distance, radii[query_idx] * self._search.growth
                    )
                    active.append(query_idx)
        return top_k

    def collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each (query, vector) pair, count the query's windows that contain the vector."""
        bounds = np.stack([centres - REACH * radii, centres + REACH * radii], axis=1)
        ranks = np.stack(list(map(np.searchsorted, self._sorted, bounds)))
        start_pages = ranks[:, 0] // self._page_size
        end_pages = -(-ranks[:, 1] // self._page_size)
        counts = []
        for start in range(0, len(radii), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            window_bitmaps = self._before[self._rows, end_pages[:, batch]]
            window_bitmaps ^= self._before[self._rows, start_pages[:, batch]]
            counts.append(_count_bits(window_bitmaps)[:, : len(self._ids)])
        return np.concatenate(counts)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms, using exact power-of-two scaling to avoid overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Count the set bits at each position along the first axis, using bit-sliced addition."""
    bit_planes = [bitmaps]
    while len(bit_planes[0]) > 1:
        if len(bit_planes[0]) % 2:
            bit_planes = [
                np.concatenate([plane, np.zeros_like(plane[:1])])
                for plane in bit_planes
            ]
        half = len(bit_planes[0]) // 2
        carry = None
        sums = []
        for plane in bit_planes:
            xor_bits = plane[:half] ^ plane[half:]
            and_bits = plane[:half] & plane[half:]
            sums.append(xor_bits if carry is None else xor_bits ^ carry)
            carry = and_bits if carry is None else and_bits | xor_bits & carry
        bit_planes = [*sums, carry]
    counts = np.uint16(0)
    for plane in reversed(bit_planes):
        counts = 2 * counts + np.unpackbits(
            plane[0].view(np.uint8), axis=1, bitorder="little"
        )
    return counts


def _kth_best_distance(top_k: list, k: int) -> float:
    """Return the unit-vector distance to the k-th neighbour, or infinity if there are fewer than k."""
    return math.sqrt(max(0.0, 2 - 2 * top_k[-1][1])) if len(top_k) == k else math.inf


def _merge_top_k(
    top_k: list, ids: np.ndarray, similarities: np.ndarray, k: int
) -> list[tuple[int, float]]:
    """Merge candidates into the top ``k`` distinct IDs by similarity, breaking ties by lowest ID."""
    similarity_by_id = {}
    for idx in np.lexsort((ids, -similarities)):
        similarity_by_id.setdefault(int(ids[idx]), float(similarities[idx]))
        if len(similarity_by_id) == k:
            break
    for neighbour_id, similarity in top_k:
        similarity_by_id[neighbour_id] = max(
            similarity, similarity_by_id.get(neighbour_id, similarity)
        )
    return sorted(similarity_by_id.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
