"""A grouping genetic algorithm for bin packing (based on Falkenauer, 1996), run on one island.

A *packing* is an array that maps each item to its bin. Bins are numbered consecutively from 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
INJECTED_BINS = 12
MUTATED_BINS = 3
ORDER_NOISE = 0.1


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Return the evolved population, best first. Stop early if the lower bound is reached."""
        empty_packing = np.full(len(self.lengths), UNPLACED)
        population = sorted(
            population or [self.best_fit(empty_packing, noise=0)], key=self.cost
        )[:population_size]
        min_bins = self.lower_bound()
        for _ in range(num_offspring):
            if self.cost(population[0])[0] <= min_bins:
                return population[:1]
            if len(population) < population_size:
                child = self.best_fit(empty_packing)
            else:
                child = self.crossover(
                    self._select(population), self._select(population)
                )
                if any(
                    self.cost(child) == self.cost(individual)
                    for individual in population
                ):
                    continue
            insort(population, child, key=self.cost)
            del population[population_size:]
        return population

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key that prefers fewer bins, then more uneven loads.

        Uneven loads are better because some bin is then closer to being emptied.
        """
        loads = self._fills(packing)
        return len(loads), -float(loads @ loads)

    def lower_bound(self) -> int:
        """Return a lower bound on the bin count, from total volume and items over half capacity."""
        volume_bound = -(-int(self.lengths.sum()) // self.capacity)
        return max(1, volume_bound, int((2 * self.lengths > self.capacity).sum()))

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Build a child from some of the donor's fullest bins and the receiver's unaffected bins.

        Receiver bins that contain a duplicate of an injected item are removed. A few lightly loaded
        receiver bins are also removed as a mutation. Displaced items may be swapped with shorter
        placed items, and any that are left unplaced are reinserted using best fit.
        """
        fullest_first = np.argsort(-self._fills(donor), kind="stable")
        is_injected = np.isin(donor, self._some_of_first(fullest_first, INJECTED_BINS))
        emptiest_first = np.argsort(self._fills(receiver), kind="stable")
        mutated_bins = [
            emptiest_first[0],
            *self._some_of_first(emptiest_first, MUTATED_BINS),
        ]
        is_displaced = np.isin(
            receiver, np.concatenate([receiver[is_injected], mutated_bins])
        )
        child = np.where(is_displaced, UNPLACED, receiver)
        child = np.where(is_injected, donor + len(emptiest_first), child)
        return self.best_fit(self._exchange(child))

    def best_fit(
        self, partial_packing: np.ndarray, noise: float = ORDER_NOISE
    ) -> np.ndarray:
        """Assign each unplaced item, roughly longest first, to the fullest bin it fits in."""
        packing = partial_packing.copy()
        is_placed = partial_packing != UNPLACED
        packing[is_placed] = np.unique(partial_packing[is_placed], return_inverse=True)[
            1
        ]
        free_space = self.capacity - np.bincount(
            packing[is_placed], self.lengths[is_placed]
        ).astype(int)
        num_bins = len(free_space)
        open_bins = sorted(zip(free_space.tolist(), range(num_bins), strict=True))
        items = np.flatnonzero(~is_placed)
        priority = self.lengths[items] * (
            1 + noise * self.random.standard_normal(len(items))
        )
        items = items[np.argsort(-priority, kind="stable")]
        for item, length in zip(
            items.tolist(), self.lengths[items].tolist(), strict=True
        ):
            index = bisect_left(open_bins, (length, 0))
            if index == len(open_bins):
                open_bins.append((self.capacity, num_bins))
                num_bins += 1
            remaining_capacity, bin_id = open_bins.pop(index)
            packing[item] = bin_id
            insort(open_bins, (remaining_capacity - length, bin_id))
        return packing

    def _exchange(self, partial_packing: np.ndarray) -> np.ndarray:
        """Swap each unplaced item with the shorter placed item that gives the tightest fit, if any."""
        packing = partial_packing.copy()
        is_placed = partial_packing != UNPLACED
        # Append a sentinel bin with no free space for UNPLACED (-1) to index.
        free_space = np.append(
            self.capacity - np.bincount(packing[is_placed], self.lengths[is_placed]), 0
        )
        for item in self.random.permutation(np.flatnonzero(~is_placed)):
            gains = self.lengths[item] - self.lengths
            candidates = np.flatnonzero((gains > 0) & (gains <= free_space[packing]))
            if len(candidates):
                evicted = candidates[
                    (free_space[packing[candidates]] - gains[candidates]).argmin()
                ]
                free_space[packing[evicted]] -= gains[evicted]
                packing[item], packing[evicted] = packing[evicted], UNPLACED
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    def _select(self, population: list[np.ndarray]) -> np.ndarray:
        """Select a parent from the sorted population by binary tournament."""
        return population[self.random.integers(len(population), size=2).min()]

    def _some_of_first(self, bins: np.ndarray, max_bins: int) -> np.ndarray:
        first_half = bins[: len(bins) // 2 + 1]
        return self.random.permutation(first_half)[
            : self.random.integers(1, max_bins + 1)
        ]
