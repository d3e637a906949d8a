"""A single island of a grouping genetic algorithm for bin packing.

Genes are whole bins, as in Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996).
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_BINS_INJECTED = 4
_MAX_BINS_MUTATED = 3
# Noise applied to item lengths to vary the packing order of every initial individual except the first.
_INITIAL_POPULATION_NOISE = 0.1


@dataclass(frozen=True)
class Island:
    """Evolves packings of one set of items. A packing is an array of each item's bin id, numbered contiguously."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, bins: np.ndarray) -> np.ndarray:
        is_placed = bins != _UNPLACED
        return np.bincount(bins[is_placed], self.lengths[is_placed]).astype(np.int64)

    def fitness(self, bins: np.ndarray) -> float:
        """Score a packing. Fewer bins score higher, and ties favour free space concentrated in fewer bins."""
        fills = self.fills(bins)
        return float(np.mean((fills / self.capacity) ** 2)) - len(fills)

    def is_optimal(self, bins: np.ndarray) -> bool:
        """Return whether the bin count meets the lower bound set by the items' total length."""
        return int(bins.max()) * self.capacity < max(self.lengths.sum(), 1)

    def evolve(
        self, population: list[np.ndarray], size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Breed ``num_offspring`` packings and return the best ``size``, fittest first, or just an optimal one."""
        ranked = [(self.fitness(bins), bins) for bins in population]
        for _ in range(num_offspring + max(size - len(ranked), 0)):
            ranked = sorted(ranked, key=lambda member: -member[0])[:size]
            if ranked and self.is_optimal(ranked[0][1]):
                return [ranked[0][1]]
            if len(ranked) < size:
                child = self.founder(_INITIAL_POPULATION_NOISE if ranked else 0)
            else:
                recipient_index, donor_index = sorted(
                    self.random.choice(size, 2, replace=False)
                )
                child = self.cross(ranked[recipient_index][1], ranked[donor_index][1])
            fitness = self.fitness(child)
            if len(ranked) < size or all(
                fitness != other_fitness for other_fitness, _ in ranked
            ):
                ranked.append((fitness, child))
        return [
            bins for _, bins in sorted(ranked, key=lambda member: -member[0])[:size]
        ]

    def founder(self, noise: float) -> np.ndarray:
        """Build an initial packing with best-fit decreasing, perturbing the sort order by ``noise``."""
        noisy_lengths = self.lengths * self.random.lognormal(
            0, noise, len(self.lengths)
        )
        return self.best_fit(
            np.full(len(self.lengths), _UNPLACED),
            np.argsort(-noisy_lengths, kind="stable"),
        )

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's well-filled bins into the recipient.

        Recipient bins that contain an injected item are removed, along with a few underfilled bins as a mutation.
        The displaced items are reinserted using best fit.
        """
        donor_fills = self.fills(donor)
        recipient_slack = self.capacity - self.fills(recipient)
        # Favour donor bins whose items are in underfilled recipient bins, since these offer the largest gain.
        weights = (np.bincount(donor, recipient_slack[recipient]) + 1) * (
            donor_fills >= np.median(donor_fills)
        )
        is_injected = np.isin(donor, self._draw(weights, _MAX_BINS_INJECTED))
        is_removed = np.isin(
            recipient,
            np.r_[
                recipient[is_injected],
                self._draw(np.sqrt(recipient_slack), _MAX_BINS_MUTATED),
            ],
        )
        child = np.where(is_injected, donor + len(recipient_slack), recipient)
        is_placed = is_injected | ~is_removed
        child[is_placed] = np.unique(child[is_placed], return_inverse=True)[1]
        child[~is_placed] = _UNPLACED
        self._trade_up(child)
        return self.best_fit(child, self._unplaced(child))

    def best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items``, in order, to the tightest bin that fits it, opening a new bin if none does."""
        bins_by_slack = sorted(
            (slack, bin_id)
            for bin_id, slack in enumerate((self.capacity - self.fills(bins)).tolist())
        )
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            index = bisect_left(bins_by_slack, (length, 0))
            slack, bin_id = (
                bins_by_slack.pop(index)
                if index < len(bins_by_slack)
                else (self.capacity, len(bins_by_slack))
            )
            insort(bins_by_slack, (slack - length, bin_id))
            bins[item] = bin_id
        return bins

    def _trade_up(self, bins: np.ndarray) -> None:
        """Swap unplaced items with shorter placed ones, which fills bins and leaves easier items to place."""
        slack = np.append(self.capacity - self.fills(bins), 0)
        for item in self._unplaced(bins):
            gains = self.lengths[item] - self.lengths
            gains[gains > slack[bins]] = 0
            swap_item = gains.argmax()
            if gains[swap_item] > 0:
                slack[bins[swap_item]] -= gains[swap_item]
                bins[item], bins[swap_item] = bins[swap_item], _UNPLACED

    def _unplaced(self, bins: np.ndarray) -> np.ndarray:
        """Return the indices of unplaced items, longest first."""
        items = np.flatnonzero(bins == _UNPLACED)
        return items[np.argsort(-self.lengths[items], kind="stable")]

    def _draw(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        return self.random.choice(
            len(weights),
            self.random.integers(1, max_samples + 1),
            p=weights / weights.sum(),
        )
