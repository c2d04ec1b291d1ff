"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing maps each item to a bin index. Genes represent whole bins rather than individual items.
"""

from bisect import bisect_left, insort

import numpy as np

_INJECTED_BINS = 4
_EMPTIED_BINS = 3


class Island:
    """Initializes and evolves a population of packings for a fixed set of items."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self._sizes = sizes
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = bin_count_lower_bound(sizes, capacity)

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._sizes).astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Score a packing by bin count, breaking ties in favour of full and nearly empty bins."""
        fill_ratios = self.loads(packing) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() < self._fewest_bins

    def found(self, pop_size: int) -> list[np.ndarray]:
        """Initialize a population using best-fit decreasing with increasingly noisy item orders."""
        population = []
        while len(population) < pop_size and not any(map(self.is_optimal, population)):
            order = self._largest_first(
                np.arange(len(self._sizes)), 0.03 * len(population)
            )
            population.append(self._best_fit(np.full(len(order), -1), order))
        return population

    def evolve(
        self, population: list[np.ndarray], pop_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Generate up to `n_children` offspring and return the top `pop_size` packings, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_children):
            costs = sorted(by_cost)[:pop_size]
            if self.is_optimal(by_cost[costs[0]]):
                break
            rank_a, rank_b, donor_rank = self._random.integers(len(costs), size=3)
            child = self.cross(
                by_cost[costs[min(rank_a, rank_b)]], by_cost[costs[donor_rank]]
            )
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:pop_size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled `donor` bins, drop overlapping bins, and repair.

        Prefers donor bins whose items are in underfilled bins of `receiver`. As a mutation, a few
        underfilled bins are also emptied, and unassigned items are reinserted in a noisy order.
        """
        receiver_loads = self.loads(receiver)
        donor_loads = self.loads(donor)
        gain = (
            np.bincount(donor, donor_loads[donor] - receiver_loads[receiver]).clip(0)
            + 1
        )
        scores = (
            gain
            * self._random.random(len(gain))
            * (donor_loads >= np.median(donor_loads))
        )
        is_injected = np.isin(
            donor, np.argsort(-scores)[: min(_INJECTED_BINS, len(scores) // 2)]
        )
        waste = (self._capacity - receiver_loads) * self._random.exponential(
            size=len(receiver_loads)
        )
        emptied_bins = np.r_[receiver[is_injected], np.argsort(-waste)[:_EMPTIED_BINS]]
        child = np.where(np.isin(receiver, emptied_bins), -1, receiver)
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        self._trade_up(child)
        unassigned = np.flatnonzero(child < 0)
        return self._best_fit(
            child, self._largest_first(unassigned, self._random.random())
        )

    def _largest_first(self, items: np.ndarray, noise_std: float) -> np.ndarray:
        noise = self._random.normal(1, noise_std, len(items))
        return items[np.argsort(-self._sizes[items] * noise, kind="stable")]

    def _room(self, packing: np.ndarray) -> np.ndarray:
        """Return the free space of each bin, ignoring unassigned items (bin -1)."""
        return self._capacity - np.bincount(packing + 1, self._sizes)[1:].astype(
            np.int64
        )

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unassigned items with smaller packed items, which are easier to reinsert later."""
        free_space = np.append(self._room(packing), 0)
        candidates = np.flatnonzero(free_space[packing] > 0)
        bins = packing[candidates]
        sizes = self._sizes[candidates]
        unassigned = np.flatnonzero(packing < 0).tolist()
        while unassigned and len(candidates):
            item = unassigned.pop()
            gains = self._sizes[item] - sizes
            gains[gains > free_space[bins]] = 0
            best = gains.argmax()
            if gains[best] > 0:
                packing[item], packing[candidates[best]] = bins[best], -1
                free_space[bins[best]] -= gains[best]
                unassigned.append(candidates[best])
                candidates[best], sizes[best] = item, self._sizes[item]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of `items` to the fullest bin it fits in, then renumber the bins from 0."""
        slack = self._room(packing)
        usable = (slack >= self._sizes[items].min(initial=self._capacity)) & (
            slack < self._capacity
        )
        open_bins = sorted(zip(slack[usable].tolist(), np.flatnonzero(usable).tolist()))
        next_bin, assignments = len(slack), []
        for size in self._sizes[items].tolist():
            position = bisect_left(open_bins, (size, 0))
            if position < len(open_bins):
                free_space, bin_id = open_bins.pop(position)
            else:
                free_space = self._capacity
                bin_id = next_bin
                next_bin = next_bin + 1
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
            assignments.append(bin_id)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth L2 lower bound on the number of bins.

    Each size up to half the capacity is tried as a cutoff. Items too large to share a bin with an
    item of that size count as whole bins, and items below the cutoff are ignored.
    """
    sorted_sizes = np.sort(sizes)
    prefix_sums = np.r_[0, np.cumsum(sorted_sizes)]
    cutoffs = np.r_[0, sorted_sizes[2 * sorted_sizes <= capacity]]
    start = np.searchsorted(sorted_sizes, cutoffs)
    stop = np.searchsorted(sorted_sizes, capacity - cutoffs, "right")
    bounds = (
        len(sorted_sizes) - stop - (prefix_sums[start] - prefix_sums[stop]) // capacity
    )
    return max(int(bounds.max()), int(np.count_nonzero(2 * sorted_sizes > capacity)))
