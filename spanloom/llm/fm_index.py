"""A compressed FM-index over one shard of strings, with matching statistics queries.

The index (Ferragina and Manzini, 2000) stores the Burrows-Wheeler transform in a wavelet tree; it
does not retain the strings or their suffix array. Matching statistics use backward search, falling
back to enclosing LCP intervals as described by Ohlebusch, Gog and Kügel (2010). Every operation is
vectorised, so all query strings advance in lockstep.

Symbols are positive integers; 0 terminates each indexed string.
"""

import numpy as np

from spanloom.llm.batches import run_start_mask, lengths_to_offsets


class BitVector:
    """A packed bit vector with a cumulative popcount before each 64-bit word, for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones = lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        ).astype(np.uint32)
        self.nbytes = self._words.nbytes + self._ones.nbytes

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masks = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ones.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & masks
        )


class WaveletTree:
    """A sequence stored as a tree of bit vectors, each splitting a range of the alphabet in two.

    Splits are balanced by frequency rather than by number of symbols, so frequent symbols have
    short paths and the tree uses at most two bits per element more than the sequence's entropy.
    """

    def __init__(self, sequence: np.ndarray, before: np.ndarray):
        """`before[s]` is the number of elements below s. The alphabet needs two or more symbols."""
        low = np.array([0])
        high = np.array([len(before) - 1])
        n_nodes = 1
        levels = []
        while len(low):
            sizes = before[high] - before[low]
            midpoint = before[low] + sizes / 2
            split = np.searchsorted(before, midpoint)
            split -= (
                before[split] - midpoint > midpoint - before[np.maximum(split - 1, 0)]
            )
            split = split.clip(low + 1, high - 1)
            is_right = sequence >= np.repeat(split.astype(sequence.dtype), sizes)

            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children = (
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, 0)
                .reshape(2, -1)
                .T
            )
            levels.append((is_right, sizes, split, children.ravel()))
            sequence = np.concatenate(
                [sequence.compress(~is_right), sequence.compress(is_right)]
            )
            sequence = sequence[np.repeat(is_internal, before[high] - before[low])]
            low = low[is_internal]
            high = high[is_internal]
            n_nodes = n_nodes + np.count_nonzero(is_internal)

        bits, sizes, self._splits, self._children = map(np.concatenate, zip(*levels))
        self.bits = BitVector(bits)
        self._starts = lengths_to_offsets(sizes)
        self._ones = self.bits.ones_before(self._starts).astype(np.int64)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks, active = np.empty_like(positions), np.arange(len(positions))
        nodes = np.zeros(len(positions), np.intp)
        while len(active):
            is_right = symbols >= self._splits.take(nodes)
            ones = self.bits.ones_before(
                self._starts.take(nodes) + positions
            ) - self._ones.take(nodes)
            ranks[active] = positions = np.where(is_right, ones, positions - ones)
            nodes = self._children.take(2 * nodes + is_right)
            internal = np.flatnonzero(nodes)
            active, nodes, symbols, positions = (
                a[internal] for a in (active, nodes, symbols, positions)
            )
        return ranks


class MinTree:
    """A range-minimum segment tree over non-negative integers, padded with trailing zeros."""

    def __init__(self, values: np.ndarray):
        self._leaves = level = 1 << len(values).bit_length()
        self._tree = np.zeros(2 * level, np.min_scalar_type(values.max(initial=0)))
        self.values = self._tree[level:]
        self.values[: len(values)] = values
        while level > 1:
            children = self._tree[level : 2 * level]
            level = level // 2
            self._tree[level : 2 * level] = np.minimum(children[::2], children[1::2])

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the index of the first value below each bound.

        Each search starts at its position (inclusive) and moves in `direction`, 1 or -1.
        """
        nodes = positions + self._leaves
        near_side = int(direction < 0)
        ascending = active = np.flatnonzero(self._tree.take(nodes) >= bounds)
        while len(ascending):
            adjacent = nodes[ascending] + direction
            nodes[ascending] = adjacent = adjacent >> ((adjacent & 1) == near_side)
            ascending = ascending[self._tree.take(adjacent) >= bounds[ascending]]
        while len(active := active[nodes[active] < self._leaves]):
            near_child = 2 * nodes[active] + near_side
            nodes[active] = near_child + direction * (
                self._tree.take(near_child) >= bounds[active]
            )
        return nodes - self._leaves


def build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array.

    Each LCP value compares a suffix with its predecessor. Terminators are treated as distinct, so
    no common prefix crosses a string boundary.
    """
    size, levels = len(text), []
    keys = np.where(text > 0, text, np.arange(-size, 0))
    while True:
        suffix_array = keys.argsort()
        ranks = np.empty(size, np.int32)
        ranks[suffix_array] = np.cumsum(run_start_mask(keys[suffix_array]))
        if ranks[suffix_array[-1]] == size:
            break
        keys = ranks.astype(np.int64) << 32
        prefix_len = 1 << len(levels)
        keys[:-prefix_len] |= ranks[prefix_len:]
        levels.append(ranks)

    lcp = np.zeros(size, np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        is_match = ranks.take(suffix_array[:-1] + lcp[1:]) == ranks.take(
            suffix_array[1:] + lcp[1:]
        )
        lcp[1:] += is_match * (1 << level)
    return suffix_array, lcp


class FMIndex:
    """A substring index over one or more strings, each tagged with a numeric document id."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array, lcp = build_suffix_and_lcp_arrays(text)
        # Reserve one extra symbol to represent all out-of-vocabulary symbols.
        self._before = lengths_to_offsets(np.bincount(text, minlength=text.max() + 2))
        self.transform = WaveletTree(text[suffix_array - 1], self._before)
        self._common = MinTree(lcp)
        self._documents, doc_ranks = np.unique(doc_ids, return_inverse=True)
        self._holders = MinTree(
            np.repeat(doc_ranks + 1, np.diff(offsets) + 1)[suffix_array]
        )

    def _prepend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Apply one backward search step to each suffix array interval."""
        symbols = np.minimum(symbols, len(self._before) - 2)
        ranks = self.transform.rank(np.tile(symbols, 2), np.concatenate([low, high]))
        return self._before.take(symbols) + ranks.reshape(2, -1)

    def _enclosing(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each parent LCP interval and its depth: truncate until more suffixes match."""
        depth = np.maximum(
            self._common.values.take(low), self._common.values.take(high)
        )
        low = self._common.nearest_below(low, np.maximum(depth, 1), -1)
        high = self._common.nearest_below(high, np.maximum(depth, 1), 1)
        return np.where(depth, low, 0), np.where(depth, high, self._before[-1]), depth

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return each query position's longest match length among documents with a smaller id."""
        lengths = np.zeros(len(symbols), np.int32)
        positions = offsets[1:] - 1
        bounds = np.searchsorted(self._documents, doc_ids) + 1
        low, depth = np.zeros((2, len(positions)), np.int64)
        high = np.full(len(positions), self._before[-1])
        active = np.arange(len(positions))
        while len(active := active[positions[active] >= offsets[active]]):
            next_low, next_high = self._prepend(
                symbols.take(positions[active]), low[active], high[active]
            )
            is_match = (
                self._holders.nearest_below(next_low, bounds[active], 1) < next_high
            )
            is_resolved = is_match | (depth[active] == 0)
            extended = active[is_match]
            resolved = active[is_resolved]
            unresolved = active[~is_resolved]
            low[extended], high[extended] = next_low[is_match], next_high[is_match]
            depth[extended] += 1
            lengths[positions[resolved]] = depth[resolved]
            positions[resolved] -= 1
            low[unresolved], high[unresolved], depth[unresolved] = self._enclosing(
                low[unresolved], high[unresolved]
            )
        return lengths
