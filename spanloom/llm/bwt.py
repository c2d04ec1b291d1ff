"""Build Burrows-Wheeler transforms (BWTs) of string shards and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and computes longest common prefix (LCP) lengths as in
Egidi and Manzini (2017). A string is encoded as its byte values plus one, then the terminator 0.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from spanloom.llm.batches import byte_view, run_start_mask, lengths_to_offsets, runs

SHARD_BYTES = 1 << 15

_PLACE_BITS = 21
_SYMBOL_BITS = 9
_SCAN_ROWS_PER_VISIT = 200


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix doubling, re-sorting only the tied suffixes."""
    size, depth = len(symbols), 4
    if size >= 1 << _PLACE_BITS:
        raise ValueError(f"A shard must hold fewer than {1 << _PLACE_BITS} symbols")
    padded = np.r_[symbols + 1, np.zeros(depth, np.int64)]
    keys = sum(
        padded[i : i + size] << _SYMBOL_BITS * (depth - 1 - i) for i in range(depth)
    )
    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        packed = np.sort(keys << _PLACE_BITS | suffixes)
        order[slots] = suffixes = packed & (1 << _PLACE_BITS) - 1
        is_run_start = run_start_mask(packed >> _PLACE_BITS)
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start) + 1
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] << _PLACE_BITS | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return order


class _InterleaveState:
    """Partially refined merge order. Each row belongs to a block of positions [`low`, `high`).

    `visited` lists, in merged order, the rows of the blocks split off in the previous pass. One
    part of each split is skipped; `behind` is true for blocks that come after the skipped part.
    """

    def __init__(self, first_col: np.ndarray):
        """Sort the rows by their first symbol. Each terminator gets its own block."""
        size = len(first_col)
        self.visited = first_col.argsort(kind="stable")
        starts = np.flatnonzero(
            run_start_mask(first_col[self.visited]) | (first_col[self.visited] == 0)
        )
        self.block, self.low, self.high = np.zeros((3, size), np.int32)
        self.behind = np.zeros(size, bool)
        self.n_blocks = len(starts)
        self._place(
            self.visited, np.arange(len(starts)), starts, np.diff(starts, append=size)
        )

    def _place(
        self, rows: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ):
        self.low[ids], self.high[ids] = starts, starts + sizes
        self.block[rows] = np.repeat(ids.astype(np.int32), sizes)

    def split(self, rows: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Split `rows` out of their blocks, grouped by `sources`, and return the boundaries."""
        blocks = self.block.take(rows)
        is_block_start = run_start_mask(blocks)
        parts = np.flatnonzero(is_block_start | run_start_mask(sources))
        sizes = np.diff(parts, append=len(rows))
        behind = self.behind.take(sources.take(parts))
        first_parts = np.flatnonzero(is_block_start.take(parts))
        n_parts = np.diff(first_parts, append=len(parts))
        offsets = parts.take(first_parts)
        parents = blocks.take(offsets).astype(np.intp)
        n_moved = np.diff(offsets, append=len(rows))

        low = self.low.take(parents)
        n_remaining = self.high.take(parents) - low - n_moved
        starts = (
            parts
            + np.repeat(low - offsets, n_parts)
            + np.repeat(n_remaining, n_parts) * behind
        )
        self.low[parents] = remainder_starts = low + np.add.reduceat(
            sizes * ~behind, first_parts
        )
        self.high[parents] = remainder_starts + n_remaining

        # The largest part of a split can be skipped (Hopcroft's rule). Visiting the block's
        # remainder instead requires a scan for its rows, so swap only if the savings justify it.
        largest = (
            np.maximum.reduceat(sizes << 32 | np.arange(len(parts)), first_parts)
            & 0xFFFFFFFF
        )
        savings = (sizes.take(largest) - n_remaining) * (n_remaining > 0)
        min_savings = max(len(self.block) / _SCAN_ROWS_PER_VISIT, len(rows) / 3)
        swapped = (savings > 0) & (savings.clip(0).sum() > min_savings)
        skip_indices = np.flatnonzero(swapped | (n_remaining == 0))
        is_new, is_visited = np.ones((2, len(parts)), bool)
        is_new[largest[n_remaining == 0]] = is_visited[largest[skip_indices]] = False

        ids = self.n_blocks - 1 + np.cumsum(is_new)
        self.n_blocks = ids[-1] + 1
        ids[largest[n_remaining == 0]] = parents[n_remaining == 0]
        self._place(rows, ids, starts, sizes)
        remainder_starts[skip_indices] = starts[largest[skip_indices]]
        self.behind[parents] = self.low.take(parents) > remainder_starts
        self.behind[ids] = starts > np.repeat(remainder_starts, n_parts)

        self.visited = rows[np.repeat(is_visited, sizes)]
        if swapped.any():
            remaining_rows = np.flatnonzero(
                np.isin(self.block, parents[swapped], kind="table")
            )
            rows = np.concatenate([self.visited, remaining_rows])
            self.visited = rows[
                self.low.take(self.block.take(rows)).argsort(kind="stable")
            ]
        return starts + sizes * ~behind


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs until they are sorted by their first `depth` symbols.

    Rows with equal prefixes form a block in the merged order. Returns the start of each row's block
    and the LCP array: each position's common prefix length with the previous, capped at `depth`.

    Each pass sorts by one more symbol and reads only the BWTs: the LF mapping takes a row to the
    row of the suffix that is one symbol longer. A block can only split where the block of those
    shorter suffixes has just split, so each pass visits only those rows.
    """
    symbols = np.concatenate(transforms)
    offsets = lengths_to_offsets(list(map(len, transforms)))
    inverse_lf = np.concatenate(
        [t.argsort(kind="stable") + offset for t, offset in zip(transforms, offsets)]
    )
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[inverse_lf] = np.arange(len(symbols))

    interleave = _InterleaveState(symbols[inverse_lf])
    lcp = np.full(len(symbols) + 1, depth, np.int16)
    lcp[interleave.low] = 0
    for prefix_length in range(1, depth):
        preceding = symbols.take(interleave.visited)
        order = preceding.argsort(kind="stable")[
            len(preceding) - np.count_nonzero(preceding) :
        ]
        if not len(order):
            break
        rows = lf_mapping.take(interleave.visited).take(order).astype(np.intp)
        boundaries = interleave.split(
            rows, interleave.block.take(interleave.visited).take(order)
        )
        lcp[boundaries] = np.minimum(lcp.take(boundaries), prefix_length)
    return interleave.low.take(interleave.block), lcp[:-1]


def find_repeated_ranges(
    strings: pa.Array, copies: np.ndarray, length: int, shard_bytes: int = SHARD_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return string index, start and end of ranges covered by repeated `length`-byte substrings.

    String i is counted `copies[i]` times. Ranges within a string may overlap.
    """
    n_shards = min(len(strings), byte_view(strings)[1][-1] // shard_bytes + 2)
    shard_ids = np.arange(len(strings)) % n_shards
    string_order = shard_ids.argsort(kind="stable")
    data, offsets = byte_view(strings.take(string_order))
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    offsets += np.arange(len(offsets))
    boundaries = offsets[lengths_to_offsets(np.bincount(shard_ids))]

    shards = np.split(symbols, boundaries[1:-1])
    suffix_arrays = [suffix_array(shard) for shard in shards]
    block_starts, lcp = merge(
        [shard[sa - 1] for shard, sa in zip(shards, suffix_arrays)], length
    )

    interval_ids = np.empty(len(symbols), np.intp)
    positions = np.concatenate(
        [sa + start for sa, start in zip(suffix_arrays, boundaries)]
    )
    interval_ids[positions] = np.cumsum(lcp < length)[block_starts]
    sizes = np.diff(offsets)
    in_bounds = np.repeat(offsets[1:], sizes) - np.arange(len(symbols)) > length
    occurrences = np.bincount(interval_ids, np.repeat(copies[string_order], sizes))
    starts, ends, indices = runs(in_bounds & (occurrences > 1)[interval_ids], offsets)
    return (
        string_order[indices],
        starts - offsets[indices],
        ends - offsets[indices] + length - 1,
    )
