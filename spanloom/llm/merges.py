"""Vectorised application of byte-level BPE merges to batches of text pieces."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from spanloom.llm.batches import (
    byte_view,
    run_start_mask,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Token ids are serialised as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

_NO_MERGE_RANK = np.iinfo(np.int32).max
_MAX_VECTORISED_BYTES = 96


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


class MergeTable:
    """BPE merge rules loaded from the `model` section of a tokenizer file.

    Merges must be in training order, so that none uses a token produced by a later one. This
    guarantees that they apply in increasing rank order, which `encode` and `lookahead` rely on.
    """

    def __init__(self, model: dict):
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(
                f"Expected a BPE model without {', '.join(unsupported_options)}"
            )
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = np.array(merges, np.int64).reshape(-1, 3)
        left, right, merged = self._merges.T
        self._made = merged.astype(np.int32)
        self._pairs = pd.Index(left << 32 | right)
        self._inner = np.array([vocabulary[c] for c in byte_alphabet()], np.int32)
        self._final = np.array(
            [vocabulary[c + suffix] for c in byte_alphabet()], np.int32
        )

        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[merged] = ranks = np.arange(len(merged))
        if not self._pairs.is_unique or np.any(
            np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks
        ):
            raise ValueError("The merge list is not in training order")

    def lookahead(self, token_bytes: np.ndarray) -> int:
        """Return how many bytes must follow a token before further text can no longer change it.

        Text after a split point affects earlier tokens only through a chain of merges of increasing
        rank, each of which moves the affected boundary one token to the left. For each token that
        can directly follow that boundary, `max_shift` holds the furthest it can have moved.
        """
        sizes = token_bytes.tolist()
        max_shift = [0] * len(sizes)
        for left, right, merged in self._merges.tolist():
            max_shift[left] = max(max_shift[left], max_shift[right] + sizes[left])
            max_shift[merged] = max(max_shift[merged], max_shift[left])
        return max(max_shift)

    def encode(self, pieces: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each piece. Pieces must be non-empty."""
        data, offsets = byte_view(pieces)
        tokens = self._inner[data]
        tokens[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORISED_BYTES
        self._merge_in_lockstep(tokens, offsets[:-1][is_short], lengths[is_short])
        if not is_short.all():
            rank_by_pair = dict(zip(self._pairs.tolist(), range(len(self._pairs))))
            for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
                tokens[start:end] = self._merge_by_heap(
                    tokens[start:end].tolist(), rank_by_pair
                )
        valid_idx = np.flatnonzero(tokens >= 0)
        ids = tokens[valid_idx].astype(TOKEN_ID)
        return from_bytes(ids, TOKEN_ID.itemsize * np.searchsorted(valid_idx, offsets))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return pair_idx.astype(np.int32) & _NO_MERGE_RANK

    def _merge_in_lockstep(
        self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply each piece's lowest-rank merge per pass, in place. Removed tokens are set to -1."""
        positions = concat_ranges(starts, sizes).astype(np.int32)
        ranks = self._ranks(tokens[positions], tokens.take(positions + 1, mode="clip"))
        while len(sizes):
            offsets = lengths_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != _NO_MERGE_RANK
            target_ranks = np.repeat(np.where(has_merge, min_ranks, -1), sizes)
            merge_idx = _leftmost_disjoint(np.flatnonzero(ranks == target_ranks))
            tokens[positions[merge_idx]] = self._made[ranks[merge_idx]]
            tokens[positions[merge_idx + 1]] = -1

            merged = tokens[positions[merge_idx]]
            ranks[merge_idx - 1] = self._ranks(tokens[positions[merge_idx - 1]], merged)
            ranks[merge_idx] = self._ranks(
                merged, tokens[positions.take(merge_idx + 2, mode="clip")]
            )
            active = target_ranks >= 0
            active[merge_idx + 1] = False
            sizes = np.add.reduceat(active, offsets[:-1], dtype=np.int32)[has_merge]
            active = np.flatnonzero(active)
            positions = positions[active]
            ranks = ranks[active]

    def _merge_by_heap(
        self, tokens: list[int], rank_by_pair: dict[int, int]
    ) -> list[int]:
        """Merge one long piece in O(n log n) using a min-heap. Removed tokens are set to -1."""
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == size:
                return None
            return rank_by_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(size)
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_pair_rank(pos):
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._made[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for affected_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(affected_pos)) is not None:
                    heapq.heappush(heap, (rank, affected_pos))
        return tokens


def _leftmost_disjoint(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs, as in `aaaa`, keeping the first, third, etc. of each consecutive run."""
    index = np.arange(len(positions))
    is_run_start = run_start_mask(positions - index)
    if is_run_start.all():
        return positions
    return positions[(index - np.maximum.accumulate(index * is_run_start)) % 2 == 0]
