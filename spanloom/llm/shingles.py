"""Word shingle sets, sorted in a global order with the rarest shingles first.

A shingle is identified by its hash. Its sort key is a positive 64-bit integer: its frequency level
(the rounded logarithm of its document frequency) followed by 57 bits of the hash. Level 0 shingles
occur in only one text; they count towards its set size but are not stored.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from spanloom.llm.batches import (
    byte_view,
    run_start_mask,
    from_bytes,
    hash_slices,
    mix64,
    lengths_to_offsets,
    runs,
)
from spanloom.llm.corpus import DistinctTexts
from spanloom.runtime.session import shuffle_partitions

HASH_BITS = 57
SKETCH_BITS = 2048

# The global order is split into two fragments per frequency level.
_FRAGMENT_SHIFT = HASH_BITS - 1
_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_RANGE = 3


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, and the row index of each hash."""
    data, offsets = byte_view(pc.ascii_lower(texts))
    starts, ends, row_ids = runs(
        (data != 0x20) & (data - np.uint8(0x09) > 0x04), offsets
    )
    word_hashes = hash_slices(data, starts, ends)
    hashes = word_hashes.copy()
    is_complete = np.ones(len(word_hashes), bool)
    for step in range(1, width):
        is_complete[-step:] = False
        is_complete[:-step] = row_ids[step:] == row_ids[:-step]
        np.copyto(
            hashes[:-step],
            mix64(hashes[:-step]) + word_hashes[step:],
            where=is_complete[:-step],
        )
    is_shingle = is_complete | run_start_mask(row_ids)
    hashes = mix64(hashes[is_shingle])
    row_ids = row_ids[is_shingle]
    _sort_within_groups(hashes, row_ids)
    distinct = run_start_mask(hashes) | run_start_mask(row_ids)
    return hashes[distinct], row_ids[distinct]


def _sort_within_groups(values: np.ndarray, group_ids: np.ndarray) -> None:
    offsets = [*np.flatnonzero(run_start_mask(group_ids)).tolist(), len(values)]
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()


def _hashes_to_counter_keys(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each shingle hash to a counter key: a hash range and a 32-bit tag within that range.

    Occasional key collisions overestimate a shingle's frequency, which is harmless.
    """
    return ((hashes >> 32) * n_ranges >> 32 << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _unpack(table: pa.Table, name: str, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the values packed into a binary column, and the number of values per row."""
    data, offsets = byte_view(table[name].combine_chunks())
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def _pack_counters(
    blocks: np.ndarray, counter_keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Pack counters into one row per block and range, which is much cheaper than a row each."""
    starts = np.flatnonzero(run_start_mask(blocks) | run_start_mask(counter_keys >> 32))
    offsets = np.append(starts, len(counter_keys))
    return pa.table(
        {
            "block": blocks[starts],
            "range": counter_keys[starts] >> 32,
            "tags": from_bytes(counter_keys.astype(np.uint32), 4 * offsets),
            "values": from_bytes(values, values.itemsize * offsets),
        }
    )


def _compute_frequency_levels(parcels: pa.Table) -> pa.Table:
    """Sum one hash range's counters and return, per block, the levels of totals above one."""
    tags, sizes = _unpack(parcels, "tags", np.uint32)
    packed = np.sort(
        tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
    )
    order = packed.astype(np.uint32)
    starts = np.flatnonzero(run_start_mask(packed >> 32))
    totals = np.add.reduceat(
        _unpack(parcels, "values", np.uint32)[0][order], starts, dtype=float
    )
    levels = np.empty(len(tags), np.uint8)
    levels[order] = np.repeat(
        np.frexp(totals)[1] - 1, np.diff(starts, append=len(tags))
    )
    repeated = np.flatnonzero(levels)
    blocks = np.repeat(parcels["block"].to_numpy(), sizes)[repeated]
    counter_keys = parcels["range"][0].as_py() << 32 | tags[repeated].astype(np.int64)
    return _pack_counters(blocks, counter_keys, levels[repeated])


def _compute_segment_bounds(
    keys: np.ndarray, row_ids: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the 1-based start and the length of each set's segment in each fragment."""
    fragments = keys >> _FRAGMENT_SHIFT
    starts = np.flatnonzero(run_start_mask(fragments) | run_start_mask(row_ids))
    segments = {
        "fragment": fragments[starts],
        "first": (starts - offsets[row_ids[starts]] + 1).astype(np.int32),
        "length": np.diff(starts, append=len(keys)).astype(np.int32),
    }
    list_offsets = np.searchsorted(starts, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(segments).to_struct_array()
    )


def build_ordered_shingle_sets(
    corpus: DistinctTexts, width: int, threshold: Fraction
) -> DataFrame:
    """Return `digest`, `size`, `shared`, `cuts` and `sketch` for each distinct text.

    `shared` lists the sorted keys of the shingles that also occur in other texts. It is empty if
    there are too few for any pair to reach `threshold`. `cuts` holds their segment bounds for each
    fragment of the global order, and `sketch` is a bitmap in which each key toggles one bit.

    Texts are hash-partitioned into evenly sized blocks that pre-aggregate their shingle counts, so
    a counter receives at most one partial count per block, however frequent its shingle is.
    """
    n_partitions = shuffle_partitions(corpus.texts.sparkSession)
    n_blocks = max(n_partitions, corpus.total_bytes // _BLOCK_BYTES)
    n_ranges = max(n_partitions, n_blocks // _BLOCKS_PER_RANGE)

    def count_shingles(block: pa.Table) -> pa.Table:
        counter_keys = np.sort(
            _hashes_to_counter_keys(
                shingle_sets(block["text"].combine_chunks(), width)[0], n_ranges
            )
        )
        starts = np.flatnonzero(run_start_mask(counter_keys))
        counts = np.diff(starts, append=len(counter_keys)).astype(np.uint32)
        return _pack_counters(
            np.full(len(starts), block["block"][0].as_py()),
            counter_keys[starts],
            counts,
        )

    def build_block_sets(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        hashes, row_ids = shingle_sets(block["text"].combine_chunks(), width)
        sizes = np.bincount(row_ids, minlength=len(block))
        tags, tags_per_range = _unpack(block_levels, "tags", np.uint32)
        repeated_keys = pd.Index(
            np.repeat(block_levels["range"].to_numpy(), tags_per_range) << 32 | tags
        )
        level_idx = repeated_keys.get_indexer(_hashes_to_counter_keys(hashes, n_ranges))
        n_shared = np.bincount(row_ids[level_idx >= 0], minlength=len(block))
        n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0

        shared_idx = np.flatnonzero((level_idx >= 0) & (n_shared > 0)[row_ids])
        levels = _unpack(block_levels, "values", np.uint8)[0][
            level_idx[shared_idx]
        ].astype(np.int64)
        keys = levels << HASH_BITS | (hashes[shared_idx] >> 64 - HASH_BITS).view(
            np.int64
        )
        _sort_within_groups(keys, row_ids[shared_idx])
        sketch_starts = lengths_to_offsets(SKETCH_BITS * (n_shared > 0))
        bits = sketch_starts[row_ids[shared_idx]] + keys % SKETCH_BITS
        sketches = np.zeros(sketch_starts[-1] // 8, np.uint8)
        np.bitwise_xor.at(sketches, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
        return pa.table(
            {
                "digest": block["digest"],
                "size": sizes,
                "shared": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_shared).astype(np.int32), keys
                ),
                "cuts": _compute_segment_bounds(
                    keys, row_ids[shared_idx], lengths_to_offsets(n_shared)
                ),
                "sketch": from_bytes(sketches, sketch_starts // 8),
            }
        )

    counter_schema = "block bigint, range bigint, tags binary, values binary"
    blocks = corpus.texts.select(
        pmod(xxhash64("digest"), lit(n_blocks)).alias("block"), "digest", "text"
    )
    blocks = blocks.repartition(n_partitions, "block").groupBy("block")
    counters = (
        blocks.applyInArrow(count_shingles, counter_schema)
        .repartition(n_partitions, "range")
        .groupBy("range")
    )
    block_levels = counters.applyInArrow(
        _compute_frequency_levels, counter_schema
    ).groupBy("block")
    schema = (
        "digest binary, size bigint, shared array<bigint>, "
        "cuts array<struct<fragment bigint, first int, length int>>, sketch binary"
    )
    return blocks.cogroup(block_levels).applyInArrow(build_block_sets, schema)
