"""Count the matches of each shingle set, using tiles to avoid materializing pairs.

Each matching pair is counted once, in the bucket of its first shared key.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from spanloom.llm.batches import group_starts, align_batches_to_groups
from spanloom.llm.jaccard_candidates import prefix_postings
from spanloom.runtime.scratch import stage

_KEY_BATCH_SIZE = 4096


def _count_pairwise_overlaps(
    keys: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return the matrix of shared key counts for each pair of sets, with a zero diagonal."""
    _, key_ids, key_counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_shared = key_counts[key_ids] > 1
    columns = (np.cumsum(key_counts > 1) - 1)[key_ids[is_shared]]
    set_ids = set_ids[is_shared]
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _KEY_BATCH_SIZE):
        in_batch = (start <= columns) & (columns < start + _KEY_BATCH_SIZE)
        incidence = np.zeros((n_sets, columns[in_batch].max() - start + 1), np.float32)
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, 0)
    return overlaps


def _count_tile_links(tile: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    sizes, copies, block_ids = (
        tile[name].to_numpy() for name in ("size", "copies", "own")
    )
    keys = tile["shared"].flatten().to_numpy()
    set_ids = np.repeat(np.arange(len(tile)), tile["shared"].value_lengths())
    is_earlier = keys < tile["key"][0].as_py()
    overlaps = _count_pairwise_overlaps(keys, set_ids, len(tile))
    unions = np.add.outer(sizes, sizes) - overlaps
    is_match = overlaps * threshold.denominator >= unions * threshold.numerator
    is_match &= (
        _count_pairwise_overlaps(keys[is_earlier], set_ids[is_earlier], len(tile)) == 0
    )
    if tile["row"][0] != tile["col"][0]:
        is_match &= block_ids[:, None] != block_ids
    return is_match @ copies


def link_counts(sets: DataFrame, threshold: Fraction, tile_sets: int) -> DataFrame:
    """Return `node` and `others` (total `copies` of its matching sets), omitting unmatched sets."""

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, *tile_keys):
            starts = group_starts(batch, *tile_keys).tolist()
            spans = map(slice, starts, [*starts[1:], len(batch)])
            n_matches = np.concatenate(
                [_count_tile_links(batch[span], threshold) for span in spans]
            )
            yield pa.record_batch({"node": batch["node"], "others": n_matches}).filter(
                n_matches > 0
            )

    postings = prefix_postings(sets, threshold)
    buckets = postings.groupBy("key").agg(
        count("*").alias("members"),
        bit_xor(xxhash64("node")).alias("roster"),
        F.min("node").alias("first"),
    )
    # Deduplicate buckets with identical members: only the first can hold a pair's first shared key.
    by_members = buckets.filter("members > 1").groupBy("members", "roster", "first")
    buckets = stage(
        by_members.agg(F.min("key").alias("key")).select("key", "members"),
        "link-buckets",
    )
    replicated = postings.join(buckets, "key").selectExpr(
        "key",
        "node",
        f"pmod(xxhash64(node), members div {tile_sets} + 1) AS own",
        f"explode(sequence(0L, members div {tile_sets})) AS other",
    )
    tile_keys = ("key", "row", "col")
    tiles = replicated.selectExpr(
        "*", "least(own, other) AS row", "greatest(own, other) AS col"
    )
    tiles = tiles.join(sets.select("node", "size", "copies", "shared"), "node")
    tiles = tiles.repartition(*tile_keys).sortWithinPartitions(*tile_keys)
    partial_counts = tiles.mapInArrow(count_matches, "node bigint, others bigint")
    return partial_counts.groupBy("node").agg(F.sum("others").alias("others"))
