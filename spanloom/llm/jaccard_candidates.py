"""Generate candidate pairs of shingle sets without enumerating all pairs in a group.

Two sets that meet the threshold must share a key in their prefixes (prefix filtering), so only
sets in the same prefix-key bucket are candidates. Pairs already known to be connected skip
verification, which keeps the cost linear for large groups of near-duplicates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, struct, xxhash64

from spanloom.llm.batches import byte_view, group_starts, align_batches_to_groups
from spanloom.llm.shingles import SKETCH_BITS
from spanloom.runtime.scratch import stage_and_count
from spanloom.runtime.skew import join_skewed

TILE_SETS = 512

_UNREACHABLE = np.iinfo(np.int64).max


def prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one posting per prefix key: `key`, `node` and `left` (keys remaining, inclusive)."""
    min_overlap = f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    prefix = f"slice(shared, 1, int(size(shared) - ({min_overlap}) + 1))"
    postings = sets.selectExpr(
        "node", "size(shared) AS n", f"posexplode({prefix}) AS (at, key)"
    )
    return postings.selectExpr("key", "node", "n - at AS left")


def leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's leader, the member with the most remaining keys."""
    leaders = postings.groupBy("key").agg(
        F.max(struct("left", "node"))["node"].alias("leader")
    )
    pairs = join_skewed(postings, leaders, "key").filter("node != leader")
    return pairs.selectExpr(
        "least(node, leader) AS a", "greatest(node, leader) AS b"
    ).distinct()


def open_buckets(postings: DataFrame) -> DataFrame | None:
    """Return the postings of buckets that still span multiple components (`root`), or None.

    Two-member buckets are skipped because `leader_pairs` already covers them. Buckets with
    identical members are deduplicated, keeping the smallest key. Each posting is annotated with
    its bucket's size (`members`), the root of the bucket's largest component (`main_root`), and
    the number of members outside that component (`outsiders`).
    """
    component_stats = postings.groupBy("key", "root").agg(
        count("*").alias("n"),
        bit_xor(xxhash64("node")).alias("roster"),
        F.min("node").alias("first"),
    )
    buckets = component_stats.groupBy("key").agg(
        F.sum("n").alias("members"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.max(struct("n", "root"))["root"].alias("main_root"),
        bit_xor("roster").alias("roster"),
        F.min("first").alias("first"),
    )
    by_members = buckets.filter("outsiders > 0 AND members > 2").groupBy(
        buckets.drop("key").columns
    )
    buckets, n_buckets = stage_and_count(
        by_members.agg(F.min("key").alias("key")).drop("roster", "first"),
        "open-buckets",
    )
    return postings.join(buckets, "key") if n_buckets else None


def closest_pairs(
    members: DataFrame, threshold: Fraction, quota: int, tile_sets: int
) -> DataFrame:
    """Return the top `quota` candidate pairs (`a`, `b`) for each probe set in each tile.

    Buckets are split into tiles of bounded size, where probe sets (those outside the largest
    component) are compared with all members. Sizes, key positions and sketches give an upper bound
    on each overlap, and a pair is pruned only if that bound fails the threshold. `more` is true
    if the probe set has additional candidates beyond the quota.
    """

    def assign_tiles(is_probe: bool, hash_axis: str, replica_axis: str) -> DataFrame:
        n_blocks = {
            "row": f"outsiders div {tile_sets} + 1",
            "col": f"members div {tile_sets} + 1",
        }
        return members.filter("root != main_root" if is_probe else "true").selectExpr(
            "key",
            f"pmod(xxhash64(node), {n_blocks[hash_axis]}) AS {hash_axis}",
            f"explode(sequence(0L, {n_blocks[replica_axis]} - 1)) AS {replica_axis}",
            f"{is_probe} AS asks",
            *("node", "root", "size", "n_shared", "left", "sketch"),
        )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, *tile_keys):
            sets = {
                name: batch[name].to_numpy()
                for name in ("root", "size", "n_shared", "left")
            }
            sets["sketch"] = byte_view(batch["sketch"])[0].reshape(len(batch), -1)
            is_probe, nodes = batch["asks"].to_numpy(False), batch["node"].to_numpy()
            tiles = np.split(np.arange(len(batch)), group_starts(batch, *tile_keys)[1:])
            pairs = [
                _select_top_candidates(
                    sets, t[is_probe[t]], t[~is_probe[t]], threshold, quota
                )
                for t in tiles
            ]
            a, b, has_more = map(np.concatenate, zip(*pairs))
            a, b = np.sort([nodes[a], nodes[b]], axis=0)
            yield pa.record_batch({"a": a, "b": b, "more": has_more})

    tile_keys = ("key", "row", "col")
    tiles = assign_tiles(True, "row", "col").unionByName(
        assign_tiles(False, "col", "row")
    )
    tiles = tiles.repartition(*tile_keys).sortWithinPartitions(*tile_keys, "node")
    return tiles.mapInArrow(generate_candidates, "a bigint, b bigint, more boolean")


def _select_top_candidates(
    sets: dict[str, np.ndarray],
    rows: np.ndarray,
    cols: np.ndarray,
    threshold: Fraction,
    quota: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def pairwise(operation: np.ufunc, name: str) -> np.ndarray:
        return operation.outer(sets[name][rows], sets[name][cols])

    row_signs, col_signs = (
        np.unpackbits(sets["sketch"][side], axis=1) * np.float32(2) - 1
        for side in (rows, cols)
    )
    hamming_distance = (SKETCH_BITS - row_signs @ col_signs.T).astype(np.int64) // 2
    max_overlap = (pairwise(np.add, "n_shared") - hamming_distance) // 2
    max_overlap = np.minimum(max_overlap, pairwise(np.minimum, "left"))
    min_union = pairwise(np.add, "size") - max_overlap
    shortfall = min_union * threshold.numerator - max_overlap * threshold.denominator
    shortfall[pairwise(np.equal, "root")] = _UNREACHABLE

    n_candidates = np.count_nonzero(shortfall <= 0, axis=1)
    active_rows = np.flatnonzero(n_candidates)
    top_cols = np.argsort(shortfall[active_rows], axis=1, kind="stable")[:, :quota]
    row, rank = np.nonzero(
        np.arange(top_cols.shape[1]) < n_candidates[active_rows, None]
    )
    return (
        rows[active_rows[row]],
        cols[top_cols[row, rank]],
        n_candidates[active_rows[row]] > quota,
    )
