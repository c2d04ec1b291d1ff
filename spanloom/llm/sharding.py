"""Sharding by balanced label propagation (after Ugander and Backstrom, 2013).

Linked documents start evenly distributed across shards, co-located with others that have the same
smallest neighbour. Each round uses joins to find the shard with most of a document's neighbours,
and moves the document there if the target's upper load bound and the source's lower bound allow.
Every round reduces the edge cut, and iteration stops when no move is accepted. Unlinked documents
do not affect the edge cut, so they are assigned last to balance the shards.

Only built-in Spark functions are used; no Python runs on the executors. The driver collects only
aggregates per shard and per move class, whose number does not grow with the data.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from spanloom.functions.bisection import find_partition_point
from spanloom.functions.evaluation import nested_literal
from spanloom.llm.corpus import ID, TEXT, text_digest, to_valid_text
from spanloom.operators.ranking import running_totals
from spanloom.runtime.scratch import stage, stage_and_count
from spanloom.runtime.skew import join_skewed

# Moves are accepted in classes, keyed by source, target, capped gain and a hash bucket (ticket).
# At most `_MOVE_CLASSES` are evaluated at once, regardless of the number of shards.
_GAIN_CLASSES = 4
_MOVE_CLASSES = 1 << 18
_MAX_TICKETS = 64


class _ShardLoadBounds(NamedTuple):
    """Bounds on a shard's load, and the total size of unlinked nodes available for balancing."""

    lower: int
    upper: float
    filler: int

    def shortfall(self, loads: Sequence[int]) -> int:
        return sum(max(self.lower - load, 0) for load in loads)


def _compute_shard_loads(assignments: DataFrame, n_shards: int) -> list[int]:
    load_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(n_shards)]


def _fill_least_loaded_shards(
    nodes: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Assign nodes of `total_size` to shards by water-filling, equalizing the lowest `loads`."""
    prefix_sums = enumerate(accumulate(sorted(loads)), 1)
    target_load = min((total_size + prefix_sum) / n for n, prefix_sum in prefix_sums)
    boundaries = list(accumulate(max(target_load - load, 0) for load in loads))[:-1]
    hash_order = [xxhash64("leader"), "leader", "node"]
    with_offsets = running_totals(
        nodes.select("node", "size", "leader"), [], hash_order, "size"
    )
    midpoint = col("size_before") + col("size") / 2
    shard = find_partition_point(
        boundaries, "double", lambda boundary: boundary <= midpoint
    )
    return stage(with_offsets.select("node", "size", shard.alias("shard")), "poured")


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, round_no: int
) -> DataFrame:
    """Return the nodes whose move to a `target` shard would reduce the edge cut, with the `gain`."""
    neighbours = edges.join(
        assignments.selectExpr("node AS other", "shard AS target"), "other"
    )
    counts = neighbours.groupBy("node", "target").count().join(assignments, "node")
    rank_key = f"struct(count, xxhash64(node, target, {round_no}), target)"
    proposals = counts.groupBy("node", "size", "shard").agg(
        expr(f"max({rank_key}).target AS target"),
        expr("max(count) - max(if(target = shard, count, 0)) AS gain"),
    )
    return proposals.filter("gain > 0").withColumn(
        "priority", expr(f"struct(gain, xxhash64(node, {round_no}) AS luck)")
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop conflicting proposals so that every round is guaranteed to reduce the edge cut.

    Moving two neighbours at once can cancel their gains. If one would leave the other's target
    shard, the lower-priority move is dropped for this round.
    """
    neighbour_moves = proposals.selectExpr(
        "node AS other", "shard AS leaves", "target AS enters", "priority AS rival"
    )
    conflicts = edges.join(proposals, "node").join(neighbour_moves, "other")
    conflicts = conflicts.filter("node < other AND (leaves = target OR enters = shard)")
    deferred = conflicts.selectExpr(
        "if(priority < rival, node, other) AS node"
    ).distinct()
    return proposals.join(deferred, "node", "left_anti")


def _select_feasible_moves(
    candidates: Sequence[Row], loads: Sequence[int], bounds: _ShardLoadBounds
) -> tuple[list, list]:
    """Select the move classes that keep shard loads within `bounds`, or no worse than before.

    All classes are accepted initially, so that full shards can swap nodes. Until the bounds hold,
    the class with the lowest gain per unit of size is then rejected among those entering an
    overloaded shard or leaving the least loaded one. Returns the accepted classes and the new loads.
    """
    new_loads = list(loads)
    incoming = defaultdict(dict)
    outgoing = defaultdict(dict)
    for moves in sorted(
        candidates, key=lambda moves: (-moves.gain / moves.size, moves.move_class)
    ):
        new_loads[moves.shard] -= moves.size
        new_loads[moves.target] += moves.size
        incoming[moves.target][moves.move_class] = outgoing[moves.shard][
            moves.move_class
        ] = moves

    def reject_worst_class(classes: dict[int, Row]) -> None:
        rejected = next(reversed(classes.values()))
        del (
            incoming[rejected.target][rejected.move_class],
            outgoing[rejected.shard][rejected.move_class],
        )
        new_loads[rejected.target] -= rejected.size
        new_loads[rejected.shard] += rejected.size
        pending.append(rejected.shard)

    pending = list(incoming)
    max_shortfall = max(bounds.filler, bounds.shortfall(loads))
    while pending:
        shard = pending.pop()
        while new_loads[shard] > max(bounds.upper, loads[shard]):
            reject_worst_class(incoming[shard])
        if not pending and bounds.shortfall(new_loads) > max_shortfall:
            reduced_shards = (
                shard for shard in outgoing if new_loads[shard] < loads[shard]
            )
            reject_worst_class(outgoing[min(reduced_shards, key=new_loads.__getitem__)])
    return [
        move_class for accepted in incoming.values() for move_class in accepted
    ], new_loads


def _select_feasible_moves_paged(
    moves: DataFrame, loads: Sequence[int], bounds: _ShardLoadBounds
) -> tuple[list, list]:
    """Run `_select_feasible_moves` on pages of move classes, best first, until any is accepted."""
    candidates = moves.groupBy("move_class", "shard", "target").agg(
        F.sum("size").alias("size"), F.sum("gain").alias("gain")
    )
    candidates = candidates.orderBy(expr("-gain / size"), "move_class")
    for offset in count(0, _MOVE_CLASSES):
        page = candidates.offset(offset).limit(_MOVE_CLASSES).collect()
        accepted, new_loads = _select_feasible_moves(page, loads, bounds)
        if accepted or len(page) < _MOVE_CLASSES:
            return accepted, new_loads


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, n_shards: int, bounds: _ShardLoadBounds
) -> tuple[DataFrame, list[int]]:
    loads = _compute_shard_loads(assignments, n_shards)
    n_buckets = min(_MAX_TICKETS, _MOVE_CLASSES // (_GAIN_CLASSES * n_shards**2)) or 1
    class_prefix = f"(shard * {n_shards}L + target) * {_GAIN_CLASSES} + least(gain, {_GAIN_CLASSES}) - 1"
    move_class = expr(
        f"({class_prefix}) * {n_buckets} + pmod(priority.luck, {n_buckets})"
    )
    for round_no in count():
        proposals, n_proposals = stage_and_count(
            _propose_moves(assignments, edges, round_no), "wishes"
        )
        if not n_proposals:
            break
        moves = stage(
            _drop_conflicting_moves(proposals, edges).withColumn(
                "move_class", move_class
            ),
            "moves",
        )
        accepted, loads = _select_feasible_moves_paged(moves, loads, bounds)
        if not accepted:
            break
        classes = explode(nested_literal(accepted, "array<bigint>")).alias("move_class")
        accepted_classes = broadcast(
            assignments.sparkSession.range(0, 1, 1, 1).select(classes)
        )
        accepted_moves = moves.join(accepted_classes, "move_class").select(
            "node", "target"
        )
        assignments = assignments.join(accepted_moves, "node", "left")
        assignments = stage(
            assignments.selectExpr("node", "size", "nvl(target, shard) AS shard"),
            "placed",
        )
    return assignments, loads


def assign_shards(
    nodes: DataFrame, links: DataFrame, n_shards: int, slack: float = 0.01
) -> DataFrame:
    """Partition nodes (`node`, `size`) with links (`a`, `b`), returning (`node`, `size`, `shard`).

    Nodes must be unique and sizes positive. Links are undirected and deduplicated; self-loops and
    links to unknown nodes are ignored. No move takes a shard's load more than `slack` above or
    below the mean, and the placement error is less than the size of the largest node.
    """
    if n_shards < 1:
        raise ValueError("Expected at least one shard")
    symmetric_edges = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    edges = stage(
        links.filter("a != b").selectExpr(symmetric_edges).distinct(), "edges"
    )
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("other"))
    nodes = nodes.select("node", "size").join(min_neighbours, "node", "left")
    link_exprs = ("other IS NOT NULL AS linked", "least(node, other) AS leader")
    nodes = stage(nodes.selectExpr("node", "size", *link_exprs), "nodes")
    total_size, mean_size = nodes.agg(F.sum("size"), avg("size")).fillna(0).first()
    category = (
        when(col("linked"), "linked")
        .when(col("size") > mean_size, "large")
        .otherwise("small")
    )
    category_sizes = defaultdict(int, nodes.groupBy(category).sum("size").collect())

    assignments = _fill_least_loaded_shards(
        nodes.filter(category == "linked"), category_sizes["linked"], [0] * n_shards
    )
    mean_load = total_size / n_shards
    bounds = _ShardLoadBounds(
        int(mean_load * (1 - slack)),
        mean_load * (1 + slack),
        total_size - category_sizes["linked"],
    )
    assignments, loads = _propagate_labels(assignments, edges, n_shards, bounds)
    # Assign small nodes last to correct the imbalance left by the large ones.
    assignments = assignments.union(
        _fill_least_loaded_shards(
            nodes.filter(category == "large"), category_sizes["large"], loads
        )
    )
    small_assignments = _fill_least_loaded_shards(
        nodes.filter(category == "small"),
        category_sizes["small"],
        _compute_shard_loads(assignments, n_shards),
    )
    return assignments.union(small_assignments)


def shard_documents(
    docs: DataFrame,
    n_shards: int = 8,
    links: DataFrame | None = None,
    id_col: str = ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Return a manifest of `id_col`, `size`, `text_crc32`, `shard` and `slot` for every row.

    Rows with identical texts are linked to the first row of their group, and `links` (`a`, `b`) may
    link additional ids. Shards are approximately balanced by `size` (a text's UTF-8 length plus
    one), so a group too large for one shard is split. Slots start at 0 in each shard, in id order.

    Null texts are treated as empty. Duplicate rows and rows with a null id are all assigned; a link
    to a duplicate id resolves to one of its rows. A text larger than a shard is not split. Other
    columns are ignored.
    """
    text = to_valid_text(text_col)
    rows = docs.select(
        col(id_col).alias("id"),
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        text_digest(text).alias("digest"),
        monotonically_increasing_id().alias("node"),
    )
    rows = stage(rows, "shard-rows")
    representatives = rows.groupBy("digest").agg(
        F.min("node").alias("b"), F.count("*").alias("copies")
    )
    edges = join_skewed(
        rows, representatives.filter("copies > 1"), "digest"
    ).selectExpr("node AS a", "b")
    if links is not None:
        id_to_node = rows.groupBy("id").agg(F.min("node").alias("node"))
        links = links.select("a", "b")
        for endpoint in "ab":
            links = join_skewed(links, id_to_node.toDF(endpoint, "node"), endpoint)
            links = links.drop(endpoint).withColumnRenamed("node", endpoint)
        edges = edges.unionByName(links)

    assignments = rows.drop("digest").join(
        assign_shards(rows, edges, n_shards).drop("size"), "node"
    )
    slots = running_totals(
        assignments.withColumn("rows", lit(1)), ["shard"], ["id", "node"], "rows"
    )
    return slots.select(
        col("id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        col("rows_before").alias("slot"),
    )
