"""Join-based graph algorithms on bigint node ids. Each iteration is staged to truncate lineage."""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from spanloom.runtime.scratch import LoopState, stage


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve a forest of (`node`, `parent`) edges to (`node`, `root`, `hops`).

    Uses pointer jumping, so a chain of n nodes takes about log n iterations.
    """
    state = LoopState("links")
    links, _ = state.advance(parents.selectExpr("node", "parent AS root", "1 AS hops"))
    changed = True
    while changed:
        next_links = links.selectExpr(
            "node AS root", "root AS next_root", "hops AS next_hops"
        )
        links, changed = state.advance(
            links.join(next_links, "root", "left").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "hops + coalesce(next_hops, 0) AS hops",
                "next_root IS NOT NULL AS moved",
            ),
            "moved",
        )
    return links.drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node in the graph of edges (`a`, `b`).

    The root is the smallest id in a component. Each iteration links every node to its smallest
    lower-id neighbour and contracts each resulting tree into a single node.
    """
    parent_dfs = [edges.selectExpr("a AS node", "b AS parent").limit(0)]
    state = LoopState("edges")
    while True:
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, edge_count = state.advance(canonical_edges.distinct())
        if not edge_count:
            return find_roots(reduce(DataFrame.union, parent_dfs)).drop("hops")
        roots = find_roots(
            edges.groupBy(expr("b AS node")).agg(F.min("a").alias("parent"))
        )
        parent_dfs.append(roots.select("node", "root"))
        for endpoint in ("a", "b"):
            edges = edges.join(
                roots.selectExpr(f"node AS {endpoint}", "root"), endpoint, "left"
            )
            edges = edges.withColumn(endpoint, coalesce("root", endpoint)).drop("root")


def _select_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan (`node`, `blocker`) rows in rank order and yield the nodes known to be selected."""
    selected, rejected = set(), set()
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for node, node_rows in groupby(rows, itemgetter(0)):
        blocked, unresolved = False, False
        for _, blocker in node_rows:
            blocked |= blocker in selected
            unresolved |= blocker is not None and blocker not in rejected
        if blocked:
            rejected.add(node)
        elif not unresolved:
            selected.add(node)
    yield pa.record_batch({"node": pa.array(selected, pa.int64())})


def greedy_independent_set(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Select each `node` that has no selected neighbour of better rank.

    `nodes` has `node` and `rank`; `edges` has `node` and `blocker`, the better-ranked endpoint.
    Each iteration range-partitions the unresolved nodes by rank and resolves those that can be
    decided within their partition. This includes every node without blockers and the entire first
    partition, regardless of chain length.
    """
    node_state = LoopState("open-nodes")
    edge_state = LoopState("open-edges")
    selected_dfs = []
    unresolved = True
    while unresolved:
        newly_selected = stage(
            nodes.join(edges, "node", "left")
            .repartitionByRange("rank")
            .sortWithinPartitions("rank")
            .select("node", "blocker")
            .mapInArrow(_select_within_partition, "node bigint"),
            "kept-nodes",
        )
        selected_dfs.append(newly_selected)
        blocked = edges.join(
            newly_selected.toDF("blocker"), "blocker", "left_semi"
        ).select("node")
        resolved = newly_selected.union(blocked).distinct()
        nodes, unresolved = node_state.advance(
            nodes.join(resolved, "node", "left_anti")
        )
        if unresolved:
            edges = edges.join(nodes.select("node"), "node", "left_semi")
            edges = edges.join(
                nodes.selectExpr("node AS blocker"), "blocker", "left_semi"
            )
            edges, _ = edge_state.advance(edges)
    return reduce(DataFrame.union, selected_dfs)
