"""NN-descent (based on Dong et al., 2011): iterative refinement of a nearest-neighbour graph.

The graph is stored as edges (`node`, `neighbour`, `cosine`), and nodes as (`node`, `vector`). A
link is an edge whose cosine meets the threshold. Each node's neighbour list holds its top
`neighbours` edges plus all of its links. A list stops growing once its node is flagged as crowded
(part of a dense cluster); the `crowds` module counts the links of those nodes exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, desc, expr, row_number, size

from spanloom.llm.batches import group_starts, align_batches_to_groups
from spanloom.runtime.scratch import LoopState
from spanloom.runtime.skew import join_skewed

SYMMETRIC_EDGES_EXPR = "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"

_NEIGHBOUR_SCHEMA = "node bigint, neighbour bigint, cosine double"
_TREE_DEPTH = 48


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters. A neighbour list full of links may grow `growth`-fold per iteration.

    The recall audit samples blocks of `audit_vectors` vectors until `audit_linked` vectors have a
    true link. A node is crowded if it has at least `crowd_size` links, or if at least that many
    nodes share its smallest linked node id.
    """

    neighbours: int = 6
    growth: int = 16
    trees: int = 8
    tile_vectors: int = 512
    audit_vectors: int = 1000
    target_recall: float = 0.98
    max_forests: int = 8
    seed: int = 0
    audit_linked: int = 50
    max_audit_blocks: int = 64
    crowd_size: int = 256


def unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors in double precision, zero-padding shorter ones."""
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(dims), dims.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_tile_neighbours(
    batch: pa.RecordBatch, starts: np.ndarray, threshold: float, k: int
) -> pa.RecordBatch:
    """Return up to `room` nearest neighbours per node and tile, with cosine at least `floor`."""
    normalised = unit_vectors(batch["vector"])
    dims = batch["vector"].value_lengths().to_numpy()
    nodes, min_cosines, capacities = (
        batch[name].to_numpy() for name in ("node", "floor", "room")
    )
    candidates = []
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)]):
        tile = slice(start, stop)
        cosines = normalised[tile] @ normalised[tile].T
        cosines[
            (nodes[tile, None] == nodes[tile]) | (dims[tile, None] != dims[tile])
        ] = -np.inf
        cutoffs = min_cosines[tile]
        if stop - start > 4 * k:
            kth_best = np.partition(cosines, -k, axis=1)[:, -k]
            cutoffs = np.maximum(cutoffs, np.minimum(kth_best, threshold))
        rows, cols = np.nonzero(cosines >= cutoffs[:, None])
        candidates.append((rows + start, cols + start, cosines[rows, cols]))
    rows, cols, cosines = map(np.concatenate, zip(*candidates))

    # All links rank equally. Break ties by smallest id so a cluster converges on one neighbourhood.
    order = np.lexsort((nodes[cols], -np.minimum(cosines, threshold), rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < capacities[rows]]
    edges = [nodes[rows[order]], nodes[cols[order]], cosines[order]]
    return pa.record_batch(edges, ["node", "neighbour", "cosine"])


def find_initial_neighbours(
    nodes: DataFrame, forest_idx: int, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Return initial candidate edges between nodes that share a random projection tree leaf."""

    def add_tree_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalised = unit_vectors(batch["vector"])
            for tree in range(config.trees):
                rng = np.random.default_rng([config.seed, forest_idx, tree])
                sign_bits = (
                    normalised @ rng.standard_normal((normalised.shape[1], _TREE_DEPTH))
                    > 0
                )
                path = sign_bits @ (1 << np.arange(_TREE_DEPTH)) | tree << _TREE_DEPTH
                yield batch.append_column("path", pa.array(path))

    def find_leaf_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in batches:
            for start in range(0, len(batch), config.tile_vectors):
                leaf = pa.concat_batches(
                    [*overlap, batch[start : start + config.tile_vectors]]
                )
                yield _find_tile_neighbours(
                    leaf, np.zeros(1, int), threshold, config.neighbours
                )
                overlap = [leaf[-config.neighbours :]]

    nodes = nodes.selectExpr(
        "node", "vector", "-2D AS floor", f"{config.neighbours}L AS room"
    )
    with_paths = nodes.mapInArrow(
        add_tree_paths, nodes.selectExpr("*", "0L AS path").schema
    )
    sort_keys = (size("vector"), "path", "node")
    return (
        with_paths.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(find_leaf_neighbours, _NEIGHBOUR_SCHEMA)
    )


def _find_pool_neighbours(
    members: DataFrame, node_attrs: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    salted = join_skewed(members, members.groupBy("pool").count(), "pool").selectExpr(
        "pool",
        "node",
        f"pmod(xxhash64(node), count div {config.tile_vectors} + 1) AS own",
        f"explode(sequence(0L, count div {config.tile_vectors})) AS other",
    )
    tiles = salted.selectExpr(
        "node", "xxhash64(pool, least(own, other), own + other) AS tile"
    )
    tiles = tiles.join(node_attrs, "node")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            starts = group_starts(batch, "tile")
            chunks = np.split(
                starts, np.flatnonzero(np.diff(starts // config.tile_vectors)) + 1
            )
            for chunk, stop in zip(
                chunks, [*(next_chunk[0] for next_chunk in chunks[1:]), len(batch)]
            ):
                yield _find_tile_neighbours(
                    batch[chunk[0] : stop],
                    chunk - chunk[0],
                    threshold,
                    config.neighbours,
                )

    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return tiles.mapInArrow(compare_tiles, _NEIGHBOUR_SCHEMA)


class NeighbourGraph:
    """Neighbour lists for all `nodes`, initially empty. Only the latest version is kept on disk."""

    def __init__(self, nodes: DataFrame, threshold: float, config: NNDescentConfig):
        self.nodes = nodes
        self.threshold = threshold
        self.plan = config
        self.entries = nodes.selectExpr(
            "node", "node AS neighbour", "0D AS cosine"
        ).limit(0)
        self._is_link = f"cosine >= {threshold}D"
        self._lists = self._summarised()
        self.n_crowded = 0
        self._stored = {
            name: LoopState(name) for name in ("entries", "lists", "neighbourhoods")
        }

    def _summarised(self) -> DataFrame:
        """Return each node's `pool`, minimum cosine `floor`, capacity `room` and `crowded` flag."""
        config = self.plan
        link_count_expr = f"count_if({self._is_link})"
        min_cosine_expr = f"if(count(*) < {config.neighbours}, -2D, least(min(cosine), {self.threshold}D))"
        node_stats = self.entries.groupBy("node").agg(
            expr(f"least(node, min(neighbour) FILTER (WHERE {self._is_link})) AS pool"),
            expr(f"{min_cosine_expr} AS floor"),
            expr(f"{link_count_expr} AS links"),
        )
        is_crowded = f"greatest(links, count) >= {config.crowd_size}"
        capacity_expr = f"if(links < {config.neighbours}, {config.neighbours}, {config.growth} * links)"
        return join_skewed(
            node_stats, node_stats.groupBy("pool").count(), "pool"
        ).selectExpr(
            "node",
            "pool",
            "floor",
            f"if({is_crowded}, 0, {capacity_expr}) AS room",
            f"{is_crowded} AS crowded",
        )

    def crowded(self) -> DataFrame:
        return self._lists.filter("crowded").select("node")

    def listed_links(self) -> DataFrame:
        """Return links (`node`, `neighbour`) between non-crowded nodes, in both directions."""
        links = self.entries.filter(self._is_link)
        for endpoint in ("node", "neighbour") if self.n_crowded else ():
            links = links.join(self.crowded().toDF(endpoint), endpoint, "left_anti")
        return links.selectExpr(SYMMETRIC_EDGES_EXPR).distinct()

    def take(self, candidates: DataFrame) -> int:
        """Merge candidate edges into the neighbour lists and return the number of new links."""
        edges = self.entries.selectExpr("*", "false new").union(
            candidates.selectExpr("*", "true")
        )
        edges = edges.groupBy("node", "neighbour").agg(
            F.max("cosine").alias("cosine"), bool_and("new").alias("new")
        )
        rank_window = Window.partitionBy("node").orderBy(desc("cosine"), "neighbour")
        ranked = edges.withColumn("rank", row_number().over(rank_window))
        top_edges = ranked.filter(
            f"rank <= {self.plan.neighbours} OR {self._is_link}"
        ).drop("rank")
        edges, n_new_links = self._stored["entries"].advance(
            top_edges, f"new AND {self._is_link}"
        )
        self.entries = edges.drop("new")
        self._lists, self.n_crowded = self._stored["lists"].advance(
            self._summarised(), "crowded"
        )
        return n_new_links

    def local_join(self) -> DataFrame:
        """Return candidate edges by comparing each node's forward and reverse neighbours pairwise.

        Nodes with the same smallest linked node id have nearly identical neighbourhoods, so these
        are pooled and compared once. Large pools are split into tiles and spread across tasks.
        """
        edges, node_stats = self.entries, self._lists
        if self.n_crowded:
            edges = edges.join(self.crowded(), "node", "left_anti")
        membership_expr = (
            "stack(3, node, node, node, neighbour, neighbour, node) AS (node, member)"
        )
        members = edges.selectExpr(membership_expr).join(node_stats, "node")
        members = members.selectExpr(
            "pool", "explode(array(member, pool)) AS node"
        ).distinct()
        members, _ = self._stored["neighbourhoods"].advance(members)
        node_attrs = node_stats.drop("pool", "crowded").join(
            self.nodes.select("node", "vector"), "node"
        )
        return _find_pool_neighbours(members, node_attrs, self.threshold, self.plan)
