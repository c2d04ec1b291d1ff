"""Exact link counts for vector clusters (keyed by `crowd`) that are too dense for neighbour lists.

A cluster of n vectors can have O(n^2) links, so they are counted rather than materialised. Each
output row records that `node` links to `links` distinct vectors, which represent `others` input
rows, and that it is in the same component as `neighbour`. A node's counts are additive across rows,
and the (`node`, `neighbour`) pairs together span the connected components.

By the triangle inequality, two vectors within half the threshold angle of a cluster's centroid are
always linked. These `tight` members are never compared with each other, so a cluster of
near-duplicates takes linear time. The remaining (loose) members are compared with all others in
tiles of bounded size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, bool_or, expr, lit

from spanloom.llm.batches import group_starts, align_batches_to_groups
from spanloom.llm.components import link_components, link_trees
from spanloom.llm.descent import SYMMETRIC_EDGES_EXPR, NeighbourGraph, unit_vectors
from spanloom.runtime.scratch import stage
from spanloom.runtime.session import shuffle_partitions
from spanloom.runtime.skew import join_skewed

LINK_COUNT_COLUMNS = ("node", "neighbour", "links", "others")

_LINK_COUNT_SCHEMA = "node bigint, neighbour bigint, links bigint, others bigint, crowd bigint, core boolean"
# Well above the rounding error of a cosine, so borderline members are compared explicitly.
_EPSILON = 1e-9


def _normalise_vectors(vectors: pa.Array) -> pa.Array:
    normalised = unit_vectors(vectors)
    sizes = vectors.value_lengths().to_numpy()
    values = normalised[np.arange(normalised.shape[1]) < sizes[:, None]]
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), values
    )


def _flag_near_centroid(members: DataFrame, threshold: float) -> DataFrame:
    """Flag core members within half the threshold angle of their cluster's centroid as `tight`."""
    normalised = members.withColumn(
        "unit", arrow_udf(_normalise_vectors, "array<double>")("vector")
    )
    centroids = (
        normalised.filter("core")
        .selectExpr("crowd", "posexplode(unit) AS (axis, value)")
        .groupBy("crowd", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("crowd")
        .agg(
            expr("sort_array(collect_list(struct(axis, value))).value AS centre"),
            expr("sqrt(sum(value * value)) AS norm"),
        )
    )
    dot = "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    min_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON
    tight_expr = f"core AND norm > {_EPSILON} AND {dot} > {min_cosine}D * norm AS tight"
    return join_skewed(normalised, centroids, "crowd").selectExpr(
        *members.columns, tight_expr
    )


def _count_tile_links(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Count links with a core endpoint between a tile's two slices, or within its single slice."""
    normalised = unit_vectors(tile["vector"])
    slice_ids, is_core, copies = (
        tile[name].to_numpy(False) for name in ("own", "core", "copies")
    )
    left = np.flatnonzero(slice_ids == slice_ids.min())
    right = np.flatnonzero(slice_ids == slice_ids.max())
    linked = (normalised[left] @ normalised[right].T >= threshold) & (
        is_core[left, None] | is_core[right]
    )
    rows, cols = np.nonzero(
        np.triu(linked, 1) if slice_ids.min() == slice_ids.max() else linked
    )
    a, b = left[rows], right[cols]
    trees = link_trees(pa.table({"a": a, "b": b}))
    node_indices = trees["node"].to_numpy()
    endpoints = np.append(a, b)
    return pa.record_batch(
        {
            "node": tile["node"].take(node_indices),
            "neighbour": tile["node"].take(trees["root"]),
            "links": np.bincount(endpoints)[node_indices],
            "others": np.bincount(endpoints, copies[np.append(b, a)])[
                node_indices
            ].astype(np.int64),
            "crowd": tile["crowd"].take(node_indices),
            "core": is_core[node_indices],
        }
    )


def _count_core_links(
    members: DataFrame, nodes: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Count links with a core endpoint within each cluster of (`crowd`, `node`, `core`) rows."""
    members = stage(
        members.join(nodes.select("node", "vector", "copies"), "node"), "crowds"
    )
    members = stage(_flag_near_centroid(members, threshold), "crowd-members")
    cluster_stats = members.groupBy("crowd").agg(
        expr("min(node) FILTER (WHERE tight) AS first_tight"),
        expr("count_if(tight) AS n_tight"),
        expr("sum(copies) FILTER (WHERE tight) AS tight_copies"),
        expr(f"ceil(count_if(tight) / {tile_size}) AS tight_slices"),
        expr(f"ceil(count_if(NOT tight) / {tile_size}) AS loose_slices"),
    )
    members = join_skewed(members, cluster_stats, "crowd")
    tight_counts = members.filter("tight").selectExpr(
        "node", "first_tight", "n_tight - 1", "tight_copies - copies", "crowd", "core"
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            starts = group_starts(batch, "tile").tolist()
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                yield _count_tile_links(batch[start:stop], threshold)

    slice_expr = "if(tight, loose_slices, 0) + pmod(xxhash64(node), if(tight, tight_slices, loose_slices))"
    tiles = (
        members.filter("loose_slices > 0")
        .selectExpr(
            *("crowd", "node", "core", "vector", "copies", f"{slice_expr} AS own"),
            "explode(sequence(0L, loose_slices + if(tight, 0, tight_slices) - 1)) AS other",
        )
        .withColumn("tile", expr("xxhash64(crowd, least(own, other), own + other)"))
        .repartition(shuffle_partitions(nodes.sparkSession), "tile")
    )
    return (
        tiles.sortWithinPartitions("tile", "node")
        .mapInArrow(count_links, _LINK_COUNT_SCHEMA)
        .union(tight_counts)
    )


def count_all_links(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Count all links by treating vectors of the same dimension as a single cluster."""
    members = nodes.selectExpr("bigint(size(vector)) AS crowd", "node", "true AS core")
    return _count_core_links(members, nodes, threshold, tile_size).select(
        *LINK_COUNT_COLUMNS
    )


def count_dense_cluster_links(graph: NeighbourGraph) -> DataFrame:
    """Count the links of a graph's dense nodes (`graph.crowded()`) at both endpoints.

    Dense nodes known to be connected form a cluster's core, and their forward and reverse
    neighbours are its non-core members. If a non-core member links two cores, they are merged.
    """
    dense_nodes = graph.crowded()
    edges = graph.entries.selectExpr(SYMMETRIC_EDGES_EXPR, "cosine").join(
        dense_nodes, "node", "left_semi"
    )
    core_links = edges.filter(f"cosine >= {graph.threshold}D AND node < neighbour")
    core_links = core_links.join(
        dense_nodes.toDF("neighbour"), "neighbour", "left_semi"
    )
    core_links = core_links.select("node", "neighbour").union(
        dense_nodes.select("node", "node")
    )
    while True:
        cores = stage(
            link_components(core_links.toDF("a", "b")).toDF("node", "crowd"),
            "crowd-cores",
        )
        neighbours = edges.join(cores, "node").selectExpr("neighbour", "crowd", "false")
        members = cores.withColumn("core", lit(True)).union(neighbours)
        members = members.groupBy("crowd", "node").agg(bool_or("core").alias("core"))
        counts = _count_core_links(
            members, graph.nodes, graph.threshold, graph.plan.tile_vectors
        )
        counts = stage(counts, "crowd-tallies")
        bridges = counts.filter("NOT core").join(dense_nodes, "node", "left_semi")
        if bridges.isEmpty():
            return counts.select(*LINK_COUNT_COLUMNS)
        core_links = cores.union(bridges.select("node", "crowd"))
