"""Near-duplicate embedding detection using an NN-descent graph, with audited recall.

A link is an edge whose cosine similarity meets the threshold. Random projection trees initialise
each vector's neighbours, then `local_join` refines the graph until an iteration finds no new links.
Neighbour lists that are full of links grow each iteration, and links in clusters too dense to list
are counted instead (see `crowds`), so list size never caps the result. An audit estimates recall by
comparing blocks of sampled vectors against all vectors until enough of them have a true link.
While recall is below target, the search continues with a new forest; if links are too rare to
audit, it continues until a forest adds none. If `max_forests` is reached first, it falls back to a
tiled brute-force comparison, so every result meets the recall target.
"""

import warnings
from collections.abc import Iterator
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from spanloom.llm.components import link_components
from spanloom.llm.crowds import count_all_links, count_dense_cluster_links
from spanloom.llm.descent import (
    NNDescentConfig,
    NeighbourGraph,
    find_initial_neighbours,
    unit_vectors,
)
from spanloom.runtime.scratch import stage, stage_and_count
from spanloom.runtime.skew import join_skewed


def _get_threshold_links(graph: NeighbourGraph) -> DataFrame:
    """Return the edges that meet the threshold as link counts for both endpoints."""
    weights = graph.nodes.selectExpr("node AS neighbour", "copies AS others")
    links = graph.listed_links().join(weights, "neighbour")
    links = links.selectExpr("node", "neighbour", "1L AS links", "others")
    return stage(
        links.union(count_dense_cluster_links(graph)) if graph.n_crowded else links,
        "links",
    )


def _recall_per_vector(
    sample: DataFrame,
    nodes: DataFrame,
    links: DataFrame,
    threshold: float,
    config: NNDescentConfig,
) -> list[float]:
    """Return the recall of each sampled vector that has at least one true link."""
    sample = stage(sample.select("node", "vector"), "audit-sample")
    sample_table = sample.toArrow()
    ids = sample_table["node"].to_numpy()
    vectors = sample_table["vector"].combine_chunks()
    queries = unit_vectors(vectors)
    dims = vectors.value_lengths().to_numpy()

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), config.tile_vectors):
                block = batch[start : start + config.tile_vectors]
                normalised = unit_vectors(block["vector"])[:, : queries.shape[1]]
                is_match = queries[:, : normalised.shape[1]] @ normalised.T >= threshold
                is_match &= dims[:, None] == block["vector"].value_lengths().to_numpy()
                counts += (is_match & (ids[:, None] != block["node"].to_numpy())).sum(
                    axis=1
                )
        yield pa.record_batch({"node": ids[counts > 0], "links": counts[counts > 0]})

    true_counts = nodes.select("node", "vector").mapInArrow(
        count_true_links, "node bigint, links bigint"
    )
    found_counts = links.join(broadcast(sample), "node", "left_semi")
    found_counts = found_counts.groupBy("node").agg(F.sum("links").alias("count"))
    audit = (
        true_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(found_counts, "node", "left")
    )
    return [
        row[0] for row in audit.selectExpr("least(nvl(count, 0) / links, 1)").collect()
    ]


def _estimate_recall(
    nodes: DataFrame,
    n_nodes: int,
    links: DataFrame,
    forest_idx: int,
    threshold: float,
    config: NNDescentConfig,
) -> tuple[float | None, bool]:
    """Return a sample's mean recall (None if it has no true links) and whether it is conclusive."""
    random_order = nodes.orderBy(xxhash64("vector", lit(forest_idx)), "node")
    recalls = []
    for block in range(config.max_audit_blocks):
        sample = random_order.offset(block * config.audit_vectors).limit(
            config.audit_vectors
        )
        recalls += _recall_per_vector(sample, nodes, links, threshold, config)
        is_conclusive = (
            len(recalls) >= config.audit_linked
            or (block + 1) * config.audit_vectors >= n_nodes
        )
        if is_conclusive:
            break
    return fmean(recalls) if recalls else None, is_conclusive


def _find_links(
    nodes: DataFrame, n_nodes: int, threshold: float, config: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    graph = NeighbourGraph(nodes, threshold, config)
    for forest_idx in range(config.max_forests):
        total_new_links = graph.take(
            find_initial_neighbours(nodes, forest_idx, threshold, config)
        )
        while n_new_links := graph.take(graph.local_join()):
            total_new_links += n_new_links
        links = _get_threshold_links(graph)
        recall, is_conclusive = _estimate_recall(
            nodes, n_nodes, links, forest_idx, threshold, config
        )
        can_stop = is_conclusive or (forest_idx > 0 and not total_new_links)
        if can_stop and (recall is None or recall >= config.target_recall):
            return links, recall
    recall_text = "unmeasured" if recall is None else f"{recall:.3f}"
    message = f"Audited recall is {recall_text} after {forest_idx + 1} forests, so all vectors are compared"
    warnings.warn(message, stacklevel=3)
    return stage(count_all_links(nodes, threshold, config.tile_vectors), "links"), 1.0


def dedup_embeddings(
    df: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    config: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Return `id_col`, `n_links`, `component_id`, `kept` and `audited_recall` for every row.

    Rows are linked when the search finds that their double-precision cosine similarity is at least
    `threshold`; there are no false positives. `component_id` is the smallest id in the connected
    component, and `kept` flags the rows with that id. Identical vectors are deduplicated for the
    search but still counted, so duplicate rows link to each other. Vectors that are null, empty or
    zero, or contain a null or non-finite value, have no links, and vectors of different lengths
    never link. Null ids are ignored when choosing component ids. `audited_recall` is null if the
    audit found no true links to measure. Other columns are dropped. Empty input gives empty output.
    """
    if not -1 < threshold <= 1 or config.growth < 2 or config.max_forests < 1:
        raise ValueError(
            "Expected a threshold in (-1, 1], lists that can grow, and a forest"
        )
    if min(config.audit_vectors, config.audit_linked, config.max_audit_blocks) < 1:
        raise ValueError(
            "Expected an audit of at least one block, one vector and one link"
        )
    is_float32 = df.schema[vector_col].dataType.elementType == FloatType()
    vector = col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    df = df.select(col(id_col).alias("id"), when(is_valid, vector).alias("vector"))
    valid_df = df.filter("vector IS NOT NULL")
    nodes = valid_df.groupBy("vector").agg(
        count("*").alias("copies"), F.min("id").alias("first")
    )
    nodes = nodes.withColumn("node", monotonically_increasing_id())
    nodes, n_nodes = stage_and_count(nodes, "vectors")

    links, recall = _find_links(nodes, n_nodes, threshold, config)
    degrees = links.groupBy("node").agg(F.sum("others").alias("others"))
    roots = link_components(
        links.filter("node > neighbour").selectExpr("node a", "neighbour b")
    )
    nodes = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    nodes = join_skewed(nodes.join(degrees, "node", "left"), components, "root")

    linked_df = valid_df.join(nodes, "vector").selectExpr(
        "id", "copies - 1 + nvl(others, 0) AS n_links", "component_id"
    )
    invalid_df = df.filter("vector IS NULL").selectExpr(
        "id", "0L", "id AS component_id"
    )
    result_df = linked_df.union(invalid_df).selectExpr(
        "*", "id <=> component_id AS kept"
    )
    result_df = result_df.withColumn("audited_recall", lit(recall).cast("double"))
    return result_df.withColumnRenamed("id", id_col)
