"""Connected components of similarity graphs, which are locally dense but globally sparse."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from spanloom.operators.graphs import connected_components
from spanloom.runtime.scratch import stage_and_count
from spanloom.runtime.skew import join_skewed

LINKS_PER_TASK = 1_000_000


def link_trees(links: pa.Table) -> pa.RecordBatch:
    """Map each node in `links` to the smallest node in its component, using union-find."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def link_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (`node`, `root`) for links (`a`, `b`), where `root` is the component's smallest node.

    Each task contracts a bounded chunk of the links into trees. The join-based passes are only
    needed to merge trees that share a node.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= links_per_task:
                yield link_trees(pa.Table.from_batches(buffered))
                buffered = []
        if buffered:
            yield link_trees(pa.Table.from_batches(buffered))

    links, n_links = stage_and_count(links.select("a", "b"), "links")
    partitioned_links = links.repartition(n_links // links_per_task + 1)
    trees = partitioned_links.mapInArrow(contract_partition, "node bigint, root bigint")
    nodes, n_shared_nodes = stage_and_count(
        trees.groupBy("node").agg(
            F.min("root").alias("root"), collect_set("root").alias("all")
        ),
        "link-trees",
        "size(all) > 1",
    )
    if not n_shared_nodes:
        return nodes.drop("all")
    merged = connected_components(nodes.selectExpr("root AS a", "explode(all) AS b"))
    merged = merged.selectExpr("node AS root", "root AS merged_root")
    nodes = join_skewed(nodes, merged, "root", "left")
    return nodes.selectExpr("node", "coalesce(merged_root, root) AS root")
