"""Nearest-neighbour search by Euclidean distance.

Points have `ref_id` and `embedding` columns. Distance ties are broken by the smaller `ref_id`.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode_outer,
    lit,
    row_number,
    xxhash64,
)

from spanloom.runtime.scratch import stage, stage_and_count

# Approximate limits on the number of queries and points that a task compares at a time.
QUERIES_PER_BLOCK = 20_000
POINTS_PER_BLOCK = 20_000

MAX_BROADCAST_CENTROIDS = 16_384
_DISTANCES_IN_MEMORY = 1 << 18


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def find_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each query's `k` nearest points.

    Duplicate queries are searched once. A matrix product selects candidates, with a tolerance for
    floating-point error. Candidate distances are then computed directly, so that ties compare as
    equal and are broken by the lower row index.
    """
    k = min(k, len(points))
    row_bytes = np.ascontiguousarray(queries).view(
        f"V{queries.itemsize * queries.shape[1]}"
    )
    _, unique_idx, inverse_idx = np.unique(
        row_bytes.ravel(), return_index=True, return_inverse=True
    )
    queries = queries[unique_idx]
    half_sq_norms = (points**2).sum(axis=1) / 2
    indices, distances = [], []
    chunk_size = max(1, _DISTANCES_IN_MEMORY // len(points))
    for chunk in np.split(queries, range(chunk_size, len(queries), chunk_size)):
        approx_scores = half_sq_norms - chunk @ points.T
        tolerance = 1e-10 * (half_sq_norms.max() + (chunk**2).sum(axis=1))
        cutoff = np.partition(approx_scores, k - 1, axis=1)[:, k - 1] + tolerance
        query_idx, point_idx = np.divmod(
            np.flatnonzero(approx_scores <= cutoff[:, None]), len(points)
        )
        exact_distances = np.sqrt(
            np.cumsum((chunk[query_idx] - points[point_idx]) ** 2, axis=1)[:, -1]
        )
        query_offsets = np.searchsorted(query_idx, np.arange(len(chunk)))
        top_k = np.lexsort((exact_distances, query_idx))[
            query_offsets[:, None] + np.arange(k)
        ]
        indices.append(point_idx[top_k])
        distances.append(exact_distances[top_k])
    return np.concatenate(indices)[inverse_idx], np.concatenate(distances)[inverse_idx]


def search_cells(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Find each query's `k` nearest neighbours among the points that share a `cell` with it.

    `queries` has `query_id`, `embedding` and one row per cell to search. Large cells are split into
    query blocks and point blocks to bound the work per task as the data grows. The result has
    `query_id`, `position` (1-based), `ref_id` and `distance`.
    """
    query_blocks = ceil(F.count("*") / QUERIES_PER_BLOCK).alias("query_blocks")
    point_blocks = ceil(F.count("*") / POINTS_PER_BLOCK).alias("point_blocks")
    block_counts = queries.groupBy("cell").agg(query_blocks)
    block_counts = stage(
        block_counts.join(points.groupBy("cell").agg(point_blocks), "cell"),
        "search-blocks",
    )

    def group_by_block_pair(df: DataFrame, id_column: str, side: str, other_side: str):
        return (
            df.join(block_counts, "cell")
            .selectExpr(
                "cell",
                f"pmod(xxhash64({id_column}), {side}_blocks) AS {side}_block",
                f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
                id_column,
                "embedding",
            )
            .groupBy("cell", "query_block", "point_block")
        )

    def search_block(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        point_table = point_table.sort_by("ref_id")
        indices = np.empty((0, 0), dtype=np.int64)
        distances = np.empty((0, 0))
        if query_table.num_rows and point_table.num_rows:
            matrices = as_matrix(query_table["embedding"]), as_matrix(
                point_table["embedding"]
            )
            indices, distances = find_nearest_neighbours(*matrices, k)
        return pa.table(
            {
                "query_id": query_table["query_id"].take(
                    np.arange(len(indices)).repeat(indices.shape[1])
                ),
                "ref_id": point_table["ref_id"].take(indices.ravel()),
                "distance": distances.ravel(),
            }
        )

    id_type = queries.schema["query_id"].dataType.simpleString()
    distance_window = Window.partitionBy("query_id").orderBy("distance", "ref_id")
    return (
        group_by_block_pair(queries, "query_id", "query", "point")
        .cogroup(group_by_block_pair(points, "ref_id", "point", "query"))
        .applyInArrow(
            search_block, f"query_id {id_type}, ref_id bigint, distance double"
        )
        .withColumn("position", row_number().over(distance_window))
        .filter(col("position") <= k)
    )


def search_exactly(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Run an exact search by calling `search_cells` with all points in one cell."""
    queries = stage(queries.withColumn("cell", lit(0)), "queries")
    points = stage(points.withColumn("cell", lit(0)), "points")
    return search_cells(queries, points, k)


def _assign_nearest_centroids(
    df: DataFrame, centroids: np.ndarray, count: int
) -> DataFrame:
    """Explode each row into the `count` cells whose centroids are nearest to its embedding."""
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("array<bigint>")
    def find_nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            indices, _ = find_nearest_neighbours(
                as_matrix(vectors), broadcast_centroids.value, count
            )
            offsets = np.arange(len(indices) + 1) * indices.shape[1]
            yield pa.ListArray.from_arrays(offsets, indices.ravel())

    return df.withColumn("cell", explode_outer(find_nearest_cells("embedding")))


def search_approximately(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    probes: int | None = None,
    max_broadcast_centres: int = MAX_BROADCAST_CENTROIDS,
) -> DataFrame:
    """Run an approximate search with `search_cells` over an inverted index of about sqrt(n) cells.

    Centroids are distinct points sampled by hash, so dense regions get more cells and no cell is
    empty. Each query searches its `probes` nearest cells, by default twice the logarithm of the
    cell count. Only the first `k` points with the same embedding can be returned, so the rest are
    dropped. If there are too many centroids to broadcast, they are indexed recursively, so the
    cell count can keep growing with the data.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("ref_id")
    )
    points, num_distinct_points = stage_and_count(
        points.withColumn("copy_no", duplicate_rank).filter(col("copy_no") <= k),
        "points",
        "copy_no = 1",
    )
    if not num_distinct_points:
        return search_exactly(queries, points, k)

    num_cells = math.isqrt(num_distinct_points)
    sampled_points = (
        points.filter("copy_no = 1")
        .orderBy(xxhash64("ref_id"), "ref_id")
        .limit(num_cells)
    )
    centroids = stage(sampled_points.select("ref_id", "embedding"), "centres")

    def assign_cells(df: DataFrame, id_column: str, count: int) -> DataFrame:
        if num_cells <= max_broadcast_centres:
            matrix = as_matrix(centroids.toArrow().sort_by("ref_id")["embedding"])
            return _assign_nearest_centroids(df, matrix, count)
        centroid_queries = df.selectExpr(f"{id_column} AS query_id", "embedding")
        nearest_cells = search_approximately(
            centroid_queries, centroids, count, None, max_broadcast_centres
        )
        nearest_cells = nearest_cells.selectExpr(
            f"query_id AS {id_column}", "ref_id AS cell"
        )
        return df.join(nearest_cells, id_column)

    probes = max(k, probes or math.ceil(2 * math.log(num_cells)))
    return search_cells(
        stage(assign_cells(queries, "query_id", probes), "probes"),
        stage(assign_cells(points, "ref_id", 1), "indexed-points"),
        k,
    )
