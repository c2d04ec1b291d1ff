"""Weighted k-means over embeddings, with duplicate vectors collapsed into one weighted point.

Candidate centres are sampled by weight times squared distance (Bahmani et al., 2012), and all
vectors are aggregated by nearest candidate. K-means is restarted many times on that bounded summary,
and the lowest-cost result is refined on the full dataset until the assignments converge.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, get, inline, lit

from spanloom.functions.arrays import euclidean_distance
from spanloom.functions.evaluation import nested_literal, evaluate_once
from spanloom.models.search import as_matrix, find_nearest_neighbours
from spanloom.runtime.scratch import stage_and_count

_DRAWS = 4
_CANDIDATES_PER_CLUSTER = 32
_STARTS, _SUMMARY_STEPS = 20, 20
_MAX_REFILLS = 100
_CONVERGENCE_TOLERANCE = 0.005


def _sample_centres(
    points: DataFrame, centres: np.ndarray | None, count: int, seed: int
) -> np.ndarray:
    """Add up to `count` vectors to `centres`, sampled by weight times squared distance to them."""

    @arrow_udf("double")
    def squared_distance(vectors: pa.Array) -> pa.Array:
        return pa.array(
            find_nearest_neighbours(as_matrix(vectors), centres, 1)[1].ravel() ** 2
        )

    sq_distance = (
        lit(1.0) if centres is None else evaluate_once(squared_distance("embedding"))
    )
    uniform_expr = f"(pmod(xxhash64(embedding, {seed}), {1 << 40}) + 0.5D) / {1 << 40}"
    sampled = points.withColumn("gap", sq_distance).filter("gap > 0")
    sampled = sampled.orderBy(expr(f"-ln({uniform_expr}) / (count * gap)")).limit(count)
    existing_centres = [] if centres is None else centres.tolist()
    return np.array(existing_centres + [row.embedding for row in sampled.collect()])


def _compute_centre_stats(
    points: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each non-empty cluster's weight and mean, and the fraction of weight reassigned."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), 2 + centres.shape[1]))
        for batch in batches:
            vectors = as_matrix(batch["embedding"])
            labels, prev_labels = (
                find_nearest_neighbours(vectors, c, 1)[0].ravel()
                for c in (centres, prev_centres)
            )
            values = np.column_stack(
                [np.ones(len(labels)), labels != prev_labels, vectors]
            )
            np.add.at(sums, labels, values * batch["count"].to_numpy()[:, None])
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    totals = (
        points.mapInArrow(aggregate_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(totals.collect())]).reshape(
        len(centres), -1
    )
    sums = sums[sums[:, 0] > 0]
    return sums[:, 0], sums[:, 2:] / sums[:, :1], sums[:, 1].sum() / sums[:, 0].sum()


def _select_initial_centres(
    weights: np.ndarray, vectors: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best of several runs of weighted k-means++ and Lloyd's algorithm on the summary."""
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((vectors[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = vectors[:0], weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(vectors, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_SUMMARY_STEPS):
            nearest = squared_distances(centres).argmin(axis=1)
            member_weights = weights * (nearest == np.unique(nearest)[:, None])
            centres = (
                member_weights @ vectors / member_weights.sum(axis=1, keepdims=True)
            )
        return centres

    return min(
        (run_kmeans() for _ in range(_STARTS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )


def _fit_centres(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Fit `k` centres with no empty cluster; `points` must have more than `k` distinct vectors."""
    candidates = None
    for iteration in range(_DRAWS):
        candidates = _sample_centres(
            points, candidates, k * _CANDIDATES_PER_CLUSTER, seed + iteration
        )
    weights, means, _ = _compute_centre_stats(points, candidates, candidates[:1])
    centres = _select_initial_centres(weights, means, k, seed)
    prev_centres = None
    refills = 0
    for iteration in itertools.count():
        if len(centres) < k:
            if (refills := refills + 1) > _MAX_REFILLS:
                raise RuntimeError(f"K-means left a cluster empty {refills} times")
            centres = _sample_centres(
                points, centres, k - len(centres), seed + _DRAWS + iteration
            )
        _, means, reassigned = _compute_centre_stats(
            points, centres, centres if prev_centres is None else prev_centres
        )
        if prev_centres is not None and reassigned <= _CONVERGENCE_TOLERANCE:
            return prev_centres
        centres, prev_centres = means, centres if len(means) == k else None


def _nearest_centre_index(centres: list[list[float]]) -> Column:
    """Return the index of the centre nearest to `embedding`, unrolled for Spark codegen."""

    def score_expr(centre: list[float]) -> str:
        dot = " + ".join(
            f"embedding[{i}] * {value!r}D" for i, value in enumerate(centre)
        )
        return f"{dot} - {sum(value * value for value in centre) / 2!r}D"

    scores = (
        f"struct({score_expr(centre)}, {n} AS cluster)"
        for n, centre in enumerate(centres)
    )
    return expr(
        f"array_max(array({', '.join(scores)})).cluster" if centres else "int(null)"
    )


def _collect_cluster_stats(points: DataFrame, centres: list[list[float]]) -> list:
    """Collect the `size` and `mean` of every non-empty cluster, ordered by cluster index."""
    dimensions = len(centres[0]) if centres else 0
    mean_expr = ", ".join(
        f"sum(embedding[{i}] * count) / sum(count)" for i in range(dimensions)
    )
    clusters = points.groupBy(_nearest_centre_index(centres).alias("cluster"))
    return sorted(
        clusters.agg(
            expr("sum(count) size"), expr(f"array({mean_expr}) mean")
        ).collect()
    )


def cluster_embeddings(
    df: DataFrame, k: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Group rows by `embedding` into `k` non-empty clusters, or one per distinct vector if fewer.

    Returns the rows with `cluster` and the `distance` to its mean, and each cluster's `size` and
    `mean`. `df` is read twice.
    """
    points, n_distinct = stage_and_count(
        df.groupBy("embedding").count(), "distinct-vectors"
    )
    if n_distinct <= k:
        centres = sorted(row.embedding for row in points.collect())
    else:
        centres = _fit_centres(points, k, seed).tolist()
    clusters = _collect_cluster_stats(points, centres)

    cluster_stats = nested_literal(
        [cluster.asDict() for cluster in clusters],
        "array<struct<cluster int, size bigint, mean array<double>>>",
    )
    assigned = (
        df.withColumn("cluster", _nearest_centre_index(centres))
        .withColumn("own_mean", get(cluster_stats, col("cluster"))["mean"])
        .withColumn("distance", expr(euclidean_distance("embedding", "own_mean")))
        .drop("own_mean")
    )
    return assigned, df.sparkSession.range(1, numPartitions=1).select(
        inline(cluster_stats)
    )
