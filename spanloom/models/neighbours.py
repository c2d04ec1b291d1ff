"""Theme prediction by k-nearest-neighbour majority vote over text embeddings."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    sha2,
    sort_array,
    struct,
    to_json,
)

from spanloom.functions.arrays import majority_vote
from spanloom.functions.evaluation import evaluate_once
from spanloom.models.interfaces import Encoder
from spanloom.models.search import as_matrix, find_nearest_neighbours, search_exactly
from spanloom.runtime.scratch import stage
from spanloom.runtime.sizing import collect_if_small

DEFAULT_NEIGHBOURS = 5
MAX_BROADCAST_POINTS = 50_000
_MAX_LISTED_LABELS = 1_000


class NeighbourModel:
    """A k-nearest-neighbour classifier over `points` (`ref_id`, `embedding`, `label`).

    Up to `max_broadcast_points` points are broadcast, so prediction needs no shuffle. Larger
    reference sets use `search_many`, by default a blockwise exact search with identical results.
    """

    def __init__(
        self,
        encoder: Encoder,
        points: DataFrame,
        k: int = DEFAULT_NEIGHBOURS,
        max_broadcast_points: int = MAX_BROADCAST_POINTS,
        search_many: Callable[[DataFrame, DataFrame, int], DataFrame] = search_exactly,
    ):
        self._encoder = encoder
        self._points = points.select("ref_id", "embedding", "label")
        self._k = k
        self._max_broadcast_points = max_broadcast_points
        self._search_many = search_many

    @cached_property
    def _few_points(self) -> pa.Table | None:
        head = self._points.limit(self._max_broadcast_points + 1).toArrow()
        return (
            head.sort_by("ref_id")
            if 0 < head.num_rows <= self._max_broadcast_points
            else None
        )

    @cached_property
    def labels(self) -> Sequence[str] | None:
        if self._few_points is not None:
            return self._few_points["label"].unique().to_pylist()
        rows = collect_if_small(
            self._points.select("label").distinct(), _MAX_LISTED_LABELS
        )
        return [row.label for row in rows] if rows else None

    def neighbours(
        self, df: DataFrame, text: Column, k: int | None = None
    ) -> DataFrame:
        """Add `neighbours`, an array of struct(distance, ref_id, label) sorted by distance."""
        search = (
            self._search_blocks if self._few_points is None else self._search_broadcast
        )
        return search(self._encoder.embed(df, text), k or self._k).drop("embedding")

    def vote(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `neighbours`, the majority `label` (the smallest on a tie) and its `votes`."""
        voted_df = self.neighbours(df, text).withColumn(
            "vote", expr(majority_vote("neighbours.label"))
        )
        return voted_df.select("*", "vote.*").drop("vote")

    def predict(self, df: DataFrame, text: Column) -> DataFrame:
        return self.vote(df, text).drop("neighbours", "votes")

    def _search_broadcast(self, df: DataFrame, k: int) -> DataFrame:
        table = self._few_points
        broadcast_points = df.sparkSession.sparkContext.broadcast(table)
        k = min(k, table.num_rows)

        @arrow_udf("array<struct<distance double, ref_id bigint, label string>>")
        def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ref_ids, embeddings, labels = (
                c.combine_chunks() for c in broadcast_points.value.columns
            )
            points = as_matrix(embeddings)
            for vectors in batches:
                non_null_vectors = vectors.drop_null()
                queries = (
                    as_matrix(non_null_vectors) if len(non_null_vectors) else points[:0]
                )
                indices, distances = (
                    matrix.ravel()
                    for matrix in find_nearest_neighbours(queries, points, k)
                )
                entries = pa.StructArray.from_arrays(
                    [distances, ref_ids.take(indices), labels.take(indices)],
                    ["distance", "ref_id", "label"],
                )
                sizes = vectors.is_valid().to_numpy(zero_copy_only=False) * k
                offsets = np.append(0, sizes.cumsum()).astype(np.int32)
                yield pa.ListArray.from_arrays(offsets, entries, mask=vectors.is_null())

        return df.withColumn("neighbours", evaluate_once(find_nearest("embedding")))

    def _search_blocks(self, df: DataFrame, k: int) -> DataFrame:
        df = stage(
            df.withColumn("query_id", sha2(to_json("embedding"), 256)), "embedded"
        )
        queries = df.select("query_id", "embedding").dropna().distinct()
        entry = struct("distance", "ref_id", "label")
        neighbours_df = (
            self._search_many(queries, self._points.drop("label"), k)
            .join(self._points.select("ref_id", "label"), "ref_id")
            .groupBy("query_id")
            .agg(sort_array(collect_list(entry)).alias("neighbours"))
        )
        return df.join(stage(neighbours_df, "neighbours"), "query_id", "left").drop(
            "query_id"
        )
