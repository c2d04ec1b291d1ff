"""Truncated SVD of a symmetric sparse matrix by randomised subspace iteration.

Follows Halko, Martinsson and Tropp (2011). The matrix and its factor are DataFrames, multiplied with
a join and an aggregation. Only the factor's Gram matrix (width x width) is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from spanloom.functions.evaluation import evaluate_once
from spanloom.models.search import as_matrix
from spanloom.runtime.scratch import LoopState

_OVERSAMPLING_COLUMNS = 8
# Singular values up to this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-6


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _weighted_vector_sum(width: int, weight_col: str) -> Column:
    sums = ", ".join(f"sum({weight_col} * vector[{i}])" for i in range(width))
    return expr(f"array({sums}) AS vector")


def _gram_matrix(factor: DataFrame, width: int) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (as_matrix(batch["vector"]) for batch in batches if len(batch))
        gram = sum((block.T @ block for block in blocks), np.zeros((width, width)))
        yield pa.record_batch({"cell": np.arange(width**2), "value": gram.ravel()})

    partials = factor.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cells, sums = partials.groupBy("cell").sum("value").toArrow().columns
    return np.bincount(cells.to_numpy(), sums.to_numpy(), width**2).reshape(
        width, width
    )


def _multiply_by_matrix(factor: DataFrame, matrix: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return _to_list_array(as_matrix(vectors) @ matrix)

    return factor.select("row", evaluate_once(multiply("vector")).alias("vector"))


def factorise(
    entries: DataFrame, rank: int, iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Factorise staged entries (`row`, `column`, `value`) into a length-`rank` `vector` per `row`.

    The vectors are the rows of U * sqrt(S), for the decomposition U S V' truncated to `rank`. They
    are zero-padded if the matrix has lower rank. More `iterations` separate close singular values.
    """
    width = rank + _OVERSAMPLING_COLUMNS
    state = LoopState("factor")
    init_expr = f"transform(sequence(1, {width}), at -> xxhash64(row, at, {seed}) / 9.3e18) AS vector"
    factor = entries.select("row").distinct().selectExpr("row", init_expr)
    for iteration in range(1, iterations + 1):
        terms = entries.join(factor.toDF("column", "vector"), "column")
        product, _ = state.advance(
            terms.groupBy("row").agg(_weighted_vector_sum(width, "value"))
        )
        eigvals, eigvecs = np.linalg.eigh(_gram_matrix(product, width))
        sigma = np.sqrt(eigvals[::-1].clip(0))
        eigvecs = eigvecs[:, ::-1]
        sigma[sigma <= _RANK_TOLERANCE * sigma[0]] = np.inf
        transform = (
            eigvecs / sigma
            if iteration < iterations
            else (eigvecs / np.sqrt(sigma))[:, :rank]
        )
        factor = _multiply_by_matrix(product, transform)
    return factor
