"""Running totals, row numbers and medians for groups too large for one task.

A window processes each group in a single task. These operators instead range-partition the rows
into evenly sized slices, aggregate each slice, and offset it by the totals of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from spanloom.runtime.scratch import stage

_EXPLODE_CHUNK_SIZE = 100_000


def sorted_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `slice_no`, non-decreasing in `order`. Rows are staged to fix the partition bounds."""
    partitioned = df.repartitionByRange(*order).withColumn(
        "slice_no", spark_partition_id()
    )
    return stage(partitioned, "sorted-slices")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    *weights: str,
) -> DataFrame:
    """Add `<weight>_before`, the sum over the group's preceding rows, and `<weight>_total`.

    `order` must be unique within a group and the group columns must not be null. If `group_cols`
    is empty, the whole table is treated as one group.
    """
    if not group_cols:
        single_group = df.withColumn("whole_table", lit(True))
        return running_totals(single_group, ["whole_table"], order, *weights).drop(
            "whole_table"
        )

    partitioned = sorted_slices(df, [*group_cols, *order])
    slice_key = [*group_cols, "slice_no"]
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("slice_no")
    row_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        partitioned.groupBy(*slice_key)
        .agg(*(F.sum(w).alias(w) for w in weights))
        .select(
            *slice_key,
            *(
                (F.sum(w).over(offset_window) - col(w)).alias(f"{w}_before")
                for w in weights
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weights),
        )
    )
    prefix_sums = {
        f"{w}_before": col(f"{w}_before") + F.sum(w).over(row_window) - col(w)
        for w in weights
    }
    return (
        partitioned.join(offsets, slice_key).withColumns(prefix_sums).drop("slice_no")
    )


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Repeat each row per integer from `first` to `last`, splitting long ranges across tasks."""
    chunk_start = col("chunk_start")
    chunk_end = least(chunk_start + (_EXPLODE_CHUNK_SIZE - 1), last)
    return (
        df.withColumn(
            "chunk_start", explode(sequence(first, last, lit(_EXPLODE_CHUNK_SIZE)))
        )
        .repartition(chunk_start)
        .withColumn(name, explode(sequence(chunk_start, chunk_end)))
        .drop("chunk_start")
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `median`, ignoring nulls and averaging the middle two for even counts."""
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
    )
    return (
        running_totals(counts, group_cols, [value_col], "n")
        .filter("n_total BETWEEN 2 * n_before AND 2 * (n_before + n)")
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )
