"""Helpers for joins on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, inline, struct

_UNMATCHED_PARTITION_COUNT = 1 << 20


def join_skewed(
    df: DataFrame, agg_df: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-key aggregate in a way that lets Spark split a hot key.

    Adaptive query execution only splits a skewed partition if both join sides come directly from
    a shuffle. An aggregate on the join key does not, because it is already partitioned. A no-op
    `coalesce` hides that partitioning, at the cost of one extra shuffle of that side.
    """
    return df.join(agg_df.coalesce(_UNMATCHED_PARTITION_COUNT), on, how)


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Like `distinct`, but partitioned by `key` so that a join on it needs no further shuffle.

    Intended for data where `key` is nearly unique. Rows are deduplicated before the shuffle.
    """
    versions = collect_set(struct(*df.drop(key).columns)).alias("versions")
    return df.groupBy(key).agg(versions).select(key, inline("versions"))
