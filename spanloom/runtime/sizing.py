"""Size checks that guard collect, broadcast and repartition operations."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 500_000

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
# Minimum compressed input size that justifies a separate task.
_MIN_TASK_BYTES = 64 << 10


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows if there are at most `max_rows`; otherwise return None."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a table that is expected to be small; raise ValueError if it exceeds `max_rows`."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it is small; else use a shuffle join."""
    row_count = len(df.select().take(max_rows + 1))
    return broadcast(df) if row_count <= max_rows else df


def _input_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the largest source of `df`, without scanning any data."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df`, by `keys` if given, before expensive per-row work.

    Spark sizes partitions by bytes, which leaves most cores idle on small inputs. These get up to
    one partition per core. Large inputs are only shuffled if keys are given.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = 0 if df.isStreaming else _input_bytes(df)
    if _MIN_TASK_BYTES < size_bytes < cores * _MIN_SPLIT_BYTES:
        return df.repartition(min(cores, size_bytes // _MIN_TASK_BYTES + 1), *keys)
    return df.repartition(*keys) if keys else df
