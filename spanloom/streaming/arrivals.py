"""Helpers for reading file streams, deduplicating them and starting streaming queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spanloom.runtime.scratch import scratch_path
from spanloom.runtime.session import overridden
from spanloom.sources.tables import SCHEMAS

# Duplicates and join matches can arrive arbitrarily late, so state is unbounded. RocksDB keeps it
# on disk and checkpoints only each batch's changelog; a join needs only one such state store.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_file_stream(
    spark: SparkSession, folder: str, table_name: str, max_files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files in `folder` using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(folder)


def deduplicate_within_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate rows by `keys` within each Arrow batch, before any shuffle.

    Streaming deduplication has no map-side step, so it would otherwise shuffle every duplicate of
    a hot key to the single task that holds its state.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(keep_first_per_key, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by `keys` without a watermark, allowing arbitrarily late rows and duplicates."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(keys)


@dataclass(frozen=True)
class StreamJob:
    """Base class that defines a streaming job's checkpoint location, output path and trigger.

    Without an `interval` such as "5 minutes", the job processes all available data and then stops.
    """

    spark: SparkSession
    root: str
    interval: str | None = None

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def staged(self, batch_df: DataFrame) -> DataFrame:
        """Write a micro-batch to scratch space and read it back with the job's own session.

        A stateful stream's session disables adaptive query execution, so it does not mitigate skew.
        """
        path = scratch_path(self.spark, "batch")
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.root}/progress"
        )
        with overridden(self.spark, _ROCKSDB_STATE_CONF):
            return writer.start()
