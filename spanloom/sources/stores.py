"""Crash-safe tables stored as numbered Parquet batch folders.

A batch is committed only once Spark writes its `_SUCCESS` marker, so readers never see a partial
write, and rewriting a batch overwrites the output of an interrupted attempt. Each table allows one
writer at a time, enforced by `claimed`; a `Journal` (see `journals`) supports concurrent writers.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr
from pyspark.sql.types import StructType

from spanloom.runtime import filesystem
from spanloom.runtime.bloom import BloomFilter
from spanloom.runtime.claims import Claim, claimed, confirm_claims
from spanloom.runtime.scratch import stage_and_count, transient_scratch
from spanloom.sources.files import empty_table, write_file
from spanloom.sources.key_buckets import BUCKET_ROWS, BucketedFolder

# Maximum number of key ranges per lookup, and the number of histogram bins used to choose them.
_LOOKUP_RANGES, _LOOKUP_CELLS = 32, 4096


class NumberedFolders:
    """Batch folders at `<root>/batch=<n>` that share one schema."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self._spark = spark
        self._root = root
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _folder(self, batch_id: int) -> str:
        return f"{self._root}/batch={batch_id}"

    def claimed(self) -> AbstractContextManager[Claim]:
        """Hold the table's exclusive write lock for a `with` block, or raise ClaimError."""
        return claimed(self._spark, f"{self._root}/_claims")

    def committed(self) -> list[int]:
        markers = filesystem.glob_paths(self._spark, f"{self._root}/batch=*/_SUCCESS")
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def next_number(self) -> int:
        return max(self.committed(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write a batch, by default the next one, and return its row count."""
        confirm_claims()
        folder = self._folder(self.next_number() if batch_id is None else batch_id)
        return write_file(df.select(*self._schema.names), folder, replace=True)

    def read_folders(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._read_paths([self._folder(batch_id) for batch_id in batch_ids])

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


class AppendTable(NumberedFolders):
    """An append-only table in which each batch adds rows."""

    def read(self) -> DataFrame:
        return self.read_folders(self.committed())


class SnapshotTable(NumberedFolders):
    """A table in which each batch is a full snapshot. Older snapshots remain readable."""

    def read(self) -> DataFrame:
        return self.read_folders(self.committed()[-1:])


class ThemedTable(NumberedFolders):
    """A table whose first batch is a full snapshot and whose later batches overwrite by theme."""

    def _themes_file(self, batch_id: int) -> str:
        return f"{self._root}/_themes/{batch_id}.json"

    def replace_themes(self, themes: Sequence[str], df: DataFrame) -> None:
        """Replace all rows of `themes` with `df`, without rewriting the other themes' files."""
        confirm_claims()
        batch_id = self.next_number()
        filesystem.write_text(
            self._spark, self._themes_file(batch_id), json.dumps(list(themes))
        )
        self.write(df, batch_id)

    def read(self) -> DataFrame:
        batch_ids = self.committed()
        latest_batch_by_theme = {
            theme: batch_id
            for batch_id in batch_ids[1:]
            for theme in json.loads(
                filesystem.read_text(self._spark, self._themes_file(batch_id))
            )
        }
        df = self.read_folders(batch_ids[:1]).filter(
            ~col("theme").isin(*latest_batch_by_theme)
        )
        for batch_id in set(latest_batch_by_theme.values()):
            themes = [
                theme
                for theme, latest in latest_batch_by_theme.items()
                if latest == batch_id
            ]
            df = df.union(
                self.read_folders([batch_id]).filter(col("theme").isin(themes))
            )
        return df


class LayeredTable(NumberedFolders):
    """An LSM-style table whose upsert cost scales with the batch size, not the table size.

    Each batch is written as a layer sorted by the column `key`. `merge_fn` reduces all versions of
    a record to its current row. A new layer is compacted with the most recent layers as long as
    they are not much larger than it, so there are about log n layers and each row is rewritten
    about log n times. Layers superseded by compaction are no longer read. A layer with more than
    `bucket_rows` rows is split into buckets of that size (see `key_buckets`).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        bucket_rows: int = BUCKET_ROWS,
    ):
        super().__init__(spark, root, schema)
        self._key = key
        self._fold = merge_fn
        self._bucket_rows = bucket_rows

    def _layer(self, batch_id: int) -> BucketedFolder:
        index_file = f"{self._root}/_buckets/{batch_id}.json"
        return BucketedFolder(
            self._spark, self._folder(batch_id), index_file, self._key
        )

    def _layers_file(self, batch_id: int) -> str:
        return f"{self._root}/_layers/{batch_id}.json"

    def _layers(self, before: int) -> list[list[int]]:
        """Return [batch ID, row count] for each layer active before `before`, oldest first."""
        for batch_id in reversed(range(before)):
            if filesystem.exists(self._spark, f"{self._folder(batch_id)}/_SUCCESS"):
                return json.loads(
                    filesystem.read_text(self._spark, self._layers_file(batch_id))
                )
        return []

    def upsert(self, df: DataFrame, batch_id: int, folded: bool = False) -> None:
        """Upsert `df` as batch `batch_id`. A retry overwrites the previous attempt.

        Set `folded` if `df` already has one row per record; it is then merged only on compaction.
        """
        with transient_scratch(self._spark):
            df, row_count = stage_and_count(df.select(*self._schema.names), "arrivals")
            layers, compacted_ids = self._layers(batch_id), []
            while layers and layers[-1][1] <= 2 * row_count:
                layer_id, layer_row_count = layers.pop()
                compacted_ids.append(layer_id)
                row_count += layer_row_count
            layers.append([batch_id, row_count])
            confirm_claims()
            filesystem.write_text(
                self._spark, self._layers_file(batch_id), json.dumps(layers)
            )
            if compacted_ids or not folded:
                df = self._fold(df.union(self.read_folders(compacted_ids)))
            df = df.select(*self._schema.names)
            self._layer(batch_id).write(df, math.ceil(row_count / self._bucket_rows))

    def read(self) -> DataFrame:
        return self._fold(self.unfolded(self.next_number()))

    def current(self) -> DataFrame:
        """Like `read`, but skip merging a single layer, which already has one row per record."""
        next_batch_id = self.next_number()
        df = self.unfolded(next_batch_id)
        return df if len(self._layers(next_batch_id)) == 1 else self._fold(df)

    def around(self, keys: DataFrame, before: int) -> DataFrame:
        """Look up the unmerged rows for `keys` before batch `before`, with a few false positives.

        Keys must be integers; nulls are ignored. Only buckets that may contain a key are read. A
        few range predicates covering the keys are pushed down to the scan for data skipping. If the
        keys are too sparse for that to be selective, a Bloom filter drops the rows between them.
        """
        if not self._layers(before):
            return self.read_folders([])
        key, keys = self._key, keys.select(self._key).dropna()
        min_key, max_key, n_keys = keys.agg(
            F.min(key), F.max(key), count_distinct(key)
        ).first()
        if min_key is None:
            return self.read_folders([])
        bins = keys.groupBy(
            expr(f"{self._key} div {(max_key - min_key) // _LOOKUP_CELLS + 1}")
        )
        _, bin_mins, bin_maxes = zip(
            *sorted(bins.agg(F.min(self._key), F.max(self._key)).collect())
        )
        widest_gaps = sorted(
            range(1, len(bin_mins)), key=lambda i: bin_maxes[i - 1] - bin_mins[i]
        )
        splits = [0, *sorted(widest_gaps[: _LOOKUP_RANGES - 1]), len(bin_mins)]
        ranges = [
            (bin_mins[start], bin_maxes[stop - 1])
            for start, stop in zip(splits, splits[1:])
        ]
        range_filter = " OR ".join(
            f"{key} >= {low}L AND {key} <= {high}L" for low, high in ranges
        )
        layers = (self._layer(batch_id) for batch_id, _ in self._layers(before))
        paths = [path for layer in layers for path in layer.paths_holding(keys)]
        df = self._read_paths(paths).filter(range_filter)
        if not paths or sum(high - low + 1 for low, high in ranges) <= 2 * n_keys:
            return df
        return BloomFilter.of(keys, n_keys).passing(df, key)

    def batches_taken(self, before: int) -> int:
        """Return the last committed batch ID below `before` plus one, or 0 if there is none."""
        return max((batch_id + 1 for batch_id, _ in self._layers(before)), default=0)

    def unfolded(self, before: int) -> DataFrame:
        """Return the unmerged rows of all layers active before batch `before`."""
        return self.read_folders(batch_id for batch_id, _ in self._layers(before))


class ScoringLedger:
    """Stores scored spans together with a log of the processed comments.

    A batch's spans are written first but become visible only once its `done` rows are committed. A
    failure between the two writes therefore leaves the comments pending, and the retry overwrites
    the same batch, so no rows are lost or duplicated.
    """

    def __init__(
        self, spark: SparkSession, root: str, spans_schema: str, done_schema: str
    ):
        self._spans = AppendTable(spark, f"{root}/spans", spans_schema)
        self._done = AppendTable(spark, f"{root}/done", done_schema)

    def claimed(self) -> AbstractContextManager[Claim]:
        """Hold the exclusive lock for finding and committing pending work, or raise ClaimError."""
        return self._done.claimed()

    def commit(self, spans: DataFrame, done: DataFrame) -> None:
        batch_id = self._done.next_number()
        self._spans.write(spans, batch_id)
        self._done.write(done, batch_id)

    def spans(self) -> DataFrame:
        return self._spans.read_folders(self._done.committed())

    def done(self) -> DataFrame:
        return self._done.read()
