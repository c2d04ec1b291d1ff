"""Streaming jobs for warehouse data, with exactly-once output even if a batch is replayed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from spanloom.columns import KEY, TEXT
from spanloom.runtime.scratch import stage, transient_scratch
from spanloom.sources.stores import AppendTable, LayeredTable
from spanloom.sources.tables import SCHEMAS
from spanloom.streaming.arrivals import (
    StreamJob,
    deduplicate_stream,
    deduplicate_within_batches,
)

_EXPORT_SCHEMA = f"{KEY} bigint, up_id bigint, posted_date date, {TEXT} string"


class FactDeduplication(StreamJob):
    """Deduplicates facts, keeping the first for each comment and organisation."""

    def start(self, facts: DataFrame, horizon: str | None = None) -> StreamingQuery:
        """Start the job. By default, deduplication state is retained indefinitely.

        A `horizon` such as "90 days" bounds the state with a watermark on `loaded_at`. Use it only
        for feeds known to deliver all rows and duplicates within that delay.
        """
        if horizon is None:
            deduplicated = deduplicate_stream(facts, [KEY, "up_id"])
        else:
            deduplicated = (
                deduplicate_within_batches(facts, [KEY, "up_id"])
                .withColumn("event_time", col("loaded_at").cast("timestamp"))
                .withWatermark("event_time", horizon)
                .dropDuplicatesWithinWatermark([KEY, "up_id"])
                .drop("event_time")
            )
        return self.launch(
            deduplicated.writeStream.format("parquet").option("path", self.output)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["comment_facts"]).parquet(self.output)


def _select_texts(rows: DataFrame) -> DataFrame:
    return rows.filter(isnotnull(TEXT)).select(KEY, TEXT)


def _select_facts(rows: DataFrame) -> DataFrame:
    return rows.filter(isnull(TEXT)).drop(TEXT)


def _drop_matched_facts(rows: DataFrame) -> DataFrame:
    unmatched_facts = _select_facts(rows).join(_select_texts(rows), KEY, "left_anti")
    return unmatched_facts.unionByName(_select_texts(rows), allowMissingColumns=True)


class CommentExport(StreamJob):
    """Joins a stream of comment texts with a stream of facts, regardless of arrival order.

    A stream-stream join would keep all facts for a comment in a single task's state. Instead, the
    texts and unmatched facts are stored in a layered table. Each batch reads the buckets for its
    own comments and matches them with batch joins, which can split a hot key across tasks.
    """

    @property
    def _pairs(self) -> AppendTable:
        return AppendTable(self.spark, self.output, _EXPORT_SCHEMA)

    @property
    def _partners(self) -> LayeredTable:
        root = f"{self.root}/partners"
        return LayeredTable(self.spark, root, _EXPORT_SCHEMA, KEY, _drop_matched_facts)

    def start(self, comments: DataFrame, facts: DataFrame) -> StreamingQuery:
        """Start the job. Both inputs are deduplicated before the join to avoid fan-out."""
        texts = deduplicate_stream(_select_texts(comments), [KEY])
        daily_facts = facts.selectExpr(KEY, "up_id", "date(posted_date) AS posted_date")
        combined = deduplicate_stream(daily_facts, daily_facts.columns).unionByName(
            texts, allowMissingColumns=True
        )
        return self.launch(combined.writeStream.foreachBatch(self.write_batch))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Export the join matches produced by new texts and facts; rows with null text are facts.

        A batch replayed after a restart overwrites the previous attempt.
        """
        join_state = self._partners
        with transient_scratch(self.spark):
            batch_df = self.staged(batch_df)
            existing = stage(
                join_state.around(batch_df, before=batch_id), "earlier-partners"
            )
            immediate_matches = _select_facts(batch_df).join(
                _select_texts(batch_df.unionByName(existing)), KEY
            )
            late_matches = _select_facts(existing).join(_select_texts(batch_df), KEY)
            self._pairs.write(immediate_matches.unionByName(late_matches), batch_id)
            join_state.upsert(
                batch_df.join(_select_texts(existing), KEY, "left_anti"), batch_id
            )

    def waiting(self) -> DataFrame:
        """Return the unmatched facts whose comment text has not arrived yet."""
        return _select_facts(self._partners.read())

    def result(self) -> DataFrame:
        return self._pairs.read()
