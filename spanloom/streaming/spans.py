"""Streaming jobs that score comments and incrementally update span relevance and metrics.

Writes are idempotent: each micro-batch goes to the folder for its batch ID, so a batch replayed
after a restart overwrites the previous attempt instead of appending to it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from spanloom.columns import END, KEY, OVERLAP_COLUMNS, SPAN_SCHEMA, START
from spanloom.models.interfaces import Annotator
from spanloom.operators.groups import SpanGroups
from spanloom.operators.hits import flag_hits, keep_hits
from spanloom.operators.overlaps import settle_again
from spanloom.operators.scoring import ScoringSteps, score_comments
from spanloom.runtime.scratch import stage, transient_scratch
from spanloom.runtime.skew import join_skewed
from spanloom.sources.stores import AppendTable, LayeredTable, SnapshotTable
from spanloom.streaming.arrivals import StreamJob, deduplicate_stream


class CommentScoring(StreamJob):
    """Deduplicates and scores comments as their files arrive."""

    @property
    def _table(self) -> AppendTable:
        schema = f"{KEY} bigint, {SPAN_SCHEMA}, relevant int, recommend string, confidence double"
        return AppendTable(self.spark, self.output, schema)

    def start(
        self, comments: DataFrame, annotator: Annotator, steps: ScoringSteps
    ) -> StreamingQuery:
        score_batch = partial(self.write_batch, annotator=annotator, steps=steps)
        return self.launch(
            deduplicate_stream(comments, [KEY]).writeStream.foreachBatch(score_batch)
        )

    def write_batch(
        self,
        comments: DataFrame,
        batch_id: int,
        annotator: Annotator,
        steps: ScoringSteps,
    ) -> None:
        """Score a micro-batch of deduplicated comments and write the resulting spans."""
        with transient_scratch(self.spark):
            comments = self.staged(comments)
            self._table.write(score_comments(comments, annotator, steps), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


def _min_relevance_per_span(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*OVERLAP_COLUMNS).agg(F.min("relevant").alias("relevant"))


class OverlapResolution(StreamJob):
    """Incrementally resolves same-theme overlaps as a comment's spans arrive across batches.

    Each batch is resolved together with the stored spans of the affected comments and themes, and
    only new spans and changed `relevant` flags are written. A flag can only decrease, so its
    current value is the minimum written for that span. Spans are stored sorted by comment key, so
    a batch scans only the key ranges of its own comments and shuffles few unrelated rows.
    """

    @property
    def _table(self) -> LayeredTable:
        schema = (
            f"span_id bigint, {KEY} bigint, theme string, theme_text string, {START} int, "
            f"{END} int, relevant int"
        )
        return LayeredTable(
            self.spark, self.output, schema, KEY, _min_relevance_per_span
        )

    def start(
        self,
        candidates: DataFrame,
        themes: DataFrame,
        exclusions: DataFrame | None = None,
    ) -> StreamingQuery:
        hits = keep_hits(candidates, themes, exclusions).select(*OVERLAP_COLUMNS)
        return self.launch(hits.writeStream.foreachBatch(self.write_batch))

    def write_batch(self, hits: DataFrame, batch_id: int) -> None:
        """Upsert the new spans and relevance changes produced by a micro-batch of hits."""
        table, group_keys = self._table, [KEY, "theme"]
        with transient_scratch(self.spark):
            hits = stage(hits, "arrived-hits")
            existing = table.around(hits, before=batch_id)
            affected = join_skewed(
                existing, hits.select(*group_keys).distinct(), group_keys, "left_semi"
            )
            spans = _min_relevance_per_span(
                affected.unionByName(hits, allowMissingColumns=True)
            )
            spans = stage(
                spans.withColumnRenamed("relevant", "stored_verdict"), "touched-spans"
            )
            spans = spans.withColumn("relevant", coalesce("stored_verdict", lit(1)))
            resolved = settle_again(SpanGroups.split(spans, group_keys), col("span_id"))
            table.upsert(
                resolved.filter("NOT relevant <=> stored_verdict"),
                batch_id,
                folded=True,
            )

    def result(self) -> DataFrame:
        return self._table.current().select("span_id", KEY, "theme", "relevant")


class DailyMetrics(StreamJob):
    """Maintains candidate and hit counts per day and theme; late rows count for their event date.

    The state is one row per day and theme, so it needs no watermark and is written as a full
    snapshot on every batch.
    """

    @property
    def _table(self) -> SnapshotTable:
        schema = "day date, theme string, candidates bigint, hits bigint, mean_hit_score double"
        return SnapshotTable(self.spark, self.output, schema)

    def start(
        self, candidates: DataFrame, themes: DataFrame, exclusions: DataFrame
    ) -> StreamingQuery:
        metrics = (
            flag_hits(candidates, themes, exclusions)
            .groupBy(to_date("scored_at").alias("day"), "theme")
            .agg(
                expr("count(*) AS candidates"),
                expr("count_if(is_hit) AS hits"),
                expr("avg(if(is_hit, score, null)) AS mean_hit_score"),
            )
        )
        writer = metrics.writeStream.outputMode("complete")
        return self.launch(writer.foreachBatch(self._table.write))

    def result(self) -> DataFrame:
        return self._table.read()
