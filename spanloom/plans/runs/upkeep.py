"""Maintenance jobs that update stored results after reruns and model retraining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from spanloom.columns import KEY, SPAN_COLUMNS, SPAN_SCHEMA
from spanloom.operators.hits import filter_by_threshold
from spanloom.operators.retrained import flatten_outputs, latest_outputs, replace_spans
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import scratch_path, stage, transient_scratch
from spanloom.runtime.sizing import collect_bounded
from spanloom.runtime.skew import join_skewed
from spanloom.sources.files import publish
from spanloom.sources.settings import MAX_THEMES
from spanloom.sources.stores import LayeredTable, ThemedTable

_STORED_SPANS_SCHEMA = (
    f"origin string, source_id bigint, position int, {KEY} bigint, {SPAN_SCHEMA}"
)
_SCORED_KEYS_SCHEMA = (
    f"{KEY} bigint, first_scored_at timestamp_ntz, last_scored_at timestamp_ntz, "
    "last_run_id string, last_up_id bigint"
)
_RUN_RESULTS_SCHEMA = (
    f"span_id bigint, {KEY} bigint, run_id string, logged_at timestamp_ntz, theme string, "
    "theme_text string, score double, relevant int"
)


def merge_outputs(table: ThemedTable, outputs: DataFrame, themes: DataFrame) -> None:
    """Replace the spans of each rescored comment and theme, rewriting only the retrained themes."""
    latest = stage(latest_outputs(outputs), "latest-outputs")
    retrained_themes = collect_bounded(
        latest.select("theme").distinct(), MAX_THEMES, "themes"
    )
    retrained_themes = [row.theme for row in retrained_themes]
    stored_spans = table.read().filter(col("theme").isin(retrained_themes))
    new_spans = filter_by_threshold(flatten_outputs(latest), themes).selectExpr(
        "'retrained' AS origin",
        "output_id AS source_id",
        "position",
        KEY,
        *SPAN_COLUMNS,
    )
    table.replace_themes(
        retrained_themes, replace_spans(stored_spans, latest, new_spans)
    )


def merge_retrained_spans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge retrained model outputs into the stored span table and return its contents.

    The table is initialized with the candidates that meet their threshold. Each merge writes a new
    version, so an interrupted merge leaves the previous version active. Merging is idempotent.
    """
    warehouse = Warehouse(spark, data_dir)
    table = ThemedTable(
        spark, output_dir or scratch_path(spark, "stored-spans"), _STORED_SPANS_SCHEMA
    )
    with table.claimed(), transient_scratch(spark):
        if not table.committed():
            original_spans = filter_by_threshold(warehouse.candidates, warehouse.themes)
            provenance = [
                "'original' AS origin",
                "span_id AS source_id",
                "0 AS position",
            ]
            table.write(
                original_spans.selectExpr("*", *provenance).sortWithinPartitions(
                    "theme"
                )
            )
        merge_outputs(table, warehouse.retrained, warehouse.themes)
    return table.read()


def _merge_log_entries(entries: DataFrame) -> DataFrame:
    latest = F.max(struct("last_scored_at", "last_run_id", "last_up_id"))
    return (
        entries.groupBy(KEY)
        .agg(F.min("first_scored_at").alias("first_scored_at"), latest.alias("latest"))
        .select(KEY, "first_scored_at", "latest.*")
    )


def upsert_log_batches(
    spark: SparkSession, batches: Sequence[DataFrame], path: str
) -> DataFrame:
    """Upsert batches of the scored log into a table with one row per comment and its latest run.

    A restart resumes from the next batch. The merge uses only min and max, so the result is not
    affected by ordering, late arrival or replays. Upserting a small batch does not read or rewrite
    a large table.
    """
    table = LayeredTable(spark, path, _SCORED_KEYS_SCHEMA, KEY, _merge_log_entries)
    timestamp_exprs = ("scored_at AS first_scored_at", "scored_at AS last_scored_at")
    entry_exprs = (
        KEY,
        *timestamp_exprs,
        "run_id AS last_run_id",
        "up_id AS last_up_id",
    )
    with table.claimed():
        for batch_id in range(table.next_number(), len(batches)):
            table.upsert(batches[batch_id].selectExpr(*entry_exprs), batch_id)
    return table.read()


def consolidate_runs(
    spark: SparkSession, scored_dir: str, output_path: str
) -> DataFrame:
    """Consolidate all runs' scored files into one table, keeping each comment's latest run only.

    File schemas may differ: unknown columns are dropped and a missing `relevant` defaults to 1.
    """
    spans = (
        spark.read.schema(_RUN_RESULTS_SCHEMA)
        .parquet(scored_dir)
        .fillna({"relevant": 1})
    )
    latest_runs = spans.groupBy(KEY).agg(
        F.max(struct("logged_at", "run_id")).alias("run")
    )
    latest_runs = latest_runs.select(KEY, "run.*")
    latest_spans = join_skewed(spans, latest_runs, latest_runs.columns, "left_semi")
    columns = (
        "span_id",
        KEY,
        "run_id",
        "logged_at",
        "theme",
        "theme_text",
        "score",
        "relevant",
    )
    return publish(latest_spans.select(*columns), output_path)
