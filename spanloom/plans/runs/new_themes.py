"""Backfill a new theme into a scored warehouse without rerunning the other themes' models."""

import datetime
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from spanloom.columns import (
    END,
    END_TOKEN,
    KEY,
    SCORED_SCHEMA,
    SPAN_COLUMNS,
    START,
    START_TOKEN,
    TEXT,
)
from spanloom.models.interfaces import Annotator
from spanloom.models.word_spans import WordAnnotator
from spanloom.operators.groups import SpanGroups
from spanloom.operators.hits import with_theme_settings
from spanloom.operators.scoring import ScoringSteps, annotate_and_clean, finish_spans
from spanloom.operators.selection import Wanted
from spanloom.plans.warehouse import DEFAULT_CHECK_DATE, Warehouse
from spanloom.runtime.scratch import scratch_path, stage_and_count, transient_scratch
from spanloom.sources.stores import LayeredTable

_SPAN_KEYS = (KEY, "original_theme", START_TOKEN, END_TOKEN)
# Store each span's original theme and relevance so that overlap resolution can be rerun.
_STORED_SCHEMA = (
    f"{KEY} bigint, original_theme string, original_relevant int, span_no bigint, {SCORED_SCHEMA}, "
    "previous_theme string, previous_relevant int, version int"
)
_NEVER_STORED = -1


def _get_latest_spans(spans: DataFrame) -> DataFrame:
    latest = max_by(struct(*spans.columns), "version")
    return spans.groupBy(*_SPAN_KEYS).agg(latest.alias("latest")).select("latest.*")


def scored_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the table of all scored spans, each with the `version` that last modified it."""
    return LayeredTable(spark, path, _STORED_SCHEMA, KEY, _get_latest_spans)


def _combine_with_stored_spans(detected: Wanted, stored: DataFrame) -> DataFrame:
    """Merge detected spans with the same comments' stored spans, resetting overlap resolution."""
    original_cols = {
        "original_theme": col("theme"),
        "original_relevant": col("relevant"),
    }
    incoming = detected.rows.withColumns(
        {**original_cols, "version": lit(_NEVER_STORED)}
    )
    affected = (
        detected.narrow(stored)
        if detected.few
        else stored.join(detected.rows, KEY, "left_semi")
    )
    return _get_latest_spans(
        affected.select(incoming.columns).union(incoming)
    ).selectExpr(
        *incoming.drop("theme", "relevant", "version").columns,
        f"if(version = {_NEVER_STORED}, null, theme) AS previous_theme",
        f"if(version = {_NEVER_STORED}, null, relevant) AS previous_relevant",
        "original_theme AS theme",
        "original_relevant AS relevant",
    )


def add_spans(
    table: LayeredTable,
    comments: DataFrame,
    annotator: Annotator,
    themes: DataFrame,
    steps: ScoringSteps,
) -> DataFrame:
    """Upsert spans from `annotator` into a `scored_table` and return the inserted or updated rows.

    `comments` must have one row per key, and `themes` defines the execution order of all models.
    Overlaps are resolved again only for comments with a detected span. Existing spans are not
    duplicated. Changes are written as one new layer, which becomes visible only once complete.
    """
    version = table.next_number()
    with transient_scratch(comments.sparkSession):
        detected = annotate_and_clean(comments, annotator, steps, TEXT, [KEY])
        detected = Wanted.of(detected.select(KEY, "span_no", *SPAN_COLUMNS, "relevant"))
        spans = with_theme_settings(
            _combine_with_stored_spans(detected, table.around(detected.rows, version)),
            themes,
        )
        spans, added_count = stage_and_count(
            spans.drop("passes"), "contenders", "previous_theme IS NULL"
        )
        if not added_count:
            return table.read_folders([])
        sort_key = struct(KEY, "theme_ord", "original_theme", "span_no")
        changed_spans = finish_spans(SpanGroups.split(spans), sort_key, steps).filter(
            "NOT (theme <=> previous_theme AND relevant <=> previous_relevant)"
        )
        table.upsert(
            changed_spans.withColumn("version", lit(version)), version, folded=True
        )
    return table.read_folders([version]).filter(col("version") == version)


def add_theme_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    theme: str | None = None,
    annotator_for: Callable[[DataFrame], Annotator] | None = None,
    check_date: datetime.date | None = DEFAULT_CHECK_DATE,
) -> DataFrame:
    """Run one configured theme's model on all comments and return the scored table's changes.

    `theme` defaults to the last in execution order. If `output_dir` has no `scored_table` yet, one
    is initialized by scoring the other themes. The new model's spans are marked 'added'; others
    are marked 'updated' if their theme or relevance changes. Adding the same theme again is a
    no-op and returns no rows. `annotator_for` builds an annotator from a subset of `theme_models`
    and defaults to the built-in `WordAnnotator`.
    """
    warehouse = Warehouse(spark, data_dir)
    themes = warehouse.themes
    if theme is None:
        theme = themes.agg(max_by("theme", "theme_ord")).first()[0]
    elif themes.filter(col("theme") == theme).isEmpty():
        raise ValueError(f"No model is configured for the theme {theme!r}")
    is_new_theme = col("theme").eqNullSafe(theme)
    annotator_for = annotator_for or partial(WordAnnotator, warehouse.model_words)
    steps = replace(warehouse.steps(), check_date=check_date)

    table = scored_table(spark, output_dir or scratch_path(spark, "scored-table"))
    upsert_spans = partial(
        add_spans, table, warehouse.texts(), themes=themes, steps=steps
    )
    with table.claimed():
        if not table.committed():
            upsert_spans(annotator_for(themes.filter(~is_new_theme)))
        changed_spans = upsert_spans(annotator_for(themes.filter(is_new_theme)))
    previous_cols = ("previous_theme", "previous_relevant")
    current_cols = (
        "theme",
        "theme_text",
        START,
        END,
        "score",
        "relevant",
        "recommend",
        "confidence",
    )
    change_type = "nvl2(previous_theme, 'updated', 'added') AS change"
    return changed_spans.selectExpr(
        *_SPAN_KEYS, change_type, *previous_cols, *current_cols
    )
