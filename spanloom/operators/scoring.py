"""Scoring pipeline that turns texts or raw model output into final scored spans.

Steps always run in this order: threshold, exclusions, cleaning, overlaps within themes, overlaps
across themes, classification. Disabling a step does not change the output schema.
"""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    current_date,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from spanloom.columns import (
    KEY,
    ROW_ID,
    SCORED_COLUMNS,
    SORT_HASH,
    SPAN_COLUMNS,
    TEXT,
    quoted,
)
from spanloom.functions.text import text_or_empty
from spanloom.models.interfaces import Annotator, Classifier
from spanloom.operators.cleaning import clean, locate_spans
from spanloom.operators.groups import SpanGroups
from spanloom.operators.hits import drop_excluded, keep_hits
from spanloom.operators.overlaps import DEFAULT_CUTOFF_PCT, Relabelling, settle_overlaps
from spanloom.operators.recommend import classify_spans
from spanloom.runtime.scratch import stage, stage_and_count
from spanloom.runtime.sizing import MAX_BROADCAST_ROWS
from spanloom.runtime.timing import StepTimer

# Candidate key columns for identifying a comment, in order of preference.
GROUP_KEYS = ("comment_id", KEY)
# Number of input file rows per page. Each page's spans are written by a single task.
PAGE_ROWS = 32_768
# Maximum number of input rows per comment to co-locate with the task that resolves its spans.
MAX_GROUP_ROWS = 32


@dataclass(frozen=True)
class ScoringSteps:
    """Configuration of the optional scoring steps; a step without its list or model is skipped.

    `check_date` is the scoring date written to `pattern_check_date`, today by default. If `clock`
    is set, the steps run sequentially and it records the row count and duration of each.
    """

    exclusions: DataFrame | None = None
    relabelling: Relabelling | None = None
    classifier: Classifier | None = None
    check_date: datetime.date | None = None
    cutoff_pct: int = DEFAULT_CUTOFF_PCT
    clock: StepTimer | None = None

    def begin(self) -> None:
        if self.clock:
            self.clock.start()

    def timed(self, step: str, spans: DataFrame) -> DataFrame:
        return self.clock.lap(step, spans) if self.clock else spans


def _run_overlap_passes(
    cleaned: SpanGroups, order: Column, steps: ScoringSteps, stored: bool
) -> DataFrame:
    """Run the overlap passes together, or separately when timing is enabled."""
    resolve = partial(settle_overlaps, order=order, cutoff_pct=steps.cutoff_pct)
    if not steps.clock:
        return resolve(cleaned, across_themes=steps.relabelling, stored=stored)
    spans = steps.timed("cleaning", cleaned.rows())
    spans = steps.timed(
        "overlaps within themes", resolve(SpanGroups.split(spans, cleaned.scope))
    )
    if not steps.relabelling:
        return spans
    groups = SpanGroups.split(spans, cleaned.scope)
    spans = resolve(groups, within_themes=False, across_themes=steps.relabelling)
    return steps.timed("overlaps across themes", spans)


def finish_spans(
    cleaned: SpanGroups, order: Column, steps: ScoringSteps, stored: bool = False
) -> DataFrame:
    """Resolve overlaps in cleaned spans, add the scoring date and classify the relevant spans."""
    resolved = _run_overlap_passes(cleaned, order, steps, stored)
    check_date = lit(steps.check_date) if steps.check_date else current_date()
    with_date = resolved.withColumn("pattern_check_date", check_date.cast("string"))
    classified = classify_spans(with_date, steps.classifier)
    return steps.timed("classification", classified) if steps.classifier else classified


def post_process(
    candidates: DataFrame, comments: DataFrame, themes: DataFrame, steps: ScoringSteps
) -> DataFrame:
    """Turn stored model output into one row per hit, with the scored columns and `span_valid`.

    Spans are ordered by theme run order, then `span_id`. Unless a comment has too many spans, hits
    and comments are shuffled once for all steps; the cross-theme pass shuffles the hits again.
    """
    steps.begin()
    filter_hits = partial(keep_hits, themes=themes, lines=steps.exclusions)
    if steps.clock:
        hits = SpanGroups.split(steps.timed("filtering", filter_hits(candidates)))
    else:
        hits = SpanGroups.split(candidates).map(filter_hits)
    order = struct("theme_ord", "span_id") if steps.relabelling else col("span_id")
    return finish_spans(locate_spans(hits, comments).map(clean), order, steps).drop(
        "theme_ord"
    )


def annotate_and_clean(
    df: DataFrame,
    annotator: Annotator,
    steps: ScoringSteps,
    text_col: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Annotate `df`, drop excluded spans and clean the rest, passing `keep_cols` through."""
    if text_col not in df.columns:
        raise ValueError(
            f"The input has no text column {text_col!r}, only {df.columns}"
        )
    steps.begin()
    spans = annotator.annotate(df, text_or_empty(col(quoted(text_col))), keep_cols)
    return clean(steps.timed("annotation", drop_excluded(spans, steps.exclusions)))


def score_comments(
    comments: DataFrame,
    annotator: Annotator,
    steps: ScoringSteps,
    keys: Sequence[str] = (KEY,),
) -> DataFrame:
    """Score a table that is unique on `keys`, and return `keys` and the scored columns."""
    spans = annotate_and_clean(comments, annotator, steps, TEXT, keys)
    spans = stage(
        spans.select(*keys, "theme_ord", "span_no", *SPAN_COLUMNS, "relevant"), "spans"
    )
    order = struct(*keys, "theme_ord", "span_no")
    scored = finish_spans(SpanGroups.split(spans, keys), order, steps, stored=True)
    return scored.select(*keys, *SCORED_COLUMNS)


def _join_by_page(
    df: DataFrame, scored: DataFrame, within: Sequence[str], page: Column
) -> DataFrame:
    """Attach each span's input row, in partitions that hold whole pages, sorted by `within`.

    A regular join would partition by row ID. Repartitioning its result for writing would then
    shuffle every text once for each of its spans.
    """
    keys = [*map(quoted, within), "input_page"]
    input_cols = df.drop(ROW_ID).columns
    payload = struct(*(quoted(name) for name in input_cols if name not in within))
    inputs = df.select(*keys[:-1], ROW_ID, payload.alias("input_row"))
    combined = inputs.unionByName(scored, allowMissingColumns=True).withColumn(
        keys[-1], page
    )
    row_window = Window.partitionBy(xxhash64(ROW_ID), *keys, ROW_ID)
    input_row = first("input_row", ignorenulls=True).over(row_window)
    select_cols = (
        quoted(name) if name in within else f"own_row.{quoted(name)}"
        for name in input_cols
    )
    return (
        combined.repartition(*keys)
        .withColumn("own_row", input_row)
        .filter("input_row IS NULL")
        .select(*select_cols, *SCORED_COLUMNS)
    )


def _join_by_row_id(df: DataFrame, scored: DataFrame) -> DataFrame:
    spans = scored.select(f"span_order.{ROW_ID}", *SCORED_COLUMNS)
    return df.join(spans, ROW_ID).drop(ROW_ID)


def _with_sort_hash(df: DataFrame) -> DataFrame:
    return df.withColumn(SORT_HASH, xxhash64("span_group"))


def _join_by_span_group(
    df: DataFrame, groups: SpanGroups, finalise: Callable[[SpanGroups], DataFrame]
) -> DataFrame:
    """Finalise the spans and join each to its input row, without reshuffling the spans.

    `df` is co-partitioned with the spans by `span_group`. Groups with many spans or input rows,
    and rows with a null key, could cause skew, so they are joined by row ID instead.
    """
    group_sizes = df.groupBy("span_group").count()
    hot_keys = group_sizes.filter(
        f"count > {MAX_GROUP_ROWS} OR span_group.span_key IS NULL"
    )
    hot_keys, num_hot_keys = stage_and_count(
        hot_keys.select("span_group"), "busy-groups"
    )
    hot_keys = broadcast(hot_keys) if num_hot_keys <= MAX_BROADCAST_ROWS else hot_keys
    colocated = groups.compact
    skewed = groups.compact.limit(0)
    if num_hot_keys:
        keyed = colocated.filter("span_group.span_key IS NOT NULL")
        skewed = colocated.filter("span_group.span_key IS NULL")
        skewed = skewed.unionByName(keyed.join(hot_keys, "span_group", "left_semi"))
        colocated = keyed.join(hot_keys, "span_group", "left_anti")

    scope = (SORT_HASH, "span_group")
    scored = finalise(SpanGroups(scope, _with_sort_hash(colocated))).select(
        *scope, col(f"span_order.{ROW_ID}").alias("span_row"), *SCORED_COLUMNS
    )
    inputs = df.join(hot_keys, "span_group", "left_anti") if num_hot_keys else df
    # An equality predicate would make the row ID a join key and reshuffle both sides.
    row_id_matches = col("span_row").between(col(ROW_ID), col(ROW_ID))
    joined = _with_sort_hash(inputs).join(scored, list(scope)).filter(row_id_matches)
    joined = joined.drop(*scope, "span_row", ROW_ID)
    if not num_hot_keys and groups.crowded is None:
        return joined
    scored_skewed = finalise(replace(groups, compact=skewed))
    return joined.union(_join_by_row_id(df.drop("span_group"), scored_skewed))


def score_rows(
    df: DataFrame,
    annotator: Annotator,
    steps: ScoringSteps,
    *,
    text_col: str = TEXT,
    key_col: str | None = None,
    within: Sequence[str] = (),
    row_major: bool = False,
    on_annotated: Callable[[DataFrame], None] | None = None,
    page: Column | None = None,
) -> DataFrame:
    """Score any table, returning one row per input row and span, with all input columns.

    Scored columns replace input columns of the same name. Spans are compared if their rows match
    on the `within` columns and on `key_col`, by default the first of `GROUP_KEYS` that exists.
    Spans without a key are never compared.

    Ties between spans are broken by theme, then row, as if the models ran sequentially; with
    `row_major`, by row, then theme. Rows are ordered by the `ROW_ID` column the readers supply,
    or else by input order. Spans carry only IDs; the input columns are joined back at the end.
    `on_annotated` is called with a staged table holding the source `ROW_ID` of each output row.

    `page` is an expression over `ROW_ID` that splits the rows into chunks of bounded size. If set,
    the output is partitioned by `within` and page, ready to write to one directory per `within`.
    """
    if ROW_ID not in df.columns:
        df = stage(
            df.withColumn(ROW_ID, monotonically_increasing_id()), "numbered-rows"
        )
    key_col = key_col or next((name for name in GROUP_KEYS if name in df.columns), None)
    key = col(quoted(key_col)) if key_col else lit(None).cast("int")
    grouped = df.withColumn(
        "span_group", struct(*map(quoted, within), key.alias("span_key"))
    )

    sort_cols = (ROW_ID, "theme_ord") if row_major else ("theme_ord", ROW_ID)
    order = struct(*sort_cols, "span_no")
    null_key_id = when(isnull("span_group.span_key"), monotonically_increasing_id())
    group_key = col("span_group").withField("alone", null_key_id)
    spans = annotate_and_clean(
        grouped, annotator, steps, text_col, [ROW_ID, "span_group"]
    ).select(
        group_key.alias("span_group"),
        order.alias("span_order"),
        *SPAN_COLUMNS,
        "relevant",
    )
    spans = stage(spans, "spans")
    if on_annotated:
        on_annotated(spans.select(f"span_order.{ROW_ID}"))
    groups = SpanGroups.split(spans, ["span_group"])
    finalise = partial(finish_spans, order=col("span_order"), steps=steps)
    if page is not None:
        partition_cols = (f"span_group.{quoted(name)}" for name in within)
        scored = finalise(groups).select(
            *partition_cols, f"span_order.{ROW_ID}", *SCORED_COLUMNS
        )
        return _join_by_page(df.drop(*SCORED_COLUMNS), scored, within, page)
    if key_col is None or steps.clock:
        return _join_by_row_id(df.drop(*SCORED_COLUMNS), finalise(groups))
    placeholder_id = lit(None).cast("bigint")
    grouped = grouped.withColumn(
        "span_group", col("span_group").withField("alone", placeholder_id)
    )
    return _join_by_span_group(grouped.drop(*SCORED_COLUMNS), groups, finalise)
