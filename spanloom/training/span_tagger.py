"""Span taggers trained on how often each word occurs inside a labelled span.

A predicted span is a run of consecutive words that mostly occur inside labels. Its highest-scoring
word sets its theme and its score: the fraction of that word's occurrences labelled with that theme.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lower,
    sort_array,
    struct,
)

from spanloom.columns import END, KEY, START
from spanloom.functions.text import strip_leading
from spanloom.operators.hits import DEFAULT_THRESHOLD
from spanloom.operators.labels import intersect_ranges, marked_ranges
from spanloom.operators.tokens import tokenize
from spanloom.runtime.scratch import stage
from spanloom.runtime.sizing import broadcast_if_small

# Minimum fraction of a word's occurrences that must be labelled for it to be part of a span.
MIN_INSIDE_SHARE = 0.5

# Runs are found within chunks of this many tokens, so that a long comment is split across tasks.
# Runs that touch a chunk boundary are merged afterwards.
_TOKENS_PER_CHUNK = 16_384


def _words(comments: DataFrame) -> DataFrame:
    tokens = tokenize(comments).withColumnsRenamed(
        {"start_char": START, "end_char": END}
    )
    return tokens.withColumn("word", lower("token"))


def train_tagger(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `word`, its most frequent `theme` and that theme's `score`, given one row per comment."""
    words = _words(comments)
    labelled_words = intersect_ranges(
        words, marked_ranges(labels, [KEY, "theme"]), [KEY]
    )
    themes_with_rollup = "array_append(collect_set(theme), string(null))"
    counts = (
        labelled_words.groupBy(KEY, "token_no", "word")
        .agg(expr(f"explode({themes_with_rollup}) AS theme"))
        .groupBy("word", "theme")
        .count()
        .groupBy("word")
        .agg(
            expr("max(count) AS inside"),
            expr("max(struct(count, theme)) FILTER (WHERE theme IS NOT NULL) AS main"),
        )
    )
    # Smooth with a pseudocount of 0.5 so that a word seen once cannot score 1.0.
    occurrences = words.groupBy("word").agg(expr("count(*) + 0.5D AS occurrences"))
    return (
        counts.join(occurrences, "word")
        .filter(expr("inside / occurrences") >= MIN_INSIDE_SHARE)
        .selectExpr("word", "main.theme", "main.count / occurrences AS score")
    )


def _merge_adjacent_runs(runs: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge contiguous token ranges [`first`, `stop`) using gaps-and-islands grouping."""
    window = Window.partitionBy(*partition_cols).orderBy("first")
    island_id = col("stop") - F.sum(col("stop") - col("first")).over(window)
    pieces = sort_array(collect_list(struct("first", "piece")))["piece"]
    return (
        runs.withColumn("run", island_id)
        .groupBy(*partition_cols, "run")
        .agg(
            *(F.min(name).alias(name) for name in ("first", START)),
            *(F.max(name).alias(name) for name in ("stop", END, "best")),
            array_join(pieces, "").alias("piece"),
        )
        .drop("run")
    )


def tag_spans(
    comments: DataFrame, model: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Predict spans with a trained model. Expects one row per comment."""
    words = _words(comments).join(broadcast_if_small(model), "word")
    words = words.selectExpr(
        *(KEY, START, END, "piece"),
        f"token_no div {_TOKENS_PER_CHUNK} AS page",
        "token_no AS first",
        "token_no + 1 AS stop",
        "struct(score, theme) AS best",
    )
    runs = stage(_merge_adjacent_runs(words, KEY, "page").drop("page"), "word-runs")
    at_boundary = expr(
        f"(first > 0 AND first % {_TOKENS_PER_CHUNK} = 0) OR stop % {_TOKENS_PER_CHUNK} = 0"
    )
    text = strip_leading(col("piece")).alias("theme_text")
    return (
        runs.filter(~at_boundary)
        .unionByName(_merge_adjacent_runs(runs.filter(at_boundary), KEY))
        .filter(col("best.score") >= threshold)
        .select(KEY, "best.theme", START, END, text, "best.score")
    )


def evaluate_spans(spans: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute `precision` and `recall` per theme; a match overlaps at least half the shorter span."""
    join_keys = [KEY, "theme"]
    ranges = marked_ranges(labels, join_keys)
    overlap_expr = f"least({END}, label_end) - greatest({START}, label_start)"
    matches = (
        intersect_ranges(spans, ranges, join_keys)
        .filter(
            f"2L * ({overlap_expr}) >= least({END} - {START}, label_end - label_start)"
        )
        .groupBy("theme")
        .agg(
            count_distinct(KEY, START, END).alias("right"),
            count_distinct(KEY, "label_start", "label_end").alias("found"),
        )
    )
    return (
        spans.groupBy("theme")
        .agg(count("*").alias("spans"))
        .join(ranges.groupBy("theme").agg(count("*").alias("labels")), "theme", "full")
        .join(matches, "theme", "left")
        .fillna(0)
        .selectExpr(
            "theme",
            "spans",
            "labels",
            "try_divide(right, spans) AS precision",
            "try_divide(found, labels) AS recall",
        )
    )
