"""Identify hits among predicted spans using score thresholds and exclusion lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    lower,
    sort_array,
)

from spanloom.columns import KEY
from spanloom.functions.text import strip
from spanloom.runtime.sizing import broadcast_if_small

# Used for themes without a configured threshold.
DEFAULT_THRESHOLD = 0.5

# Themes missing from the configuration share this ordinal and sort last.
_UNKNOWN_THEME_ORD = 2**31


def threshold_or_default() -> Column:
    return coalesce("threshold", lit(DEFAULT_THRESHOLD))


def with_theme_settings(spans: DataFrame, themes: DataFrame) -> DataFrame:
    """Cast `score` to double and add `theme_ord` and `passes` (score >= threshold)."""
    settings = broadcast_if_small(themes.select("theme", "theme_ord", "threshold"))
    score = col("score").cast("double")
    return (
        spans.join(settings, "theme", "left")
        .withColumns(
            {
                "score": score,
                "theme_ord": coalesce("theme_ord", lit(_UNKNOWN_THEME_ORD)),
                "passes": score >= threshold_or_default(),
            }
        )
        .drop("threshold")
    )


def filter_by_threshold(spans: DataFrame, themes: DataFrame) -> DataFrame:
    """Keep spans that score at or above their theme's threshold, and add `theme_ord`."""
    return with_theme_settings(spans, themes).filter("passes").drop("passes")


def parse_exclusions(lines: DataFrame) -> DataFrame:
    """Parse exclusion list lines into trimmed, lower-cased, non-empty `entry` values."""
    return lines.select(lower(strip("line_text")).alias("entry")).filter("entry != ''")


def drop_excluded(spans: DataFrame, lines: DataFrame | None) -> DataFrame:
    """Remove spans whose lower-cased, untrimmed text is in the exclusion list, if one is given."""
    if lines is None:
        return spans
    exclusions = broadcast_if_small(parse_exclusions(lines))
    return spans.join(
        exclusions, lower("theme_text") == exclusions["entry"], "left_anti"
    )


def keep_hits(
    spans: DataFrame, themes: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Keep the spans that pass their threshold and are not excluded, and add `theme_ord`."""
    return drop_excluded(filter_by_threshold(spans, themes), lines)


def flag_hits(spans: DataFrame, themes: DataFrame, lines: DataFrame) -> DataFrame:
    """Flag every span with `passes` (meets the threshold) and `is_hit` (also not excluded)."""
    exclusions = broadcast_if_small(parse_exclusions(lines).distinct())
    return (
        with_theme_settings(spans, themes)
        .join(exclusions, lower("theme_text") == col("entry"), "left")
        .withColumn("is_hit", expr("passes AND entry IS NULL"))
        .drop("entry")
    )


def themes_per_comment(hits: DataFrame) -> DataFrame:
    """Aggregate hits into a sorted array of distinct `themes` per comment."""
    return hits.groupBy(KEY).agg(sort_array(collect_set("theme")).alias("themes"))
