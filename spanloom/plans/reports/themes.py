"""Theme-, comment- and run-level reports.

Reports that accept `finished_hits` can reuse a materialized result of `Warehouse.finished_hits`
instead of recomputing it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    length,
    posexplode,
    row_number,
)

from spanloom.columns import END, KEY, START, TEXT
from spanloom.functions.emoji import has_emoji
from spanloom.functions.text import phrase
from spanloom.operators.cleaning import locate_spans
from spanloom.operators.coverage import measure_coverage
from spanloom.operators.hits import themes_per_comment, with_theme_settings
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import stage
from spanloom.runtime.skew import join_skewed


def theme_funnel(
    spark: SparkSession, data_dir: str, finished_hits: DataFrame | None = None
) -> DataFrame:
    """Count the candidates removed at each stage and the remaining relevant spans, per theme."""
    warehouse = Warehouse(spark, data_dir)
    candidate_counts = (
        with_theme_settings(warehouse.candidates, warehouse.themes)
        .groupBy("theme")
        .agg(expr("count(*) AS candidates"), expr("count_if(passes) AS passing"))
    )
    hit_counts = (finished_hits or warehouse.finished_hits()).groupBy("theme")
    hit_counts = hit_counts.agg(
        expr("count(*) AS hits"),
        count_if(has_emoji("theme_text")).alias("with_emoji"),
        expr("sum(relevant) AS relevant_spans"),
    )
    return (
        candidate_counts.join(hit_counts, "theme", "left")
        .fillna(0)
        .selectExpr(
            "theme",
            "candidates",
            "candidates - passing AS below_threshold",
            "passing - hits AS excluded",
            "with_emoji",
            "hits - with_emoji - relevant_spans AS overlapped",
            "relevant_spans",
        )
    )


def run_theme_metrics(
    spark: SparkSession, data_dir: str, finished_hits: DataFrame | None = None
) -> DataFrame:
    """Return the processed comment count and per-theme span metrics for each logged run."""
    warehouse = Warehouse(spark, data_dir)
    run_comments = warehouse.scored_log.select("run_id", KEY).distinct()
    comment_metrics = (
        (finished_hits or warehouse.finished_hits())
        .groupBy(KEY, "theme")
        .agg(
            expr("count(*) spans"),
            expr("sum(relevant) relevant"),
            expr("sum(score) score"),
        )
    )
    theme_metrics = (
        join_skewed(run_comments, comment_metrics, KEY)
        .groupBy("run_id", "theme")
        .agg(
            expr("count(*) AS comments"),
            expr("sum(spans) AS spans"),
            expr("sum(relevant) AS relevant_spans"),
            expr("sum(score) / sum(spans) AS mean_score"),
        )
    )
    count_cols = ["comments", "spans", "relevant_spans"]
    return (
        run_comments.groupBy("run_id")
        .agg(expr("count(*) AS run_comments"))
        .join(theme_metrics, "run_id", "left")
        .fillna(0, count_cols)
        .select("run_id", "theme", "run_comments", *count_cols, "mean_score")
    )


def comment_theme_profile(
    spark: SparkSession, data_dir: str, finished_hits: DataFrame | None = None
) -> DataFrame:
    """Return one row per comment with its themes and top theme, even if it has no spans."""
    warehouse = Warehouse(spark, data_dir)
    profiles = (
        (finished_hits or warehouse.finished_hits())
        .groupBy(KEY)
        .agg(
            expr("count(*) AS spans"),
            expr("sum(relevant) AS relevant_spans"),
            expr(
                "sort_array(collect_set(theme) FILTER (WHERE relevant = 1)) AS themes"
            ),
            expr(
                "max(struct(score, ~span_id, theme)) FILTER (WHERE relevant = 1) AS top"
            ),
        )
    )
    return (
        warehouse.comments.select(KEY)
        .distinct()
        .join(profiles, KEY, "left")
        .fillna(0)
        .selectExpr(
            KEY,
            "spans",
            "relevant_spans",
            "coalesce(themes, array()) AS themes",
            "top.theme AS top_theme",
            "top.score AS top_score",
        )
    )


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of themes found in the same comment.

    Comments are pre-aggregated by theme set, so pairs are generated once per distinct set.
    """
    hits = Warehouse(spark, data_dir).hits()
    theme_sets = stage(themes_per_comment(hits).groupBy("themes").count(), "theme-sets")
    exploded = theme_sets.select("*", posexplode("themes").alias("index", "theme_a"))
    theme_counts = exploded.groupBy("theme_a").agg(F.sum("count").alias("comments_a"))
    total_comments = theme_sets.agg(F.sum("count").cast("double")).scalar()
    lift = (
        col("comments_both") * total_comments / expr("double(comments_a) * comments_b")
    )
    return (
        exploded.withColumn(
            "theme_b", expr("explode(slice(themes, index + 2, size(themes)))")
        )
        .groupBy("theme_a", "theme_b")
        .agg(F.sum("count").alias("comments_both"))
        .join(theme_counts, "theme_a")
        .join(theme_counts.toDF("theme_b", "comments_b"), "theme_b")
        .select(
            "theme_a",
            "theme_b",
            "comments_both",
            "comments_a",
            "comments_b",
            lift.alias("lift"),
        )
    )


def top_phrases_per_theme(
    spark: SparkSession,
    data_dir: str,
    top: int = 20,
    finished_hits: DataFrame | None = None,
) -> DataFrame:
    """Return the top phrases for each theme, ranked by comment count."""
    rank_window = Window.partitionBy("theme").orderBy(desc("comments"), "phrase")
    return (
        (finished_hits or Warehouse(spark, data_dir).finished_hits())
        .filter("relevant = 1")
        .groupBy(KEY, "theme", phrase("theme_text").alias("phrase"))
        .count()
        .filter("phrase != ''")
        .groupBy("theme", "phrase")
        .agg(expr("count(*) AS comments"), expr("sum(count) AS spans"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select("theme", "position", "phrase", "comments", "spans")
    )


def span_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each comment is covered by valid hits, counting overlaps once."""
    warehouse = Warehouse(spark, data_dir)
    located = locate_spans(
        warehouse.hit_groups(KEY, "theme_text", START, END), warehouse.comments
    )
    text_lengths = warehouse.comments.groupBy(KEY).agg(
        F.max(length(TEXT)).alias("text_chars")
    )
    valid_hits = located.rows().filter("found_text <=> theme_text")
    return measure_coverage(valid_hits, text_lengths.filter("text_chars > 0"))
