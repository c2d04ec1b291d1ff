"""Reports by organisation.

Reports that accept `finished` can share one materialised result of `Warehouse.finished_hits`
instead of recomputing it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    map_from_entries,
    row_number,
    struct,
)

from spanloom.columns import END, KEY, START, TEXT
from spanloom.functions.text import char_slice
from spanloom.operators.hits import themes_per_comment
from spanloom.operators.ranking import running_totals
from spanloom.operators.selection import with_text
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import stage
from spanloom.runtime.sizing import collect_bounded
from spanloom.runtime.skew import join_skewed
from spanloom.sources.settings import MAX_THEMES


def _count_themes(comment_groups: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each group's comment count (`comments`) and map of counts by theme (`themed`).

    `comment_groups` contains the comment key and the grouping columns.
    """
    group_cols = comment_groups.drop(KEY).columns
    themes_and_total_marker = expr(
        "array_append(coalesce(themes, array()), string(null))"
    )
    entries = expr(
        "collect_list(struct(theme, count)) FILTER (WHERE theme IS NOT NULL)"
    )
    return (
        join_skewed(comment_groups.distinct(), themes_per_comment(hits), KEY, "left")
        .withColumn("theme", explode(themes_and_total_marker))
        .groupBy(*group_cols, "theme")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.max("count").alias("comments"), map_from_entries(entries).alias("themed")
        )
    )


def org_theme_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of each organisation's comments that mention each theme."""
    warehouse = Warehouse(spark, data_dir)
    comment_groups = warehouse.facts.dropna(subset="posted_date").selectExpr(
        KEY, "up_id", "trunc(date(posted_date), 'MONTH') AS month"
    )
    previous_row = lag(struct("month", "comments", "themed"))
    return (
        _count_themes(comment_groups, warehouse.hits())
        .withColumn(
            "earlier", previous_row.over(Window.partitionBy("up_id").orderBy("month"))
        )
        .select("*", explode("themed").alias("theme", "themed_comments"))
        .selectExpr(
            "up_id",
            "month",
            "theme",
            "comments",
            "themed_comments",
            "themed_comments / comments AS share",
            """CASE WHEN add_months(earlier.month, 1) = month
                    THEN coalesce(try_element_at(earlier.themed, theme), 0) / earlier.comments
               END AS previous_share""",
        )
    )


def org_theme_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all organisations by the share of their comments that mention each configured theme."""
    warehouse = Warehouse(spark, data_dir)
    themes = [
        row.theme for row in collect_bounded(warehouse.themes, MAX_THEMES, "themes")
    ]
    counts = _count_themes(warehouse.facts.select(KEY, "up_id"), warehouse.hits())
    shares = (
        stage(counts, "theme-counts")
        .withColumn("theme", explode(lit(themes).cast("array<string>")))
        .withColumn(
            "themed_comments", expr("coalesce(try_element_at(themed, theme), 0)")
        )
        .withColumn("share", expr("themed_comments / comments"))
    )
    totals_by_share = shares.groupBy("theme", "share").agg(
        expr("count(*) AS orgs"),
        expr("sum(themed_comments) AS hit"),
        expr("sum(comments) AS seen"),
    )
    ranks = running_totals(
        totals_by_share, ["theme"], [desc("share")], "orgs", "hit", "seen"
    )
    return shares.join(ranks, ["theme", "share"]).selectExpr(
        "up_id",
        "theme",
        "comments",
        "themed_comments",
        "share",
        "orgs_before + 1 AS share_rank",
        "hit_total / seen_total AS overall_share",
    )


def org_recommend_rates(
    spark: SparkSession, data_dir: str, finished: DataFrame | None = None
) -> DataFrame:
    """Compute recommendation counts and the net rate over final spans by organisation and theme."""
    warehouse = Warehouse(spark, data_dir)
    return (
        (finished or warehouse.finished_hits(warehouse.steps()))
        .filter("relevant = 1 AND theme_text != '' AND up_id IS NOT NULL")
        .groupBy("up_id", "theme")
        .agg(
            count_distinct(KEY).alias("comments"),
            expr("count(*) AS spans"),
            expr("count_if(recommend = 'yes') AS yes_spans"),
            expr("count_if(recommend = 'no') AS no_spans"),
            expr("count_if(recommend = 'unsure') AS unsure_spans"),
            expr("avg(int(recommend = 'yes') - int(recommend = 'no')) AS net_rate"),
            expr("avg(confidence) AS mean_confidence"),
        )
    )


def top_quotes_per_org(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 3,
    context_chars: int = 40,
    finished: DataFrame | None = None,
) -> DataFrame:
    """Return the top-scoring quotes per organisation and theme, one per comment, with context."""
    warehouse = Warehouse(spark, data_dir)

    def take_top_n(spans: DataFrame, n: int, *group_cols: str) -> DataFrame:
        score_window = Window.partitionBy(*group_cols).orderBy(desc("score"), "span_id")
        ranked = spans.withColumn("position", row_number().over(score_window))
        return ranked.filter(col("position") <= n)

    valid_hits = (finished or warehouse.finished_hits()).filter(
        "relevant = 1 AND span_valid AND theme_text != '' AND up_id IS NOT NULL"
    )
    quotes = take_top_n(
        take_top_n(valid_hits, 1, KEY, "up_id", "theme"), top_n, "up_id", "theme"
    )
    context_start = greatest(col(START) - context_chars, lit(0))
    context = char_slice(TEXT, context_start, col(END) + context_chars).alias("context")
    return with_text(quotes, warehouse.comments).select(
        "up_id", "theme", "position", "span_id", KEY, "theme_text", "score", context
    )
