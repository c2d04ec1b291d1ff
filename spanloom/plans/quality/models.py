"""Evaluation of the span models and the k-NN model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
)

from spanloom.columns import END, KEY, OVERLAP_COLUMNS, START
from spanloom.functions.arrays import majority_vote
from spanloom.operators.accuracy import accuracy_by_theme
from spanloom.operators.hits import filter_by_threshold
from spanloom.operators.overlaps import tally_pairs
from spanloom.operators.ranking import running_totals
from spanloom.operators.retrained import flatten_outputs, latest_outputs
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.skew import join_skewed

NEIGHBOUR_COUNTS = (1, 3, 5, 9, 15)


def evaluate_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each span model's precision and recall against the ground-truth labels."""
    warehouse = Warehouse(spark, data_dir)
    return accuracy_by_theme(warehouse.hits(), warehouse.labels)


def theme_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlapping spans per theme pair, and how often the k-NN model predicts each theme."""
    warehouse = Warehouse(spark, data_dir)
    groups = warehouse.hit_groups(*OVERLAP_COLUMNS, "theme_ord")
    conflicts = (
        tally_pairs(groups, struct("theme_ord", "span_id"))
        .filter("winner.theme != loser.theme")
        .selectExpr(
            KEY,
            "winner.theme AS winner_theme",
            "loser.theme AS loser_theme",
            "winner.text",
            "pairs",
        )
    )
    return (
        warehouse.neighbour_model()
        .predict(conflicts, col("text"))
        .groupBy("winner_theme", "loser_theme")
        .agg(
            expr("sum(pairs) AS pairs"),
            count_distinct(KEY).alias("comments"),
            expr("sum(if(label = winner_theme, pairs, 0)) AS votes_winner"),
            expr("sum(if(label = loser_theme, pairs, 0)) AS votes_loser"),
        )
        .withColumn("votes_other", expr("pairs - votes_winner - votes_loser"))
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the retrained models with the old ones on the same comments, before a merge."""
    warehouse = Warehouse(spark, data_dir)
    join_keys = [KEY, "theme"]
    latest = latest_outputs(warehouse.retrained)
    old_spans = filter_by_threshold(warehouse.candidates, warehouse.themes)
    old_spans = join_skewed(
        old_spans, latest.select(*join_keys), join_keys, "left_semi"
    )
    new_spans = filter_by_threshold(flatten_outputs(latest), warehouse.themes)
    counts_per_comment = (
        old_spans.selectExpr(*join_keys, START, END, "true AS old", "false AS new")
        .union(new_spans.selectExpr(*join_keys, START, END, "false", "true"))
        .union(latest.selectExpr(*join_keys, "null", "null", "false", "false"))
        .groupBy(*join_keys, START, END)
        .agg(bool_or("old").alias("old"), bool_or("new").alias("new"))
        .groupBy(*join_keys)
        .agg(
            expr("count_if(old AND new) AS kept"),
            expr("count_if(old) AS old"),
            expr("count_if(new) AS new"),
        )
    )
    return counts_per_comment.groupBy("theme").agg(
        expr("count(*) AS comments"),
        expr("count_if(old > 0 AND new > 0) AS both_found"),
        expr("count_if(old > 0 AND new = 0) AS only_old"),
        expr("count_if(old = 0 AND new > 0) AS only_new"),
        expr("count_if(old = 0 AND new = 0) AS neither"),
        expr("sum(kept) AS ranges_kept"),
        expr("sum(old - kept) AS ranges_lost"),
        expr("sum(new - kept) AS ranges_gained"),
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's month-over-month score drift.

    `drift` is the exact Kolmogorov-Smirnov distance between the two months' score distributions.
    """
    group_cols = ["theme", "month"]
    current_and_next_month = """inline(array(
        struct(month, 1 AS now, 0 AS before),
        struct(add_months(month, 1) AS month, 0 AS now, 1 AS before)
    ))"""
    counts = (
        Warehouse(spark, data_dir)
        .candidates.selectExpr(
            "theme", "trunc(date(scored_at), 'MONTH') AS month", "score"
        )
        .selectExpr("theme", "double(score) AS score", current_and_next_month)
        .groupBy(*group_cols, "score")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("past"))
    )
    cdf_diff = (
        "(now_before + now) / now_total - try_divide(past_before + past, past_total)"
    )
    return (
        running_totals(counts, group_cols, ["score"], "now", "past")
        .filter("now_total > 0")
        .groupBy(*group_cols)
        .agg(
            expr("sum(now) AS spans"),
            expr("sum(now * score) / sum(now) AS mean_score"),
            expr(f"max(abs({cdf_diff})) AS drift"),
        )
    )


def evaluate_neighbour_k(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = NEIGHBOUR_COUNTS
) -> DataFrame:
    """Evaluate the k-NN model on the labelled spans for each k, using a single neighbour search."""
    warehouse = Warehouse(spark, data_dir)
    examples = warehouse.labels.select("theme", "theme_text").dropna()
    examples = examples.groupBy("theme", "theme_text").count()
    return (
        warehouse.neighbour_model()
        .neighbours(examples, col("theme_text"), max(k_values))
        .withColumn("k", explode(lit(list(k_values))))
        .withColumn(
            "predicted", expr(majority_vote("slice(neighbours.label, 1, k)"))["label"]
        )
        .groupBy("k", "theme", "predicted")
        .agg(F.sum("count").alias("count"))
        .groupBy("k", "theme")
        .agg(
            expr("sum(count) AS examples"),
            expr("sum(if(predicted = theme, count, 0)) AS correct"),
            expr(
                "min(struct(-count, predicted)) FILTER (WHERE predicted != theme) AS mistake"
            ),
        )
        .selectExpr(
            "k",
            "theme",
            "examples",
            "correct",
            "correct / examples AS accuracy",
            "mistake.predicted AS confused_with",
        )
    )
