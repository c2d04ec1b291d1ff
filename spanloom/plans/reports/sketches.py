"""Approximate aggregates from bounded-size mergeable sketches, for when exact ones are costly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from spanloom.columns import KEY
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import scratch_path
from spanloom.sources.files import publish

QUANTILE_PERCENTS = (1, 10, 25, 50, 75, 90, 99)

# A theta sketch keeps the 2^13 smallest hashes: exact up to that count, about 1.1% error above it.
_REACH_LG_ENTRIES = 13
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Number of groups used to pre-aggregate the frequent-items sketches before the final merge.
_MERGE_GROUPS = 256


def approx_theme_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct comments mention each theme, per organisation and in total.

    One sketch per organisation and theme is stored in `reach_sketches`. Rollups are unions of those
    sketches, which avoids rescanning the spans.
    """
    sketches = (
        Warehouse(spark, data_dir)
        .hits()
        .dropna(subset="up_id")
        .groupBy("up_id", "theme")
        .agg(
            count("*").alias("hits"),
            theta_sketch_agg(KEY, _REACH_LG_ENTRIES).alias("sketch"),
        )
    )
    published = publish(
        sketches, f"{output_dir or scratch_path(spark, 'reach')}/reach_sketches"
    )
    merged_sketch = theta_union_agg("sketch", _REACH_LG_ENTRIES)
    return (
        published.cube("up_id", "theme")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'org_theme', 'org', 'theme', 'all') AS level"
            ),
            F.sum("hits").alias("hits"),
            theta_sketch_estimate(merged_sketch).alias("comments"),
        )
        .select("level", "up_id", "theme", "hits", "comments")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's score quantiles for comparison with its threshold."""
    fractions = [percent / 100 for percent in QUANTILE_PERCENTS]
    quantiles = percentile_approx(
        col("score").cast("double"), fractions, _QUANTILE_ACCURACY
    )
    quantiles_by_percent = map_from_arrays(lit(list(QUANTILE_PERCENTS)), quantiles)
    return (
        Warehouse(spark, data_dir)
        .candidates.groupBy("theme")
        .agg(count("*").alias("spans"), quantiles_by_percent.alias("quantiles"))
        .select("*", explode("quantiles").alias("pct", "score"))
        .select("theme", "pct", "spans", "score")
    )


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Find the lower-cased span texts with a relative frequency of at least 1 / `one_in`.

    A frequent-items sketch with 15 x `one_in` counters has an error below 25% of that threshold.
    Filtering at 75% of the threshold therefore gives no false negatives, and no false positives
    below 50% of it. Only sketches are shuffled, never the texts.
    """
    max_items_tracked = 15 * one_in
    return (
        Warehouse(spark, data_dir)
        .candidates.selectExpr(
            "lower(theme_text) AS phrase",
            f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS part",
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(phrase, {max_items_tracked}) AS sketch"),
            expr("count(*) AS spans"),
        )
        # Group by an always-true key: a global aggregate cannot combine sketches on empty input.
        .groupBy(expr("part >= 0"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(spans) AS total_spans"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in}))", "total_spans"
        )
        .filter(f"count * {4 * one_in} >= total_spans * 3")
        .toDF("phrase", "spans", "total_spans")
    )
