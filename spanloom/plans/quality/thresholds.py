"""Parameter sweeps over score thresholds and similarity cutoffs.

Rows are aggregated once by the highest threshold they pass, and only those aggregates are expanded
to the lower thresholds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    signum,
    struct,
    when,
)

from spanloom.columns import END, KEY, OVERLAP_COLUMNS, START
from spanloom.functions.scores import THRESHOLD_PERCENTS, highest_threshold_passed
from spanloom.operators.labels import (
    confirm_spans,
    in_labelled_comments,
    intersect_ranges,
    marked_ranges,
    widest_ranges,
)
from spanloom.operators.overlaps import sweep_cutoffs
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import scratch_path, stage
from spanloom.runtime.sizing import collect_bounded
from spanloom.sources.settings import MAX_THEMES, write_thresholds

CUTOFF_PERCENTS = (50, 60, 70, 80, 90)

# Sentinel for rows that are counted at every threshold.
_ALWAYS = "100 AS passed"


def _cumulative_counts(*dfs: DataFrame) -> DataFrame:
    """Sum each count column per theme and threshold over rows with `passed >= threshold_pct`."""
    combined, *remaining_dfs = dfs
    for df in remaining_dfs:
        combined = combined.unionByName(df, allowMissingColumns=True)
    metrics = combined.drop("theme", "passed").columns
    return (
        combined.groupBy("theme", "passed")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("threshold_pct", explode(lit(list(THRESHOLD_PERCENTS))))
        .groupBy("theme", "threshold_pct")
        .agg(
            *(
                expr(f"sum(if(passed >= threshold_pct, {name}, 0)) {name}")
                for name in metrics
            )
        )
        .fillna(0)
    )


def _candidates_with_max_threshold(warehouse: Warehouse) -> DataFrame:
    return warehouse.candidates.withColumn(
        "passed", highest_threshold_passed(col("score"))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spans and comments each theme would keep at thresholds from 0.05 to 0.95."""
    candidates = _candidates_with_max_threshold(Warehouse(spark, data_dir))
    span_counts = candidates.groupBy("theme", "passed").agg(count("*").alias("spans"))
    comments = candidates.groupBy("theme", KEY).agg(F.max("passed").alias("passed"))
    return _cumulative_counts(
        span_counts,
        span_counts.selectExpr("theme", _ALWAYS, "spans AS all_spans"),
        comments.selectExpr("theme", "passed", "1L AS comments"),
    ).selectExpr(
        "theme", "threshold_pct", "spans", "comments", "spans / all_spans AS kept_share"
    )


def _count_label_agreement(warehouse: Warehouse) -> DataFrame:
    """Return per-threshold precision (`confirmed`, `kept_spans`) and recall (`found`, `labels`)
    counts.
    """
    join_keys = [KEY, "theme"]
    labels = warehouse.labels.filter("fold = 'train'")
    label_ranges = marked_ranges(labels, join_keys)
    candidates = in_labelled_comments(_candidates_with_max_threshold(warehouse), labels)
    spans = stage(
        candidates.groupBy(*join_keys, START, END, "passed").count(), "graded-spans"
    )
    matches = intersect_ranges(
        widest_ranges(spans, *join_keys, "passed"), label_ranges, join_keys
    )
    matches = matches.groupBy(*label_ranges.columns).agg(
        F.max("passed").alias("passed")
    )
    return _cumulative_counts(
        confirm_spans(spans, labels, join_keys).selectExpr(
            "theme",
            "passed",
            "count AS kept_spans",
            "if(confirmed, count, 0) AS confirmed",
        ),
        matches.selectExpr("theme", "passed", "1L AS found"),
        label_ranges.selectExpr("theme", _ALWAYS, "1L AS labels"),
        warehouse.themes.selectExpr("theme", _ALWAYS, "1L AS configured"),
    ).filter("configured > 0")


def tune_theme_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the threshold that maximises F1 on the training labels for each theme.

    F1 is compared as an exact integer ratio, and ties go to the highest threshold. The selected
    thresholds are also written to `thresholds.json` for the next scoring run.
    """
    confirmed, found = (
        col(name).cast("decimal(38)") for name in ("confirmed", "found")
    )
    denominator = confirmed * col("labels") + found * col("kept_spans")
    candidate = struct(
        "threshold_pct",
        "kept_spans",
        (confirmed * found * 2).alias("above"),
        greatest(denominator, lit(1)).alias("below"),
    )

    def compare_by_f1_desc(a: Column, b: Column) -> Column:
        f1_order = signum(b["above"] * a["below"] - a["above"] * b["below"]).cast("int")
        return when(f1_order != 0, f1_order).otherwise(
            b["threshold_pct"] - a["threshold_pct"]
        )

    f1 = "double(best.above) / best.below AS f1"
    best_thresholds = stage(
        _count_label_agreement(Warehouse(spark, data_dir))
        .groupBy("theme")
        .agg(array_sort(collect_list(candidate), compare_by_f1_desc)[0].alias("best"))
        .selectExpr("theme", "best.threshold_pct", "best.kept_spans", f1),
        "thresholds",
    )
    rows = sorted(collect_bounded(best_thresholds, MAX_THEMES, "themes"))
    path = f"{output_dir or scratch_path(spark, 'tuning')}/thresholds.json"
    write_thresholds(spark, path, {row.theme: row.threshold_pct / 100 for row in rows})
    return best_thresholds


def overlap_cutoff_sweep(
    spark: SparkSession, data_dir: str, cutoff_pcts: Sequence[int] = CUTOFF_PERCENTS
) -> DataFrame:
    """Count the hits that the same-theme overlap rule would drop at each similarity cutoff."""
    warehouse = Warehouse(spark, data_dir)
    counts = sweep_cutoffs(
        warehouse.hit_groups(*OVERLAP_COLUMNS), col("span_id"), cutoff_pcts
    )
    return (
        warehouse.hits()
        .groupBy("theme")
        .agg(count("*").alias("hits"))
        .withColumn("cutoff_pct", explode(lit(list(cutoff_pcts))))
        .join(counts, ["theme", "cutoff_pct"], "left")
        .fillna(0)
    )
