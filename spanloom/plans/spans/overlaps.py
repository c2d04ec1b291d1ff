"""Detect, resolve and trace overlaps between stored spans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from spanloom.columns import KEY, OVERLAP_COLUMNS
from spanloom.operators.groups import SpanGroups
from spanloom.operators.hits import with_theme_settings
from spanloom.operators.overlaps import (
    Relabelling,
    cluster_spans,
    find_pairs,
    select_greedily,
    settle_overlaps,
    trace_losers,
)
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.sizing import repartition_for_compute


def _candidate_groups(spark: SparkSession, data_dir: str) -> SpanGroups:
    return SpanGroups.split(
        Warehouse(spark, data_dir).candidates.select(*OVERLAP_COLUMNS)
    )


def _resolve_candidates_across_themes(warehouse: Warehouse, match: str) -> DataFrame:
    def add_theme_order(spans: DataFrame) -> DataFrame:
        enriched = with_theme_settings(repartition_for_compute(spans), warehouse.themes)
        return enriched.selectExpr(
            *OVERLAP_COLUMNS, "theme_ord", "theme AS original_theme"
        )

    return settle_overlaps(
        SpanGroups.split(warehouse.candidates).map(add_theme_order),
        struct("theme_ord", "span_id"),
        within_themes=False,
        across_themes=Relabelling(warehouse.neighbour_model(), match),
    ).select("span_id", KEY, "original_theme", "theme", "relevant")


def overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of spans in the same comment that overlap in both position and text."""
    return find_pairs(_candidate_groups(spark, data_dir))


def resolve_same_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve same-theme overlaps, leaving only the longest span marked as relevant."""
    resolved = settle_overlaps(_candidate_groups(spark, data_dir), col("span_id"))
    return resolved.select("span_id", KEY, "theme", "relevant")


def resolve_cross_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle overlaps across themes; a winner takes its predicted label if a text spells it."""
    return _resolve_candidates_across_themes(Warehouse(spark, data_dir), match="text")


def relabel_contested_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle overlaps across themes; the neighbour model may give a winner the loser's theme."""
    return _resolve_candidates_across_themes(Warehouse(spark, data_dir), match="theme")


def overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transitively overlapping spans so that each statement is counted once."""
    return cluster_spans(_candidate_groups(spark, data_dir)).select(
        "span_id",
        "cluster_id",
        "cluster_spans",
        "cluster_themes",
        "cluster_start",
        "cluster_end",
    )


def trace_dropped_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each span dropped within its theme to its direct winner and final representative."""
    return trace_losers(_candidate_groups(spark, data_dir))


def select_spans_greedily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlaps greedily: only kept hits suppress others, so drops do not cascade."""
    groups = Warehouse(spark, data_dir).hit_groups(*OVERLAP_COLUMNS)
    return select_greedily(groups).select("span_id", KEY, "kept", "blocked_by")
