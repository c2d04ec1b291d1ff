"""Detect and resolve overlaps between spans in the same comment.

Two spans overlap if their character ranges touch, their normalised texts share a word, and the
cosine similarity of their term counts exceeds a cutoff. The longer text wins. Ties go to the span
that sorts first by `order`, a column that must be unique across the table.

Each function runs the `compact` plan on ordinary groups and the `crowded` plan on skewed groups
that are too large for one task. Both plans produce the same rows.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
)

from spanloom.columns import quoted
from spanloom.functions.similarity import cosine, cosine_exceeds
from spanloom.operators.groups import SpanGroups
from spanloom.operators.overlaps import compact, crowded
from spanloom.operators.overlaps.rules import DEFAULT_CUTOFF_PCT, Relabelling
from spanloom.runtime.scratch import stage, stage_and_count
from spanloom.runtime.sizing import MAX_BROADCAST_ROWS, repartition_for_compute
from spanloom.runtime.skew import join_skewed

__all__ = [
    "DEFAULT_CUTOFF_PCT",
    "Relabelling",
    "cluster_spans",
    "find_pairs",
    "select_greedily",
    "settle_again",
    "settle_overlaps",
    "sweep_cutoffs",
    "tally_pairs",
    "trace_losers",
]


def _run_overlap_plans(
    groups: SpanGroups, order: Column, compact_plan, crowded_plan, **options
) -> DataFrame:
    plans = (
        partial(plan, scope=groups.scope, **options)
        for plan in (compact_plan, crowded_plan)
    )
    groups_with_order = groups.map(lambda spans: spans.withColumn("place", order))
    return groups_with_order.map(*plans).rows().drop("place")


def _with_labels(
    groups: SpanGroups, order: Column, relabelling: Relabelling, cutoff_pct: int
) -> SpanGroups:
    """Add `label` to the spans that may be relabelled.

    Unless candidates can be identified from their text, overlapping pairs are computed first.
    Inference then runs once per distinct winning text in groups with a cross-theme overlap.
    """
    if relabelling.shows_in_wording:
        return groups.map(relabelling.with_labels)
    groups, scope = groups.map(partial(stage, name="unlabelled-spans")), list(
        groups.scope
    )
    winners = tally_pairs(groups, order, cutoff_pct).selectExpr(
        *scope, "winner.text AS theme_text", "winner.theme != loser.theme AS across"
    )
    winners = stage(winners.distinct(), "wins")
    candidates = join_skewed(
        winners, winners.filter("across").select(scope).distinct(), scope, "left_semi"
    )
    texts = repartition_for_compute(candidates.select("theme_text").distinct())
    labels = stage(relabelling.model.predict(texts, col("theme_text")), "labels")
    return groups.map(lambda spans: spans.join(labels, "theme_text", "left"))


def _split_by_relabel_eligibility(
    groups: SpanGroups, relabelling: Relabelling
) -> tuple[DataFrame, SpanGroups]:
    """Return the spans of compact groups with no relabelling candidates, and the other groups."""
    spans, scope = groups.compact, list(groups.scope)
    eligible_keys = spans.filter(relabelling.mentions_label()).select(scope).distinct()
    eligible_keys, key_count = stage_and_count(eligible_keys, "turning-groups")
    eligible_keys = (
        broadcast(eligible_keys) if key_count <= MAX_BROADCAST_ROWS else eligible_keys
    )
    remaining_groups = replace(
        groups, compact=spans.join(eligible_keys, scope, "left_semi")
    )
    return spans.join(eligible_keys, scope, "left_anti"), remaining_groups


def settle_overlaps(
    groups: SpanGroups,
    order: Column,
    *,
    within_themes: bool = True,
    across_themes: Relabelling | None = None,
    cutoff_pct: int = DEFAULT_CUTOFF_PCT,
    stored: bool = False,
) -> DataFrame:
    """Return all spans, setting `relevant` to 0 for losers. The column defaults to 1 if absent.

    Same-theme pairs are resolved first. Cross-theme pairs are resolved only if `across_themes` is
    given. They are processed sequentially in span order, so a change to a winner's `theme` affects
    later pairs. A span that loses one pair can still win others.

    Set `stored` if the spans are cheap to rescan. Groups are then checked for relabelling
    candidates, and those without any skip both model inference and pair enumeration.
    """
    if "relevant" not in groups.compact.columns:
        groups = groups.map(lambda spans: spans.withColumn("relevant", lit(1)))
    columns = groups.compact.columns
    if stored and within_themes and across_themes and across_themes.shows_in_wording:
        ineligible_spans, remaining_groups = _split_by_relabel_eligibility(
            groups, across_themes
        )
        spans_with_order = ineligible_spans.withColumn("place", order)
        resolved = compact.resolve_without_relabelling(
            spans_with_order, groups.scope, cutoff_pct
        ).drop("place")
        remaining_resolved = settle_overlaps(
            remaining_groups, order, across_themes=across_themes, cutoff_pct=cutoff_pct
        )
        return remaining_resolved.unionByName(resolved)
    if across_themes is not None:
        groups = _with_labels(groups, order, across_themes, cutoff_pct)
    elif not within_themes:
        return groups.rows()
    return _run_overlap_plans(
        groups,
        order,
        compact.settle,
        crowded.settle,
        cutoff_pct=cutoff_pct,
        within_themes=within_themes,
        relabelling=across_themes,
    ).select(*map(quoted, columns))


def settle_again(
    groups: SpanGroups, order: Column, cutoff_pct: int = DEFAULT_CUTOFF_PCT
) -> DataFrame:
    """Resolve same-theme overlaps like `settle_overlaps`, starting from prior `relevant` flags."""
    crowded_plan = partial(crowded.settle, within_themes=True, relabelling=None)
    resolved = _run_overlap_plans(
        groups, order, compact.settle_again, crowded_plan, cutoff_pct=cutoff_pct
    )
    return resolved.select(*map(quoted, groups.compact.columns))


def find_pairs(groups: SpanGroups, cutoff_pct: int = DEFAULT_CUTOFF_PCT) -> DataFrame:
    """Return overlapping pairs (`span_id_a` < `span_id_b`) with `same_theme` and `cosine`.

    n copies of a span produce n(n-1)/2 rows. Use `tally_pairs` to count pairs without
    materialising them.
    """
    pairs = _run_overlap_plans(
        groups, col("span_id"), compact.pairs, crowded.pairs, cutoff_pct=cutoff_pct
    )
    return pairs.select(
        least("winner.place", "loser.place").alias("span_id_a"),
        greatest("winner.place", "loser.place").alias("span_id_b"),
        *groups.scope,
        expr("winner.theme = loser.theme AS same_theme"),
        expr(cosine("winner.wording", "loser.wording")).alias("cosine"),
    )


def tally_pairs(
    groups: SpanGroups,
    order: Column,
    cutoff_pct: int = DEFAULT_CUTOFF_PCT,
    same_theme_only: bool = False,
) -> DataFrame:
    """Return counts of overlapping pairs as (`winner`, `loser`, `pairs`) rows.

    Each side is a struct with `theme`, `text`, `wording`, the number of `copies` it represents and
    `last_place`, which identifies it. `first_copy_loses` is false when only later copies lose.
    """
    options = {"cutoff_pct": cutoff_pct, "same_theme_only": same_theme_only}
    return _run_overlap_plans(groups, order, compact.tally, crowded.tally, **options)


def sweep_cutoffs(
    groups: SpanGroups, order: Column, cutoff_pcts: Sequence[int]
) -> DataFrame:
    """Count same-theme `pairs` and `dropped` spans per `theme` and `cutoff_pct`, in one search."""
    exceeds_cutoff = cosine_exceeds("winner.wording", "loser.wording", "pct")
    exceeded_cutoffs = expr(
        f"filter(array({', '.join(map(str, cutoff_pcts))}), pct -> {exceeds_cutoff})"
    )
    return (
        tally_pairs(groups, order, min(cutoff_pcts), same_theme_only=True)
        .withColumn("cutoff_pct", explode(exceeded_cutoffs))
        .groupBy(*groups.scope, "loser.theme", "loser.last_place", "cutoff_pct")
        .agg(
            F.sum("pairs").alias("pairs"),
            expr("max(loser.copies - 1 + int(first_copy_loses)) AS dropped"),
        )
        .groupBy("theme", "cutoff_pct")
        .agg(F.sum("pairs").alias("pairs"), F.sum("dropped").alias("dropped"))
    )


def cluster_spans(
    groups: SpanGroups, cutoff_pct: int = DEFAULT_CUTOFF_PCT
) -> DataFrame:
    """Cluster spans that overlap directly or transitively, regardless of theme.

    Adds `cluster_id`, the smallest `span_id` in the cluster, and its `cluster_spans`,
    `cluster_themes`, `cluster_start` and `cluster_end`.
    """
    return _run_overlap_plans(
        groups,
        col("span_id"),
        compact.clusters,
        crowded.clusters,
        cutoff_pct=cutoff_pct,
    )


def trace_losers(groups: SpanGroups, cutoff_pct: int = DEFAULT_CUTOFF_PCT) -> DataFrame:
    """Trace each span that loses within its theme to a surviving span, breaking ties by `span_id`.

    `beaten_by` is the best-ranked span it loses to. Following those links for `hops` steps leads
    to `survivor_id`, and `overlaps_survivor` indicates whether that span overlaps it directly.
    """
    return _run_overlap_plans(
        groups, col("span_id"), compact.trace, crowded.trace, cutoff_pct=cutoff_pct
    )


def select_greedily(
    groups: SpanGroups, cutoff_pct: int = DEFAULT_CUTOFF_PCT
) -> DataFrame:
    """Select spans that no better-ranked selected span overlaps; add `kept` and `blocked_by`."""
    plans = (compact.select_greedily, crowded.select_greedily)
    selection = _run_overlap_plans(
        groups, col("span_id"), *plans, cutoff_pct=cutoff_pct
    )
    return selection.withColumn("kept", isnull("blocked_by"))
