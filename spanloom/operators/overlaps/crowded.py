"""Join-based overlap operators for groups of any size, with the same results as `compact`.

Spans are deduplicated into shapes. Later copies of a shape always lose to the first and otherwise
share its result, so each operator works on shapes and then propagates the result to their copies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
)

from spanloom.columns import END, START
from spanloom.functions.similarity import has_terms
from spanloom.operators.graphs import (
    connected_components,
    find_roots,
    greedy_independent_set,
)
from spanloom.operators.overlaps.relabel import resolve_across_themes
from spanloom.operators.overlaps.rules import Relabelling, overlap, rank
from spanloom.operators.overlaps.shapes import Shapes
from spanloom.operators.ranking import running_totals
from spanloom.runtime.scratch import stage, stage_and_count

_INTERLEAVED = "winner.length = loser.length AND loser.place < winner.last_place"


def _themed_shapes(
    spans: DataFrame, scope: Sequence[str], cutoff_pct: int, same_theme_only: bool
) -> Shapes:
    if same_theme_only:
        return Shapes(spans, [*scope, "theme"], cutoff_pct)
    return Shapes(spans, scope, cutoff_pct, alike=["theme"])


def pairs(spans: DataFrame, scope: Sequence[str], cutoff_pct: int) -> DataFrame:
    """Return one row per overlapping pair by expanding linked shapes into their copies."""
    shapes = Shapes(spans, scope, cutoff_pct, alike=["theme"])
    members = stage(shapes.members().select("shape", "place"), "members")

    def expand_copies(links: DataFrame, side: str) -> DataFrame:
        joined = links.join(members, expr(f"{side}.place = shape"))
        joined = joined.withColumn(side, col(side).withField("place", col("place")))
        return joined.drop("shape", "place")

    links = shapes.links().unionByName(shapes.self_links())
    expanded_pairs = expand_copies(
        expand_copies(links, "winner").repartition("winner.place"), "loser"
    )
    return expanded_pairs.filter(
        "winner.last_place != loser.last_place OR winner.place < loser.place"
    )


def _split_interleaved(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count wins in each direction for equal-length shapes whose copies interleave by `place`."""
    link_key = expr("struct(winner.place AS a, loser.place AS b)")
    link_members = (
        links.select(link_key.alias("link"))
        .withColumn("shape", explode(array("link.a", "link.b")))
        .join(members, "shape")
        .selectExpr("link", "place", "int(shape = link.a) AS winners")
    )
    win_counts = (
        running_totals(link_members, ["link"], ["place"], "winners")
        .filter("winners = 0")
        .groupBy("link")
        .agg(F.sum("winners_before").alias("won"))
    )
    bidirectional_pairs = """inline(array(
        struct(winner, loser, won AS pairs, true AS first_copy_loses),
        struct(loser AS winner, winner AS loser, pairs - won AS pairs, false AS first_copy_loses)
    ))"""
    passthrough_columns = links.drop(
        "winner", "loser", "pairs", "first_copy_loses"
    ).columns
    return links.join(win_counts, link_key == col("link")).select(
        *passthrough_columns, expr(bidirectional_pairs)
    )


def tally(
    spans: DataFrame, scope: Sequence[str], cutoff_pct: int, same_theme_only: bool
) -> DataFrame:
    """Count the pairs between linked shapes without materialising each pair."""
    shapes = _themed_shapes(spans, scope, cutoff_pct, same_theme_only)
    links, interleaved_count = stage_and_count(shapes.links(), "links", _INTERLEAVED)
    links = links.selectExpr(
        "*", "winner.copies * loser.copies AS pairs", "true AS first_copy_loses"
    )
    duplicate_pair_counts = shapes.self_links().selectExpr(
        "*",
        "loser.copies * (loser.copies - 1) div 2 AS pairs",
        "false AS first_copy_loses",
    )
    pair_counts = links.filter(f"NOT ({_INTERLEAVED})").unionByName(
        duplicate_pair_counts
    )
    if interleaved_count:
        members = shapes.members().select("shape", "place")
        pair_counts = pair_counts.unionByName(
            _split_interleaved(links.filter(_INTERLEAVED), members)
        )
    return pair_counts.select(*scope, "winner", "loser", "pairs", "first_copy_loses")


def settle(
    spans: DataFrame,
    scope: Sequence[str],
    cutoff_pct: int,
    within_themes: bool,
    relabelling: Relabelling | None,
) -> DataFrame:
    """Set `relevant` to 0 for losers, and set `theme` to `label` for relabelled winners."""
    if relabelling is not None:
        return resolve_across_themes(
            spans, scope, cutoff_pct, within_themes, relabelling
        )
    survivors = Shapes(spans, [*scope, "theme"], cutoff_pct).unbeaten()
    is_loser = f"unbeaten IS NULL AND {has_terms('theme_text')}"
    return (
        spans.join(survivors.withColumn("unbeaten", lit(True)), "place", "left")
        .withColumn("relevant", expr(f"if({is_loser}, 0, relevant)"))
        .drop("unbeaten")
    )


def clusters(spans: DataFrame, scope: Sequence[str], cutoff_pct: int) -> DataFrame:
    """Find the connected components of the shapes, then add cluster statistics to each span."""
    shapes = Shapes(spans, scope, cutoff_pct)
    roots = connected_components(
        shapes.links().selectExpr("winner.place AS a", "loser.place AS b")
    )
    clustered = stage(
        shapes.members()
        .join(roots, expr("shape = node"), "left")
        .select(*spans.columns, coalesce("root", "shape", "place").alias("cluster_id")),
        "clustered-spans",
    )
    cluster_stats = clustered.groupBy("cluster_id").agg(
        count("*").alias("cluster_spans"),
        count_distinct("theme").cast("int").alias("cluster_themes"),
        F.min(START).alias("cluster_start"),
        F.max(END).alias("cluster_end"),
    )
    return clustered.join(stage(cluster_stats, "clusters"), "cluster_id")


def _strongest_winners(links: DataFrame) -> DataFrame:
    best_winner = expr(f"min({rank('winner')}).place")
    return links.groupBy(expr("loser.place AS node")).agg(best_winner.alias("parent"))


def trace(spans: DataFrame, scope: Sequence[str], cutoff_pct: int) -> DataFrame:
    """Trace each losing shape to its survivor. Duplicates of a survivor point to its first copy."""
    shapes = Shapes(spans, [*scope, "theme"], cutoff_pct)
    parents = stage(_strongest_winners(shapes.links()), "defeats")
    overlaps_survivor = expr(overlap("span", "survivor", cutoff_pct))
    traces = (
        find_roots(parents)
        .join(parents, "node")
        .join(shapes.table.selectExpr("span.place AS node", "span"), "node")
        .join(shapes.table.selectExpr("span.place AS root", "span AS survivor"), "root")
        .select(
            expr("node AS shape"),
            "parent",
            "root",
            "hops",
            overlaps_survivor.alias("near"),
        )
    )
    return (
        shapes.members()
        .join(traces, "shape", "left")
        .filter("parent IS NOT NULL OR place != shape")
        .selectExpr(
            "place AS span_id",
            "coalesce(parent, shape) AS beaten_by",
            "coalesce(root, shape) AS survivor_id",
            "coalesce(hops, 1) AS hops",
            "coalesce(near, true) AS overlaps_survivor",
        )
    )


def select_greedily(
    spans: DataFrame, scope: Sequence[str], cutoff_pct: int
) -> DataFrame:
    """Select shapes greedily by rank. The first copy of a selected shape blocks its duplicates."""
    shapes = Shapes(spans, scope, cutoff_pct)
    links = stage(
        shapes.links().selectExpr(
            "struct(winner.place, winner.length) AS winner",
            "struct(loser.place) AS loser",
        ),
        "links",
    )
    selected_nodes = greedy_independent_set(
        shapes.table.select(
            expr("span.place AS node"), struct(*scope, expr(rank("span"))).alias("rank")
        ),
        links.selectExpr("loser.place AS node", "winner.place AS blocker"),
    )
    blockers = _strongest_winners(
        links.join(selected_nodes, expr("winner.place = node"), "left_semi")
    )
    return (
        shapes.members()
        .join(stage(blockers, "blockers"), expr("shape = node"), "left")
        .select(
            *spans.columns, expr("coalesce(parent, nullif(shape, place)) AS blocked_by")
        )
    )
