"""Overlaps across themes in groups of any size.

The rule visits pairs one after another, and a winner may change its theme on the way. Yet when a
span turns depends only on when the spans that it beats turn. Recomputing all turning points from
those of the pass before therefore settles, from the shortest texts upwards, in at most two passes
per distinct text length, and usually in two or three altogether.

Copies of one shape can turn at different points. Of each shape next to it, a span needs to meet
only two copies: the first that has turned by then, and the first that has not. A search tree over
each shape's copies finds them, so the work is about linear in the number of copies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    nvl2,
    sort_array,
    struct,
)

from spanloom.operators.overlaps.rules import Relabelling
from spanloom.operators.overlaps.shapes import Shapes
from spanloom.operators.ranking import running_totals
from spanloom.runtime.scratch import LoopState, stage, stage_and_count

TREE_FAN_OUT = 128


def _build_edges(shapes: Shapes) -> DataFrame:
    """Return the ordered shape pairs in which some member of `winner` beats one of `loser`."""

    def edge_expr(winner: str, loser: str) -> str:
        sides = (
            f"struct({s}.place, {s}.theme, {s}.text, {s}.label)"
            for s in (winner, loser)
        )
        return "named_struct('winner', {}, 'loser', {}, 'tie', tie)".format(*sides)

    forward = edge_expr("winner", "loser")
    backward = edge_expr("loser", "winner")
    interleaved = (
        "tie AND winner.place < loser.place AND loser.place < winner.last_place"
    )
    return (
        shapes.links()
        .unionByName(shapes.self_links())
        .withColumn("tie", expr("winner.length = loser.length"))
        .selectExpr(
            f"inline(if({interleaved}, array({forward}, {backward}), array({forward})))"
        )
    )


def _build_search_tree(members: DataFrame) -> list[DataFrame]:
    """Index each shape's members in span order, and return the tree levels from the root down.

    Each node stores the `last` position in its subtree and a summary of its relabel points.
    """
    nodes = members.selectExpr(
        "shape AS other_shape",
        "copy_no AS node",
        "place AS last",
        "turned_at AS first_turn",
        "turned_at AS last_turn",
        "turned_at IS NOT NULL AS all_turn",
    )
    child = struct(*nodes.drop("other_shape").columns)
    levels, num_extra_roots = [], True
    while num_extra_roots:
        parents = nodes.groupBy(
            "other_shape", expr(f"node div {TREE_FAN_OUT} AS node")
        ).agg(
            sort_array(collect_list(child)).alias("children"),
            *(F.max(name).alias(name) for name in ("last", "last_turn")),
            *(F.min(name).alias(name) for name in ("first_turn", "all_turn")),
        )
        nodes, num_extra_roots = stage_and_count(parents, "member-tree", "node > 0")
        levels.insert(0, nodes.select("other_shape", "node", "children"))
    return levels


def _join_members_to_edges(
    members: DataFrame, edges: DataFrame, own_side: str, other_side: str
) -> DataFrame:
    """Join members to edges on `own_side`, with one row per relabel state of `other_side`."""
    return (
        members.join(edges, expr(f"{own_side}.place = shape"))
        .withColumn("other_shape", col(f"{other_side}.place"))
        .withColumn("other_turned", expr("explode(array(true, false))"))
        .selectExpr(
            "*",
            f"if(other_turned, {other_side}.label, {other_side}.theme) AS other_theme",
        )
    )


def _with_partners(
    comparisons: DataFrame, tree: Sequence[DataFrame], *keep_cols: str
) -> DataFrame:
    """Return `place`, `keep_cols` and `partner` for the first few matching members past `after`.

    Two children are searched per node: the first candidate's matches may all precede `after`,
    but the second's cannot.
    """
    state_matches = (
        "if(other_turned, c.first_turn < place, NOT c.all_turn OR c.last_turn >= place)"
    )
    candidates = (
        f"filter(children, c -> (after IS NULL OR c.last > after) AND {state_matches})"
    )
    lookup_cols = ["place", *keep_cols, "other_shape", "other_turned", "after"]
    frontier = comparisons.selectExpr(*lookup_cols, "0L AS node")
    for level in tree:
        frontier = frontier.join(level, ["other_shape", "node"])
        frontier = frontier.selectExpr(
            *lookup_cols, f"inline(slice({candidates}, 1, 2))"
        )
    return frontier.selectExpr("place", *keep_cols, "last AS partner")


def _find_relabel_points(
    members: DataFrame,
    tree: Sequence[DataFrame],
    edges: DataFrame,
    relabelling: Relabelling,
) -> DataFrame:
    """Return `turns_at` for each relabelled span, given the relabel points of those it beats."""
    # At equal length a span only beats later spans, which have no effect once it is relabelled.
    comparisons = (
        _join_members_to_edges(members, edges, "winner", "loser")
        .filter(relabelling.turns("winner", "loser", "other_theme"))
        .filter("NOT tie OR turned_at IS NULL OR turned_at > place")
        .withColumn("after", expr("if(tie, place, null)"))
    )
    return (
        _with_partners(comparisons, tree)
        .groupBy("place")
        .agg(F.min("partner").alias("turns_at"))
    )


def _find_losers(
    members: DataFrame, tree: Sequence[DataFrame], edges: DataFrame, within_themes: bool
) -> DataFrame:
    """Return the `place` of each span beaten by one whose theme differs at comparison time.

    With `within_themes`, also include spans beaten by one with the same original theme. That covers
    every duplicate after the first, so only the first member of each shape needs to be compared.
    """
    is_duplicate = expr("place != shape" if within_themes else "false")
    loses_within_theme = "winner.theme = loser.theme" if within_themes else "false"
    comparisons = (
        _join_members_to_edges(members, edges, "loser", "winner")
        .filter(~is_duplicate)
        .selectExpr(
            "*",
            f"{loses_within_theme} OR other_theme != loser.theme AS loses_unturned",
            f"{loses_within_theme} OR other_theme != loser.label AS loses_turned",
        )
        .filter("loses_unturned OR (loses_turned AND turned_at IS NOT NULL)")
        .withColumn("after", expr("if(loses_unturned, null, turned_at)"))
    )
    return (
        _with_partners(comparisons, tree, "turned_at", "tie", "loses_turned")
        .filter(
            "if(turned_at < partner, loses_turned, true) AND (NOT tie OR partner < place)"
        )
        .select("place")
        .distinct()
        .union(members.filter(is_duplicate).select("place"))
    )


def resolve_across_themes(
    spans: DataFrame,
    scope: Sequence[str],
    cutoff_pct: int,
    within_themes: bool,
    relabelling: Relabelling,
) -> DataFrame:
    """Set `relevant` to 0 for losing spans, and set `theme` to `label` for relabelled winners."""
    labelled = stage(
        spans.withColumn("label", coalesce("label", "theme")), "labelled-spans"
    )
    shapes = Shapes(labelled, scope, cutoff_pct, alike=["theme", "label"])
    may_relabel = expr(relabelling.may_turn("winner", "loser"))
    edges, num_pending = stage_and_count(
        _build_edges(shapes).withColumn("open", may_relabel), "edges", "open"
    )
    member_rows = (
        shapes.members()
        .filter("shape IS NOT NULL")
        .selectExpr("shape", "place", "1 AS copies")
    )
    member_rows = running_totals(
        stage(member_rows, "copies"), ["shape"], ["place"], "copies"
    )
    state = LoopState("members")
    members, _ = state.advance(
        member_rows.selectExpr(
            "shape",
            "place",
            "copies_before AS copy_no",
            "if(false, place, null) AS turned_at",
        )
    )
    tree = _build_search_tree(members)
    while num_pending:
        relabel_points = _find_relabel_points(
            members, tree, edges.filter("open"), relabelling
        )
        updates = {
            "changed": expr("NOT turns_at <=> turned_at"),
            "turned_at": col("turns_at"),
        }
        members = (
            members.join(relabel_points, "place", "left")
            .withColumns(updates)
            .drop("turns_at")
        )
        members, num_pending = state.advance(members, "changed")
        if num_pending:
            tree = _build_search_tree(members)

    losers = _find_losers(members, tree, edges, within_themes).withColumn(
        "lost", lit(True)
    )
    return (
        labelled.join(members.select("place", "turned_at"), "place", "left")
        .join(losers, "place", "left")
        .withColumn("theme", nvl2("turned_at", "label", "theme"))
        .withColumn("relevant", expr("if(lost, 0, relevant)"))
        .select(*spans.columns)
    )
