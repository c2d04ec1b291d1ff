"""Overlap operators for groups known to be bounded in size, as folds over each group's pairs.

See `nesting` for the `spans` and `duels` (overlapping pairs) arrays that these expressions use.
Same-theme resolution does not need the pair list and is delegated to `rivals`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, isnotnull, size

from spanloom.columns import quoted
from spanloom.functions.evaluation import let
from spanloom.operators.overlaps.nesting import nest, compact_indexes, unnested_columns
from spanloom.operators.overlaps.rivals import with_chains, with_lost_flag
from spanloom.operators.overlaps.rules import (
    PROFILE_FIELDS,
    Relabelling,
    overlap,
    rank,
    theme_at_comparison,
)

_WINNER = "spans[duel.winner]"
_LOSER = "spans[duel.loser]"
_NO_INDEXES = "array_repeat(int(null), size(spans))"

# The themes of two spans at the time they are compared. For each span, `turned_by` holds the
# index of the loser that triggered its relabelling, or null.
_WINNER_THEME = theme_at_comparison(
    _WINNER, "get(spans, turned_by[duel.winner]).place", f"{_LOSER}.place"
)
_LOSER_THEME = theme_at_comparison(
    _LOSER, "get(spans, turned_by[duel.loser]).place", f"{_WINNER}.place"
)


def _with_element(values: str, index: str, value: str) -> str:
    suffix = f"slice({values}, {index} + 2, size({values}))"
    return f"concat(slice({values}, 1, {index}), array({value}), {suffix})"


def _sort_pairs_by(pairs_expr: str, key: str) -> str:
    return f"sort_array(transform({pairs_expr}, duel -> struct({key}, duel))).duel"


def pairs(
    spans: DataFrame,
    scope: Sequence[str],
    cutoff_pct: int,
    same_theme_only: bool = False,
) -> DataFrame:
    """Return one row per overlapping pair, with the `winner` and `loser` profiles."""

    def build_side_struct(side: str) -> str:
        fields = (
            f"spans[duel.{side}].{name}"
            for name in (*PROFILE_FIELDS.values(), "length")
        )
        single_copy_fields = f"1L AS copies, spans[duel.{side}].place AS last_place"
        return f"struct({', '.join(fields)}, wordings[duel.{side}] AS wording, {single_copy_fields}) AS {side}"

    pair_structs = f"transform(duels, duel -> struct({build_side_struct('winner')}, {build_side_struct('loser')}))"
    return nest(spans, scope, cutoff_pct, same_theme_only).selectExpr(
        *scope, f"inline({pair_structs})"
    )


def tally(
    spans: DataFrame, scope: Sequence[str], cutoff_pct: int, same_theme_only: bool
) -> DataFrame:
    """Count overlapping pairs. Spans are not deduplicated, so each row represents one pair."""
    pairs_df = pairs(spans, scope, cutoff_pct, same_theme_only)
    return pairs_df.selectExpr("*", "1L AS pairs", "true AS first_copy_loses")


def _relabelled_by_expr(relabelling: Relabelling) -> str:
    """Build `turned_by` by folding, in span order, over pairs whose winner may be relabelled."""
    candidate_pairs = f"filter(duels, duel -> {relabelling.may_turn(_WINNER, _LOSER)})"
    sorted_pairs = _sort_pairs_by(
        candidate_pairs, f"sort_array(array({_WINNER}.place, {_LOSER}.place))"
    )
    return f"""aggregate({sorted_pairs}, {_NO_INDEXES}, (turned_by, duel) -> if(
        turned_by[duel.winner] IS NULL AND {relabelling.turns(_WINNER, _LOSER, _LOSER_THEME)},
        {_with_element("turned_by", "duel.winner", "duel.loser")},
        turned_by
    ))"""


def _verdicts_expr(applicable_pairs: str, final_theme: str) -> str:
    result_struct = (
        f"struct(span, {final_theme} AS final_theme, array_contains(losers, i) AS lost)"
    )
    return let(
        losers=compact_indexes(f"{applicable_pairs}.loser"),
        result=f"transform(spans, (span, i) -> {result_struct})",
    )


def _apply_verdicts(
    spans: DataFrame, scope: Sequence[str], nested: DataFrame, results_expr: str
) -> DataFrame:
    relevant = "if(lost, 0, span.rest.relevant)"
    return nested.selectExpr(*scope, f"inline({results_expr})").selectExpr(
        *unnested_columns(spans, scope, theme="final_theme", relevant=relevant)
    )


def _resolve_by_key(
    spans: DataFrame, scope: Sequence[str], cutoff_pct: int, key: str
) -> DataFrame:
    keys = list(dict.fromkeys([*scope, key]))
    flagged_spans = with_lost_flag(with_chains(spans, scope, keys), keys, cutoff_pct)
    relevant = expr("if(lost AND theme IS NOT NULL, 0, relevant)")
    return flagged_spans.withColumn("relevant", relevant).select(
        *map(quoted, spans.columns)
    )


def resolve_without_relabelling(
    spans: DataFrame, scope: Sequence[str], cutoff_pct: int
) -> DataFrame:
    """Resolve same-theme and cross-theme overlaps. Without relabelling, every pair has a loser."""
    flagged_spans = spans.withColumn("has_theme", isnotnull("theme"))
    return _resolve_by_key(flagged_spans, scope, cutoff_pct, "has_theme").drop(
        "has_theme"
    )


def settle(
    spans: DataFrame,
    scope: Sequence[str],
    cutoff_pct: int,
    within_themes: bool,
    relabelling: Relabelling | None,
) -> DataFrame:
    """Set `relevant` to 0 for losers, and set `theme` to `label` for relabelled winners."""
    if relabelling is None:
        return _resolve_by_key(spans, scope, cutoff_pct, "theme")
    loses_within_theme = (
        f"{_WINNER}.theme = {_LOSER}.theme" if within_themes else "false"
    )
    applicable_pairs = f"filter(duels, duel -> {loses_within_theme} OR {_WINNER_THEME} != {_LOSER_THEME})"
    results_expr = let(
        turned_by=_relabelled_by_expr(relabelling),
        result=_verdicts_expr(
            applicable_pairs, final_theme="nvl2(turned_by[i], span.label, span.theme)"
        ),
    )
    return _apply_verdicts(spans, scope, nest(spans, scope, cutoff_pct), results_expr)


def settle_again(spans: DataFrame, scope: Sequence[str], cutoff_pct: int) -> DataFrame:
    """Resolve same-theme overlaps, skipping pairs whose loser already has `relevant` set to 0."""
    pair_filter = f"NOT {_LOSER}.rest.relevant <=> 0"
    nested = nest(spans, scope, cutoff_pct, same_theme_only=True, matters=pair_filter)
    return _apply_verdicts(
        spans, scope, nested, _verdicts_expr("duels", final_theme="span.theme")
    )


def clusters(spans: DataFrame, scope: Sequence[str], cutoff_pct: int) -> DataFrame:
    """Merge the clusters of each overlapping pair, then add cluster statistics to each span."""
    endpoint_ids = "ids[duel.winner], ids[duel.loser]"
    cluster_ids = f"""aggregate(duels, spans.place, (ids, duel) -> if(
        equal_null({endpoint_ids}), ids, transform(ids, id -> if(id IN ({endpoint_ids}), least({endpoint_ids}), id))
    ))"""
    members = f"zip_with(spans, {cluster_ids}, (span, cluster_id) -> struct(span, cluster_id))"
    cluster_window = Window.partitionBy(*scope, "cluster_id")
    return (
        nest(spans, scope, cutoff_pct)
        .selectExpr(*scope, f"inline({members})")
        .select(
            *map(expr, unnested_columns(spans, scope)),
            "cluster_id",
            count("*").over(cluster_window).alias("cluster_spans"),
            size(collect_set("span.theme").over(cluster_window)).alias(
                "cluster_themes"
            ),
            F.min("span.start").over(cluster_window).alias("cluster_start"),
            F.max("span.end").over(cluster_window).alias("cluster_end"),
        )
    )


def trace(spans: DataFrame, scope: Sequence[str], cutoff_pct: int) -> DataFrame:
    """Link each loser to its best-ranked winner and find the surviving span by pointer jumping."""
    overlaps_survivor = overlap("spans[i]", "spans[link.at]", cutoff_pct)
    traces = let(
        ranked=_sort_pairs_by("duels", rank(_WINNER)),
        losers="ranked.loser",
        parents="""transform(spans, (span, i) ->
            get(ranked, int(array_position(losers, i)) - 1).winner
        )""",
        first_links="""transform(parents, (parent, i) ->
            struct(nvl(parent, i) AS at, nvl2(parent, 1, 0) AS hops)
        )""",
        last_links="""aggregate(sequence(0, int(log2(size(duels) + 1))), first_links, (links, _) ->
            transform(links, l -> struct(links[l.at].at, l.hops + links[l.at].hops AS hops))
        )""",
        result=f"""transform(last_links, (link, i) -> struct(
            spans[i].place AS span_id,
            get(spans, parents[i]).place AS beaten_by,
            spans[link.at].place AS survivor_id,
            link.hops,
            link.hops <= 1 OR {overlaps_survivor} AS overlaps_survivor
        ))""",
    )
    nested = nest(spans, scope, cutoff_pct, same_theme_only=True)
    return nested.selectExpr(f"inline({traces})").filter("hops > 0")


def select_greedily(
    spans: DataFrame, scope: Sequence[str], cutoff_pct: int
) -> DataFrame:
    """Add `blocked_by`, processing pairs by winner rank. Only unblocked winners block a span."""
    ranked_pairs = _sort_pairs_by("duels", rank(_WINNER))
    blockers = f"""aggregate({ranked_pairs}, {_NO_INDEXES}, (blockers, duel) -> if(
        blockers[duel.winner] IS NULL AND blockers[duel.loser] IS NULL,
        {_with_element("blockers", "duel.loser", "duel.winner")},
        blockers
    ))"""
    result_lambda = (
        "(span, blocker) -> struct(span, get(spans, blocker).place AS blocked_by)"
    )
    return (
        nest(spans, scope, cutoff_pct)
        .selectExpr(*scope, f"inline(zip_with(spans, {blockers}, {result_lambda}))")
        .selectExpr(*unnested_columns(spans, scope), "blocked_by")
    )
