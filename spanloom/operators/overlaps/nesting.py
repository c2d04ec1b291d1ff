"""Detect overlaps in groups known to be bounded in size, using one shuffle and a per-row sweep.

Each group is aggregated into one row with three arrays:

* `spans` holds the spans' profiles, sorted by start offset.
* `duels` holds the overlapping pairs as struct(winner, loser), two indexes into `spans`.
* `wordings` holds text features aligned with `spans`, or null for a span that touches no other.

The sweep compares a span only with those that start within its range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spanloom.columns import quoted
from spanloom.functions.evaluation import let
from spanloom.functions.similarity import are_features_similar, wording
from spanloom.operators.overlaps.rules import PROFILE_FIELDS, beats, profile, touch
from spanloom.runtime.sizing import repartition_for_compute

# Binary search for the last span that starts at or before the end of `span` (at index i).
_LAST_TOUCHING_INDEX = """if(
    get(spans, i + 1).start <= span.end,
    aggregate(
        sequence(int(log2(size(spans))), 0, -1),
        i,
        (j, bit) -> if(get(spans, j + (1 << bit)).start <= span.end, j + (1 << bit), j)
    ),
    i
)"""


def compact_indexes(indexes: str) -> str:
    """Deduplicate a large index array to reduce the cost of searching it once per span."""
    return let(
        listed=indexes, result="if(size(listed) > 64, array_distinct(listed), listed)"
    )


def _touching_pairs_expr(same_theme_only: bool) -> str:
    """Build an expression for the pairs whose ranges touch, with the same schema as `duels`."""
    same_theme = "span.theme = spans[j].theme" if same_theme_only else "true"
    is_candidate = f"j > i AND {same_theme} AND {touch('span', 'spans[j]')}"
    return f"""flatten(transform(spans, (span, i) -> transform(
        filter(sequence(i, {_LAST_TOUCHING_INDEX}), j -> {is_candidate}),
        j -> if(
            {beats("span", "spans[j]")},
            struct(i AS winner, j AS loser),
            struct(j AS winner, i AS loser)
        )
    )))"""


def nest(
    spans: DataFrame,
    scope: Sequence[str],
    cutoff_pct: int,
    same_theme_only: bool = False,
    matters: str | None = None,
) -> DataFrame:
    """Return one row per group: `scope`, `spans`, `wordings` and `duels`.

    Additional columns are passed through in each profile's `rest` field. Rows are shuffled before
    collection because map-side aggregation would not reduce their size. `matters` is a SQL
    predicate on a `duel` that filters pairs before their text features are compared.
    """
    passthrough_columns = (
        quoted(name) for name in spans.columns if name not in (*PROFILE_FIELDS, *scope)
    )
    passthrough_struct = f"struct({', '.join(passthrough_columns)}) AS rest"
    label_fields = ["label"] if "label" in spans.columns else []
    profiles = expr(
        f"sort_array(collect_list({profile(*label_fields, passthrough_struct)})) AS spans"
    )

    features_expr = f"if(array_contains(touched, i), {wording('span.text')}, null)"
    is_similar = are_features_similar(
        "wordings[duel.winner]", "wordings[duel.loser]", cutoff_pct
    )
    touching_pairs = _touching_pairs_expr(same_theme_only)
    comparison_expr = let(
        touching=(
            f"filter({touching_pairs}, duel -> {matters})"
            if matters
            else touching_pairs
        ),
        touched=compact_indexes("concat(touching.winner, touching.loser)"),
        wordings=f"transform(spans, (span, i) -> {features_expr})",
        result=f"struct(wordings, filter(touching, duel -> {is_similar}) AS duels)",
    )
    comparison_expr = f"if(size(spans) > 1, {comparison_expr}, struct(array(null) AS wordings, array() AS duels))"
    nested = repartition_for_compute(spans, *scope).groupBy(*scope).agg(profiles)
    return nested.selectExpr("*", f"{comparison_expr} AS compared").select(
        *scope, "spans", "compared.*"
    )


def unnested_columns(
    spans: DataFrame, scope: Sequence[str], **overrides: str
) -> list[str]:
    """Build expressions that restore the columns of `spans` from `scope` and a `span` profile."""
    column_exprs = {name: f"span.rest.{quoted(name)}" for name in spans.columns}
    column_exprs |= {name: f"span.{field}" for name, field in PROFILE_FIELDS.items()}
    column_exprs |= {name: quoted(name) for name in scope} | overrides
    return [f"{column_exprs[name]} AS {quoted(name)}" for name in spans.columns]
