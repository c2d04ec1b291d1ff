"""Find losing spans in groups of verified, bounded size, without materialising the pairs.

Spans whose ranges intersect, directly or transitively, form a *chain*. A span's *rivals* are the
higher-ranked spans in its chain, and the search stops at the first one that overlaps it. Spark
generates code for these windows and comparisons but interprets higher-order functions, so those
are only used for repeated terms and long lists of rivals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lead,
    length,
    xxhash64,
)

from spanloom.columns import END, SORT_HASH, START
from spanloom.functions.similarity import with_text_features, are_features_similar
from spanloom.operators.overlaps.rules import touch
from spanloom.runtime.sizing import repartition_for_compute

# Number of top-ranked rivals whose comparisons are unrolled so that they run in generated code.
_FIRST_RIVALS = 4


def _window_by(*keys: str) -> WindowSpec:
    return Window.partitionBy(*dict.fromkeys([SORT_HASH, *keys]))


def with_chains(
    spans: DataFrame, scope: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add `chain`, an ID shared by spans with equal `keys` and connected ranges, and `is_linked`.

    The spans are shuffled once, by `scope`, a subset of `keys`. `SORT_HASH` is always the first
    sort key, as Spark compares numbers much faster than strings and structs. If `scope` already
    starts with it, the output has the sort order that a join on `scope` requires.
    """
    by_start = _window_by(*keys).orderBy(START)
    max_prev_end = F.max(END).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    link_cols = {
        "meets_earlier": col(START) <= max_prev_end,
        "meets_later": lead(START).over(by_start) <= col(END),
    }
    running_window = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chain_cols = {
        "chain": count_if(expr("meets_earlier IS NOT TRUE")).over(running_window),
        "is_linked": expr("meets_earlier OR meets_later"),
    }
    spans = repartition_for_compute(spans, *scope)
    if SORT_HASH not in scope:
        spans = spans.withColumn(SORT_HASH, xxhash64(*keys))
    return spans.withColumns(link_cols).withColumns(chain_cols).drop(*link_cols)


def strongest_first_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each chain, ordered by descending text length, then `place`."""
    return _window_by(*keys, "chain").orderBy(length("theme_text").desc(), "place")


def with_lost_flag(
    chains: DataFrame, keys: Sequence[str], cutoff_pct: int
) -> DataFrame:
    """Add `lost` to `with_chains` output: whether a higher-ranked span in the chain overlaps."""

    def overlap_expr(rival: str) -> str:
        is_similar = are_features_similar(f"{rival}.wording", "own.wording", cutoff_pct)
        return f"{touch(rival, 'own')} AND {is_similar}"

    span_struct = f"if(wording.squared_norm > 0, struct({START} AS start, {END} AS end, wording), null)"
    higher_ranked = strongest_first_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    unrolled_cases = " ".join(
        f"WHEN size(rivals) = {n} THEN false WHEN {overlap_expr(f'rivals[{n}]')} THEN true"
        for n in range(_FIRST_RIVALS)
    )
    remaining_rivals = f"slice(rivals, {_FIRST_RIVALS + 1}, size(rivals))"
    lost_expr = f"""CASE WHEN own IS NULL THEN false {unrolled_cases}
        ELSE exists({remaining_rivals}, rival -> {overlap_expr("rival")}) IS TRUE END"""
    return (
        with_text_features(chains, "if(is_linked, theme_text, null)")
        .withColumn("own", expr(span_struct))
        .drop("wording")
        .withColumn("rivals", collect_list("own").over(higher_ranked))
        .withColumn("lost", expr(lost_expr))
        .drop("own", "rivals")
    )
