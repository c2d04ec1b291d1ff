"""Character coverage metrics for the spans of each comment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from spanloom.columns import END, KEY, START

_PAGE_CHARS = 65_536


def _merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group's ranges into one, accumulating the gaps within and between them."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = greatest(col("start") - F.max("end").over(preceding_window), lit(0))
    return (
        ranges.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(
            expr("min(start) AS start"),
            expr("max(end) AS end"),
            expr("sum(gap_chars + gap) AS gap_chars"),
            expr("sum(gaps + int(gap > 0)) AS gaps"),
            expr("max(greatest(longest_gap, gap)) AS longest_gap"),
        )
    )


def measure_coverage(
    spans: DataFrame, text_lengths: DataFrame, page_chars: int = _PAGE_CHARS
) -> DataFrame:
    """Return `text_chars`, `covered_chars`, `stretches` and `longest_gap` for each comment.

    Span offsets must be within the bounds of their text. Spans are split at page boundaries and
    pre-aggregated by page, so the final aggregation reads one row per page regardless of span count.
    """
    page_expr = f"explode(sequence({START} div {page_chars}, ({END} - 1) div {page_chars})) AS page"
    page_ranges = (
        spans.filter(f"{START} < {END}")
        .selectExpr(KEY, START, END, page_expr)
        .groupBy(KEY, "page", expr(f"greatest({START}, page * {page_chars}) AS start"))
        .agg(expr(f"max(least({END}, (page + 1) * {page_chars})) AS end"))
        .selectExpr("*", "0 AS gap_chars", "0 AS gaps", "0 AS longest_gap")
    )
    return text_lengths.join(
        _merge_ranges(_merge_ranges(page_ranges, [KEY, "page"]), [KEY]), KEY, "left"
    ).selectExpr(
        KEY,
        "text_chars",
        "int(coalesce(end - start - gap_chars, 0)) AS covered_chars",
        "int(coalesce(gaps + 1, 0)) AS stretches",
        "int(coalesce(greatest(longest_gap, start, text_chars - end), text_chars)) AS longest_gap",
    )
