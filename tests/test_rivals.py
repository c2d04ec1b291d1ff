"""Test that within-theme overlap resolution uses window functions, not per-group arrays."""

from pyspark.sql.functions import col

from spanloom.columns import KEY
from spanloom.operators.groups import SpanGroups
from spanloom.operators.overlaps import settle_overlaps
from tests.brute_force import SPAN_SCHEMA
from tests.support import assert_same_rows, table


def test_resolves_overlaps_without_aggregation_regardless_of_winner_rank(spark, capsys):
    dissimilar_spans = [
        (n, 1, "staff", f"other{n} words here", 0, 20) for n in range(6)
    ]
    spans = [
        *dissimilar_spans,
        (6, 1, "staff", "very kind", 0, 9),
        (7, 1, "staff", "kind", 5, 9),
        (8, 1, "staff", "kind", 21, 25),
        (9, 1, "tone", "kind", 5, 9),
        (10, 2, "staff", "kind kind kind too", 0, 18),
        (11, 2, "staff", "kind", 18, 22),
        (12, 3, None, "kind", 0, 4),
        (13, 3, None, "kind", 0, 4),
    ]
    groups = SpanGroups((KEY,), table(spark, spans, SPAN_SCHEMA))
    resolved_df = settle_overlaps(groups, col("span_id"))
    resolved_df.explain()
    assert "HashAggregate" not in capsys.readouterr().out
    assert_same_rows(
        resolved_df.filter("relevant = 0").select("span_id"), [(7,), (11,)]
    )
