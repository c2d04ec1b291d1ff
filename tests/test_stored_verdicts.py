"""A suppressed span is not re-evaluated, but can still suppress spans in later batches."""

from spanloom.columns import END, KEY, START
from spanloom.operators.overlaps import compact
from spanloom.streaming.spans import OverlapResolution
from tests.support import assert_same_rows, table

HIT_SCHEMA = f"span_id bigint, {KEY} bigint, theme string, theme_text string, {START} int, {END} int"


def test_batch_compares_only_pairs_that_can_change_relevance(
    spark, tmp_path, monkeypatch
):
    original_nest = compact.nest
    comparison_counts = []

    def count_comparisons(*args, **kwargs):
        nested_df = original_nest(*args, **kwargs)
        comparison_counts.append(nested_df.selectExpr("sum(size(duels))").first()[0])
        return nested_df

    monkeypatch.setattr(compact, "nest", count_comparisons)
    job = OverlapResolution(spark, str(tmp_path))
    first_batch = [
        (1, 7, "staff", "so very kind", 0, 12),
        (2, 7, "staff", "very kind", 3, 12),
    ]
    job.write_batch(table(spark, first_batch, HIT_SCHEMA), 0)
    job.write_batch(table(spark, [(3, 7, "staff", "kind", 8, 12)], HIT_SCHEMA), 1)
    assert comparison_counts == [1, 1]
    assert_same_rows(
        job.result().select("span_id", "relevant"), [(1, 1), (2, 0), (3, 0)]
    )


def test_single_layer_result_is_read_without_shuffle(spark, tmp_path, capsys):
    job = OverlapResolution(spark, str(tmp_path))
    hits = [(1, 7, "staff", "very kind", 0, 9), (2, 7, "staff", "kind", 5, 9)]
    job.write_batch(
        table(spark, [*hits, (3, 8, "staff", "kind", 0, 4)] * 2, HIT_SCHEMA), 0
    )
    job.result().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(
        job.result().select("span_id", "relevant"), [(1, 1), (2, 0), (3, 1)]
    )
