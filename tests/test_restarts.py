"""Test restarting interrupted jobs."""

import pytest
from spanloom.plans.runs.incremental import resume_stopped_runs, score_new_comments
from spanloom.plans.runs.new_themes import add_theme_model
from spanloom.plans.runs.upkeep import consolidate_runs, merge_retrained_spans
from spanloom.sources import stores
from tests.support import assert_same_rows, at, table


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    def make_keys_df(*values):
        return table(spark, zip(values), "id bigint")

    store = stores.LayeredTable(
        spark, str(tmp_path), "id bigint", "id", lambda df: df.distinct()
    )
    store.upsert(spark.range(10_000), 0)
    for batch_id in (1, 2, 3):
        store.upsert(make_keys_df(5, 10_000 + batch_id), batch_id)
        assert store.read_folders([batch_id]).count() <= 4
    assert store.read().count() == 10_003
    assert len({uri.rpartition("/")[0] for uri in store.read().inputFiles()}) == 2
    assert_same_rows(
        store.around(make_keys_df(7, 9_000, 10_002), before=2), [(7,), (9_000,)]
    )


def test_sparse_key_lookup_returns_few_false_positives(spark, tmp_path):
    store = stores.LayeredTable(
        spark, str(tmp_path), "id bigint", "id", lambda df: df.distinct()
    )
    store.upsert(spark.range(100_000), 0)
    actual_ids = {
        row.id for row in store.around(spark.range(0, 100_000, 100), before=1).collect()
    }
    assert actual_ids >= set(range(0, 100_000, 100)) and len(actual_ids) < 2_000


def test_consolidates_runs_with_different_schemas(spark, tmp_path):
    early, late = at("2024-01-01"), at("2024-02-01")
    base_schema = "span_id bigint, comment_unique_key bigint, logged_at timestamp_ntz"
    runs = {
        "old": table(spark, [(1, 1, early), (2, 2, early), (3, 3, late)], base_schema),
        "new": table(
            spark,
            [(4, 1, late, 0, "x"), (5, 3, late, 0, "x")],
            f"{base_schema}, relevant int, extra string",
        ),
    }
    for run_id, spans_df in runs.items():
        spans_df.write.parquet(f"{tmp_path}/scored/run_id={run_id}")
    latest_df = consolidate_runs(spark, f"{tmp_path}/scored", f"{tmp_path}/all")
    assert "extra" not in latest_df.columns
    assert_same_rows(
        latest_df.select("span_id", "run_id", "relevant"),
        [(2, "old", 1), (3, "old", 1), (4, "new", 0)],
    )
