"""Test the output files written by jobs."""

import datetime
import hashlib
import json
from pathlib import Path

import pytest
from spanloom.plans.runs.requests import close_failed_runs
from spanloom.plans.spans.cleaning import validate_spans
from spanloom.plans.spans.post_processing import (
    post_process_spans,
    post_process_without_models,
)
from tests.awkward import build_edge_case_tables
from tests.support import assert_same_rows, at, table, write_tables


def read_parquet_bytes(directory) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(directory).rglob("*.parquet")}


def test_invalid_spans_are_quarantined_and_reported_but_not_dropped(
    spark, awkward_dir, tmp_path
):
    invalid_df = validate_spans(spark, awkward_dir, str(tmp_path)).filter(
        "verdict != 'valid'"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/faulty_spans").select(*invalid_df.columns),
        invalid_df,
    )

    scored_df = post_process_spans(spark, awkward_dir, str(tmp_path))
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["rows_written"] == scored_df.count()
    assert report["invalid_spans"] == scored_df.join(invalid_df, "span_id").count() > 0
    assert report["seconds"] > 0


def test_missing_models_are_skipped_with_a_warning(
    spark, awkward_dir, tmp_path, caplog
):
    tables = build_edge_case_tables()
    del tables["model_words"]
    fallback_df = post_process_spans(spark, write_tables(tmp_path, **tables))
    assert "Skipping classification" in caplog.text
    assert_same_rows(fallback_df, post_process_without_models(spark, awkward_dir))
