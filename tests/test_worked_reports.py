"""Test reports against hand-computed results on a small synthetic warehouse."""

import json
import math
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest

from spanloom.plans.catalog import all_plans
from spanloom.plans.warehouse import Warehouse
from spanloom.sources.files import publish
from tests.support import assert_same_rows, at, computed_ahead, table, write_tables

PLANS = all_plans()
HOUR, DAY = timedelta(hours=1), timedelta(days=1)
JAN = at("2024-01-10")
FEB = at("2024-02-10")
MAR = at("2024-03-10")
# The float32 representation of 0.9, which is just below the 0.9 threshold.
FLOAT32_THRESHOLD = float(np.float32(0.9))
SOFTMAX_CONFIDENCE = math.e / (math.e + 2)
POSITIVE_COMMENT = "very kind nurse. fine"
NURSE = ("kind nurse", 5, 15, 1, 3)
VERY = ("very", 0, 4, 0, 1)
SLOW = ("slow", 0, 4, 0, 1)
DESK = ("slow desk", 0, 9, 0, 2)
RAW = "s3://b/raw/run_date=d/run_id="
SCORED = "s3://b/scored/run_id="

TABLES = {
    "theme_models": [("A", 1, "a", None), ("B", 0, "b", 0.9)],
    "exclusion_lines": [(" Fine ",), ("fine",), ("",), ("unused",)],
    "model_words": [
        ("kind", [], [0, 1, 0], [1] * 16),
        ("slow", [], [0, 0, 1], [-1] * 16),
    ],
    "theme_neighbours": [
        (n, [1] * 16, "A") if n < 3 else (n, [-1] * 16, "B") for n in range(5)
    ],
    "cleaned_comments": [
        (1, POSITIVE_COMMENT),
        (1, POSITIVE_COMMENT),
        (2, "kind 😀"),
        (3, None),
        (4, "slow desk"),
    ],
    "comment_facts": [
        (1, 7, JAN, JAN),
        (1, 7, JAN, JAN),
        (2, 7, FEB, JAN + DAY),
        (3, 7, at("2023-12-31"), JAN),
        (1, 8, None, JAN),
        (4, 8, MAR, JAN),
        (4, 9, None, JAN),
    ],
    "span_candidates": [
        (1, 1, 7, "A", "very kind nurse.", 0, 16, 0, 4, 0.75, JAN),
        (2, 1, 7, "A", *NURSE, 1.0, JAN),
        (3, 1, 7, "A", "fine", 17, 21, 4, 5, 0.5, JAN),
        (4, 1, 7, "B", *NURSE, 1.0, JAN),
        (5, 2, 7, "A", "kind 😀", 0, 6, 0, 2, 0.5, FEB),
        (6, 4, 8, "B", *SLOW, 0.9, MAR),
        (7, 4, 8, "A", *DESK, 0.75, FEB),
        (8, 4, 8, "A", *DESK, 0.75, FEB),
        (9, 9, None, "A", "Slow, desk", 0, 10, 0, 3, 0.5, FEB),
    ],
    "retrained_outputs": [
        (1, 1, "A", [NURSE], [1.0], JAN),
        (2, 1, "A", [NURSE, VERY, SLOW], [0.5, 0.75], JAN),
        (3, 1, "A", None, [1.0], FEB),
        (4, 4, "B", [SLOW], [0.9, 1.0], JAN),
        (5, 4, "A", [], [], JAN),
    ],
    "labelled_spans": [
        (1, 1, "train", "A", *NURSE[:3], None),
        (2, 1, "train", "A", *NURSE[:3], None),
        (3, 2, "train", "B", "slow", 10, 14, None),
        (4, 4, "test", None, None, None, None, None),
    ],
    "scored_log": [
        (1, "r1", 7, JAN + 2 * HOUR),
        (1, "r1", 7, JAN + 2 * HOUR),
        (4, "r1", 8, JAN + 5 * HOUR),
        (1, "r2", 7, FEB),
        (1, "r2", 8, JAN + HOUR),
        (3, "R1", 7, JAN - HOUR),
    ],
    "run_requests": [
        (1, JAN, "r1", None, 7, "SUCCEEDED", JAN + 4 * HOUR, None),
        (2, JAN, "r2", None, 7, "SUCCEEDED", JAN + 5 * HOUR, None),
        (3, JAN + 2 * DAY, "r3", None, 7, "FAILED", JAN, None),
        (4, JAN + 2 * DAY, "r4", None, 0, "SUCCEEDED", None, None),
        (5, JAN + 40 * DAY, "r5", None, 8, "QUEUED", None, None),
    ],
    "stored_files": [
        (path, size, JAN, None)
        for path, size in {
            f"{RAW}a-1/Z.PQ": 5,
            f"{RAW}a-1/a.csv": 6,
            f"{RAW}a-1/b/c.parquet": 0,
            f"{RAW}a-1/n.txt": 8,
            f"{RAW}a-12/_SUCCESS": 0,
            f"{SCORED}a-1/shard=0/p.Parquet": 3,
            f"{SCORED}a-1/shard=1/p.parquet": 0,
            f"{SCORED}a-1/shard=02/p.parquet": 3,
            f"{SCORED}a-12/shard=2/p.parquet": 3,
        }.items()
    ],
}

EXPECTED = {
    "theme_funnel": [("A", 7, 0, 1, 1, 2, 3), ("B", 2, 1, 0, 0, 0, 1)],
    "run_theme_metrics": [
        ("r1", "A", 2, 2, 4, 2, 0.8125),
        ("r1", "B", 2, 1, 1, 1, 1.0),
        ("r2", "A", 1, 1, 2, 1, 0.875),
        ("r2", "B", 1, 1, 1, 1, 1.0),
        ("R1", None, 1, 0, 0, 0, None),
    ],
    "org_theme_monthly": [
        (7, date(2024, 1, 1), "A", 1, 1, 1.0, 0.0),
        (7, date(2024, 1, 1), "B", 1, 1, 1.0, 0.0),
        (7, date(2024, 2, 1), "A", 1, 1, 1.0, 1.0),
        (8, date(2024, 3, 1), "A", 1, 1, 1.0, None),
    ],
    "org_recommend_rates": [
        (7, "A", 1, 1, 1, 0, 0, 1.0, SOFTMAX_CONFIDENCE),
        (8, "A", 1, 1, 0, 1, 0, -1.0, SOFTMAX_CONFIDENCE),
    ],
    "org_theme_ranking": [
        (7, "A", 3, 2, 2 / 3, 3, 5 / 6),
        (8, "A", 2, 2, 1.0, 1, 5 / 6),
        (9, "A", 1, 1, 1.0, 1, 5 / 6),
        (7, "B", 3, 1, 1 / 3, 2, 1 / 3),
        (8, "B", 2, 1, 0.5, 1, 1 / 3),
        (9, "B", 1, 0, 0.0, 3, 1 / 3),
    ],
    "comment_theme_profile": [
        (1, 3, 2, ["A", "B"], "B", 1.0),
        (2, 1, 0, [], None, None),
        (3, 0, 0, [], None, None),
        (4, 2, 1, ["A"], "A", 0.75),
    ],
    "theme_cooccurrence": [("A", "B", 1, 4, 1, 1.0)],
    "top_phrases_per_theme": [
        ("A", 1, "slow desk", 2, 2),
        ("A", 2, "very kind nurse", 1, 1),
        ("B", 1, "kind nurse", 1, 1),
    ],
    "top_quotes_per_org": [
        (7, "A", 1, 1, 1, "very kind nurse", 0.75, POSITIVE_COMMENT),
        (7, "B", 1, 4, 1, "kind nurse", 1.0, POSITIVE_COMMENT),
        (8, "A", 1, 7, 4, "slow desk", 0.75, "slow desk"),
    ],
    "exclusion_usage": [("fine", 2, 1, 1, 1), ("unused", 1, 0, 0, 0)],
    "exclusion_suggestions": [("kind 😀", 1, 1), ("slow desk", 1, 2)],
    "threshold_sweep": [
        *(("A", pct, 7, 4, 1.0) for pct in range(5, 55, 5)),
        *(("A", pct, 4, 2, 4 / 7) for pct in range(55, 80, 5)),
        *(("A", pct, 1, 1, 1 / 7) for pct in range(80, 100, 5)),
        *(("B", pct, 2, 2, 1.0) for pct in range(5, 90, 5)),
        *(("B", pct, 1, 1, 0.5) for pct in (90, 95)),
    ],
    "theme_conflicts": [("A", "B", 1, 1, 1, 0, 0), ("B", "A", 1, 1, 0, 1, 0)],
    "evaluate_hits": [("A", 5, 1, 2, 1, 0.4, 1.0), ("B", 1, 1, 0, 0, 0.0, 0.0)],
    "tune_theme_thresholds": [("A", 95, 1, 1.0), ("B", 95, 1, 0.0)],
    "compare_model_versions": [
        ("A", 2, 1, 1, 0, 0, 1, 3, 1),
        ("B", 1, 0, 0, 0, 1, 0, 0, 0),
    ],
    "score_drift": [
        ("A", date(2024, 1, 1), 3, 0.75, None),
        ("A", date(2024, 2, 1), 4, 0.625, 1 / 3),
        ("B", date(2024, 1, 1), 1, 1.0, None),
        ("B", date(2024, 3, 1), 1, FLOAT32_THRESHOLD, None),
    ],
    "evaluate_neighbour_k": [
        *((k, "A", 2, 2, 1.0, None) for k in (1, 3, 5, 9, 15)),
        *((k, "B", 1, 1, 1.0, None) for k in (1, 3)),
        *((k, "B", 1, 0, 0.0, "A") for k in (5, 9, 15)),
    ],
    "list_run_inputs": [
        (f"{RAW}a-1/", "a-1", f"{RAW}a-1/Z.PQ", 0, 3),
        (f"{RAW}a-1/", "a-1", f"{RAW}a-1/a.csv", 1, 3),
        (f"{RAW}a-1/", "a-1", f"{RAW}a-1/b/c.parquet", 2, 3),
        (f"{RAW}a-12/", "a-12", None, None, 0),
    ],
    "unfinished_shards": [
        (f"{RAW}a-1/a.csv", "a-1", 1, "empty", 6),
        (f"{RAW}a-1/b/c.parquet", "a-1", 2, "missing", 0),
    ],
    "run_health_daily": [
        (date(2024, 1, 10), 2, 2, 0, 1, 16_200.0),
        (date(2024, 1, 11), 0, 0, 0, 0, None),
        (date(2024, 1, 12), 2, 1, 1, 0, None),
    ],
    "missed_run_gaps": [(7, date(2024, 1, 10), date(2024, 2, 19), 40, True, 1)],
    "scoring_delay": [(7, 3, 1, 2.0, 2.0), (8, 2, 2, 3.0, 5.0), (9, 1, 0, None, None)],
    "scoring_backlog": [
        (7, 2, 1, 1, 1, FEB.date()),
        (8, 2, 2, 0, 1, None),
        (9, 1, 1, 0, 0, None),
    ],
    "flatten_model_outputs": [
        (1, 0, 1, "A", *NURSE, 1.0, True),
        (2, 0, 1, "A", *NURSE, 0.5, True),
        (2, 1, 1, "A", *VERY, 0.75, True),
        (4, 0, 4, "B", *SLOW, FLOAT32_THRESHOLD, False),
    ],
    "realign_token_offsets": [
        (1, 0, 3, True),
        (2, 1, 3, False),
        (3, 4, 5, False),
        (4, 1, 3, False),
        (5, 0, 2, False),
        (6, 0, 1, False),
        (7, 0, 2, False),
        (8, 0, 2, False),
    ],
    "nest_hits_by_comment": [
        (
            1,
            POSITIVE_COMMENT,
            [
                (4, "B", *NURSE[:3]),
                (1, "A", POSITIVE_COMMENT[:16], 0, 16),
                (2, "A", *NURSE[:3]),
            ],
        ),
        (2, "kind 😀", [(5, "A", "kind 😀", 0, 6)]),
        (3, None, []),
        (4, "slow desk", [(7, "A", *DESK[:3]), (8, "A", *DESK[:3])]),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, worked_dir):
    def run_plan(name):
        return PLANS[name](spark, worked_dir).collect()

    with computed_ahead(
        {name: partial(run_plan, name) for name in EXPECTED}
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_tuned_thresholds_are_saved_for_the_next_run(spark, worked_dir, tmp_path):
    PLANS["tune_theme_thresholds"](spark, worked_dir, str(tmp_path))
    assert json.loads((tmp_path / "thresholds.json").read_text()) == {
        "A": 0.95,
        "B": 0.95,
    }


def test_report_accepts_materialized_spans(spark, worked_dir, tmp_path):
    processed_df = Warehouse(spark, worked_dir).finished_hits().filter("theme = 'B'")
    materialized_df = publish(processed_df, f"{tmp_path}/finished")
    report_df = PLANS["top_phrases_per_theme"](
        spark, worked_dir, finished=materialized_df
    )
    assert_same_rows(report_df, [("B", 1, "kind nurse", 1, 1)])


def test_reads_tables_from_catalog(spark):
    session = spark.newSession()
    for name in ("cleaned_comments", "comment_facts", "scored_log"):
        table(session, TABLES[name], name).selectExpr(
            "0 AS surplus", "*"
        ).createTempView(name)
    assert_same_rows(
        PLANS["scoring_backlog"](session, "catalog:"), EXPECTED["scoring_backlog"]
    )
    assert Warehouse(session, "catalog:").steps().classifier is None
