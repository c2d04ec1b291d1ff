"""Test that concurrent writers to a lake or table are rejected, wait, or abort once superseded."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from spanloom.plans.runs.incremental import resume_stopped_runs, score_new_comments
from spanloom.plans.runs.new_themes import add_theme_model
from spanloom.plans.runs.score_once import serve_requests_once
from spanloom.plans.runs.upkeep import merge_retrained_spans, upsert_log_batches
from spanloom.runtime.claims import ClaimError, claimed
from spanloom.sources.stores import LayeredTable
from tests.support import at


def upsert_no_batches(spark, _, path):
    return upsert_log_batches(spark, [], path)


@pytest.mark.parametrize(
    "job, claims",
    [
        (serve_requests_once, "claims/batch"),
        (score_new_comments, "done/_claims"),
        (resume_stopped_runs, "done/_claims"),
        (merge_retrained_spans, "_claims"),
        (add_theme_model, "_claims"),
        (upsert_no_batches, "_claims"),
    ],
)
def test_concurrent_writer_is_rejected_before_writing(
    spark, awkward_dir, tmp_path, job, claims
):
    with claimed(spark, f"{tmp_path}/{claims}"), pytest.raises(
        ClaimError, match="at work"
    ):
        job(spark, awkward_dir, str(tmp_path))
    assert {path.parent for path in tmp_path.rglob("*") if path.is_file()} == {
        tmp_path / claims
    }


def test_waiting_attempt_acquires_claim_after_release_or_times_out(spark, tmp_path):
    def acquire_claim(wait_seconds):
        with claimed(spark, str(tmp_path), wait_seconds=wait_seconds) as claim:
            return claim.attempt

    with ThreadPoolExecutor() as pool:
        with claimed(spark, str(tmp_path)):
            future = pool.submit(acquire_claim, 60)
            with pytest.raises(ClaimError):
                acquire_claim(0.5)
            assert not future.done()
        assert future.result() == 2
