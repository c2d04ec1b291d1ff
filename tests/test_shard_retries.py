"""Test claims (lease-based locks) and retries of interrupted shard runs. Failures are simulated."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from spanloom.runtime import filesystem
from spanloom.runtime.claims import ClaimError, claimed
from spanloom.sources.tables import SCHEMAS
from tests.support import arrow_table

SCHEMA = SCHEMAS["cleaned_comments"]


def write_comments(path, *texts):
    pq.write_table(arrow_table(enumerate(texts), SCHEMA), path, row_group_size=1)


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    barrier = threading.Barrier(8, timeout=60)

    def try_acquire(_):
        barrier.wait()
        try:
            with claimed(spark, str(tmp_path)) as claim:
                barrier.wait()
                return claim.attempt
        except ClaimError:
            barrier.wait()
            return 0

    with ThreadPoolExecutor(8) as pool:
        for attempt in range(1, 7):
            assert sorted(pool.map(try_acquire, range(8))) == [0] * 7 + [attempt]


def test_claim_is_superseded_only_after_its_lease_expires(spark, tmp_path):
    assert filesystem.create_if_absent(spark, f"{tmp_path}/1.claim")
    with pytest.raises(ClaimError), claimed(spark, str(tmp_path)):
        pass
    with claimed(spark, str(tmp_path), lease_seconds=0) as second_claim:
        time.sleep(2.5)
        assert second_claim.is_held(lease_seconds=2)
        with claimed(spark, str(tmp_path), lease_seconds=0) as third_claim:
            third_claim.confirm()
            with pytest.raises(ClaimError, match="superseded"):
                second_claim.confirm()
