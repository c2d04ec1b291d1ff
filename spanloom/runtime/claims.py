"""Lease-based file locks (claims) for mutual exclusion between applications.

Attempts are numbered. Attempt n is owned by the process that atomically creates `<n>.claim`. This
is only tried after attempt n - 1 has been released or its lease has expired without a heartbeat.
Files are never deleted, so an attempt can always detect that it has been superseded. Stored
tables, journals and run folders check this with `confirm_claims` before each write.
"""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from spanloom.runtime import filesystem

logger = logging.getLogger(__name__)

LEASE_SECONDS = 300.0
_HEARTBEATS_PER_LEASE = 10
_FIRST_PAUSE_SECONDS = 0.1
_LONGEST_PAUSE_SECONDS = 5.0


class ClaimError(RuntimeError):
    """Raised when another attempt holds the claim."""


@dataclass(frozen=True)
class Claim:
    spark: SparkSession
    folder: str
    attempt: int

    def file(self, extension: str) -> str:
        return f"{self.folder}/{self.attempt}.{extension}"

    def next(self) -> "Claim":
        return Claim(self.spark, self.folder, self.attempt + 1)

    def is_held(self, lease_seconds: float) -> bool:
        if filesystem.exists(self.spark, self.file("released")):
            return False
        mtimes = (
            filesystem.modified_at(self.spark, self.file(ext))
            for ext in ("claim", "alive")
        )
        return time.time() - max(mtime or 0 for mtime in mtimes) < lease_seconds

    def confirm(self) -> None:
        """Raise ClaimError if a later attempt has taken over. Call this before every write."""
        if filesystem.exists(self.spark, self.next().file("claim")):
            raise ClaimError(f"Attempt {self.attempt} was superseded in {self.folder}")


_held_claims: ContextVar[tuple[Claim, ...]] = ContextVar("held_claims", default=())


def confirm_claims() -> None:
    """Raise ClaimError if the claim of any enclosing `claimed` block has been superseded."""
    for claim in _held_claims.get():
        claim.confirm()


def _acquire_claim(
    spark: SparkSession, folder: str, lease_seconds: float, wait_seconds: float
) -> Claim:
    deadline = time.monotonic() + wait_seconds
    backoff = _FIRST_PAUSE_SECONDS
    while True:
        attempt = filesystem.count_numbered(
            spark, lambda n: Claim(spark, folder, n).file("claim")
        )
        latest = Claim(spark, folder, attempt)
        is_available = not latest.is_held(lease_seconds)
        if is_available and filesystem.create_if_absent(
            spark, latest.next().file("claim")
        ):
            return latest.next()
        if (remaining := deadline - time.monotonic()) <= 0:
            raise ClaimError(f"Another attempt is at work; see {folder}")
        if backoff == _FIRST_PAUSE_SECONDS:
            logger.warning(
                "Waiting up to %.0f s for the attempt in %s", wait_seconds, folder
            )
        time.sleep(min(backoff, remaining))
        backoff = min(2 * backoff, _LONGEST_PAUSE_SECONDS)


def _keep_alive(claim: Claim, lease_seconds: float, done: threading.Event) -> None:
    while not done.wait(max(lease_seconds / _HEARTBEATS_PER_LEASE, 0.1)):
        try:
            filesystem.write_text(claim.spark, claim.file("alive"), "")
        except Py4JError as error:
            logger.warning("Could not renew %s: %s", claim.file("claim"), error)


@contextmanager
def claimed(
    spark: SparkSession,
    folder: str,
    lease_seconds: float = LEASE_SECONDS,
    wait_seconds: float = 0,
) -> Iterator[Claim]:
    """Acquire the claim as the next attempt (numbered from 1) and hold it for a `with` block.

    The claim is released on exit, even on error. A killed process holds it until `lease_seconds`
    elapse. If another attempt holds the claim, wait up to `wait_seconds`, then raise ClaimError.
    """
    claim = _acquire_claim(spark, folder, lease_seconds, wait_seconds)
    done = threading.Event()
    heartbeat = threading.Thread(
        target=_keep_alive, args=(claim, lease_seconds, done), daemon=True
    )
    heartbeat.start()
    token = _held_claims.set((*_held_claims.get(), claim))
    try:
        yield claim
    finally:
        _held_claims.reset(token)
        done.set()
        heartbeat.join()
        filesystem.write_text(spark, claim.file("released"), "")
