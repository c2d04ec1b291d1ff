"""Scratch space on shared cluster storage for staging intermediate tables.

Intermediate results that are read more than once are materialized as Parquet. Unlike cached
blocks, they survive executor loss, downstream reads benefit from column pruning, and Spark has
accurate size statistics when it plans the next join.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from spanloom.runtime.filesystem import OwnedFolder

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_transient_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "transient_folder", default=None
)


@cache
def _local_mode_folder() -> tempfile.TemporaryDirectory:
    folder = tempfile.TemporaryDirectory(prefix="spanloom-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`; only local mode may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_mode_folder().name


def application_folder(spark: SparkSession) -> OwnedFolder:
    """Return this application's subfolder of the shared folder. It is deleted on exit."""
    shared_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = OwnedFolder(spark, shared_dir, "spanloom")
        _application_folders[cache_key].remove_at_exit()
    return _application_folders[cache_key]


def _current_folder(spark: SparkSession) -> OwnedFolder:
    return _transient_folder.get() or application_folder(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path, valid until the application or enclosing `transient_scratch` exits."""
    return f"{_current_folder(spark).path}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _use_transient_folder(folder: OwnedFolder) -> Iterator[None]:
    token = _transient_folder.set(folder)
    try:
        yield
    finally:
        _transient_folder.reset(token)


@contextmanager
def transient_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the `with` block on exit, to limit scratch usage in long jobs."""
    folder = OwnedFolder(spark, application_folder(spark).path, "step")
    try:
        with _use_transient_folder(folder):
            yield
    finally:
        folder.remove()


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` as Parquet in scratch space and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_and_count(
    rows: DataFrame, name: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like `stage`, but also count the rows matching `condition` in the same pass."""
    observation = Observation()
    staged = stage(
        rows.observe(observation, count_if(expr(condition)).alias("rows")), name
    )
    return staged, observation.get["rows"]


class LoopState:
    """The staged state of an iterative computation. Only the latest version is retained."""

    def __init__(self, name: str):
        self._name = name
        self._folder: OwnedFolder | None = None

    def advance(
        self, rows: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Run `stage_and_count`, then delete the previous version, which `rows` may read from."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = OwnedFolder(spark, _current_folder(spark).path, "pass")
        with _use_transient_folder(self._folder):
            result = stage_and_count(rows, self._name, condition)
        if previous_folder:
            previous_folder.remove()
        return result
