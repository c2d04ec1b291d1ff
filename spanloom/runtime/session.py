"""SparkSession creation and temporary config overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Maps (session, setting) to the original value, followed by the active overrides in entry order.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("spanloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token = object()
    with _settings_lock:
        original_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        values = _active_overrides.setdefault((spark, name), {None: original_value})
        values[token] = value
    try:
        yield
    finally:
        with _settings_lock:
            del values[token]
            if len(values) == 1:
                del _active_overrides[spark, name]
            if (latest := next(reversed(values.values()))) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, latest)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a `with` block and restore the previous values on exit.

    Blocks in different threads may overlap. The most recent active override applies to all of them,
    and the original value is restored after the last block exits, regardless of exit order.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """List many small paths with one task per core, instead of the default of one per path."""
    n_tasks = str(spark.sparkContext.defaultParallelism)
    return overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
    )
