"""SparkSession defaults for the CLI and tests. The library works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock, RLock

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has min/max statistics, so filters on load time skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Bars compress to a few bytes but are expensive to process, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One daily run generates several hundred classes; with the default of 100 they are compiled repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column operation costs milliseconds per operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_LOCK = RLock()

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = Lock()
# Per-session stack of previous config values, one for each active ``freeing_shuffle_files`` block.
_shuffle_cleanup_state: dict[SparkSession, list[str]] = {}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and cluster sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("candlewick")
        .config(map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value within a ``with`` block and restore it on exit."""
    with _CONF_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files on completion instead of at a later garbage collection.

    Unlike ``temporary_setting``, this does not hold a lock for the whole block, so threads can run concurrently.
    """
    with _SHUFFLE_CLEANUP_LOCK:
        _shuffle_cleanup_state.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _SHUFFLE_CLEANUP_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _shuffle_cleanup_state[spark].pop())
            if not _shuffle_cleanup_state[spark]:
                del _shuffle_cleanup_state[spark]
