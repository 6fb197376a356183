"""Spark session creation, temporary config overrides and concurrent job execution."""

import math
import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run the same plans for every batch. These two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Without its native library, Hadoop spawns a process for every local file it creates. vfork reduces that overhead.
_LOCAL_LINUX_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork"
}

# Target number of job input rows per shuffle partition.
TASK_ROWS = 500_000

# Prices and quotes take 10 to 30 times their compressed size in memory, so Spark's default partition sizes cause spills.
_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@dataclass
class _ConfigOverride:
    """A reference-counted config override. ``previous`` is restored when ``users`` drops to zero."""

    value: str
    previous: str | None
    users: int = 0


_overrides: dict[tuple[SparkSession, str], _ConfigOverride] = {}
_overrides_changed = threading.Condition()
_bounded_session: ContextVar[SparkSession | None] = ContextVar(
    "bounded_session", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("basketline")
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local") and sys.platform == "linux":
            builder = builder.config(map=_LOCAL_LINUX_SETTINGS)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit.

    Threads share a session's settings, so entering the block waits until conflicting overrides are released.
    """

    def has_no_conflicts() -> bool:
        return all(
            _overrides[spark, key].value == settings[key]
            for key in settings
            if (spark, key) in _overrides
        )

    with _overrides_changed:
        _overrides_changed.wait_for(has_no_conflicts)
        for key, value in settings.items():
            if (spark, key) not in _overrides:
                _overrides[spark, key] = _ConfigOverride(
                    value, spark.conf.get(key, None)
                )
                spark.conf.set(key, value)
            _overrides[spark, key].users += 1
    try:
        yield
    finally:
        with _overrides_changed:
            for key in settings:
                _release_override(spark, key)
            _overrides_changed.notify_all()


def _release_override(spark: SparkSession, key: str) -> None:
    override = _overrides[spark, key]
    override.users -= 1
    if override.users == 0:
        del _overrides[spark, key]
        if override.previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, override.previous)


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Limit partition sizes, scale the shuffle partition count with ``row_count``, and compress Parquet with zstd.

    Sizes and a codec set explicitly on the session take precedence. Nested calls for the same session are no-ops.
    """
    if _bounded_session.get() is spark:
        yield
        return
    with _overrides_changed:
        settings = {
            key: value
            for key, value in _TASK_SETTINGS.items()
            if _get_original_setting(spark, key) is None
        }
        partitions = _get_original_setting(
            spark, _PARTITIONS_SETTING
        ) or spark.conf.get("spark.sql.shuffle.partitions")
    if row_count > int(partitions) * TASK_ROWS:
        settings[_PARTITIONS_SETTING] = str(math.ceil(row_count / TASK_ROWS))
    token = _bounded_session.set(spark)
    try:
        with session_settings(spark, settings):
            yield
    finally:
        _bounded_session.reset(token)


def _get_original_setting(spark: SparkSession, key: str) -> str | None:
    """Return the session's value for ``key``, ignoring :func:`session_settings` overrides, or ``None`` if unset."""
    return (
        _overrides[spark, key].previous
        if (spark, key) in _overrides
        else spark.conf.get(key, None)
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core. Spark's default, one task per folder, is slow for daily folders."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def parallelize_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Parallelize even small writes across cores, because each output partition has a fixed overhead."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs to make use of idle cores.

    Wait for all steps to finish, then return their results or raise the first error, in argument order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
