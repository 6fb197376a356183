"""Scratch storage shared by all executors, for intermediate tables and trial runs."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from basketline.filesystem import TemporaryFolder, join_uri

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folders: dict[tuple[SparkSession, str], TemporaryFolder] = {}
_folders_lock = threading.Lock()
_current_area: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_area", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the system temp folder in local mode only."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that lasts as long as the enclosing :func:`scratch_area`, or else the application."""
    folder = _current_area.get() or _get_session_folder(spark)
    return join_uri(folder.uri, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_area(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. DataFrames that read them become invalid."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _current_area.set(folder)
    try:
        yield
    finally:
        _current_area.reset(token)
        folder.remove()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and return a DataFrame that reads it.

    Use this for expensive results that are read several times. Unlike a cache, the table survives
    executor loss, supports column pruning, and gives the join planner accurate size statistics.
    ``partition_by`` should be a low-cardinality column; filters on it benefit from partition pruning.
    """
    return _write_and_read_back(
        rows, new_scratch_path(rows.sparkSession, "table"), partition_by
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse inside the block and unpersist on exit.

    Unlike :func:`materialize`, this preserves partitioning. Cached partitions are recomputed
    after executor loss, so the block must not modify the source tables of ``rows``.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, "table")
    with scratch_area(spark):
        return _write_and_read_back(build_fn(), path)


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_session_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = get_shared_folder(spark)
    with _folders_lock:
        if (spark, shared_folder) not in _folders:
            _folders[spark, shared_folder] = TemporaryFolder(spark, shared_folder)
        return _folders[spark, shared_folder]
