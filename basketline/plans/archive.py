"""Copy delivered files, unchanged, into the date-partitioned raw archive."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.paths import (
    CATEGORY_FILE,
    PRODUCT_FILE,
    archive_key,
    feed_name,
)
from basketline.operators.groups import broadcast_if_small
from basketline.plans.notices import warn_about
from basketline.scratch import materialize
from basketline.sources.objects import with_stored_size, write_objects
from basketline.sources.records import first_files

logger = logging.getLogger(__name__)

# Maximum number of paths pushed down as a scan filter, so that a daily run opens only the new files.
_MAX_LISTED_PATHS = 1000


@dataclass(frozen=True)
class ArchiveReport:
    """Summary of an archive run. ``files`` has ``file_path``, ``object_key``, ``size_bytes`` and ``status``."""

    files: DataFrame
    copied: int
    skipped: int


def build_sync_plan(
    files: DataFrame,
    root: str,
    inventory: DataFrame | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Determine which files need copying, based on path and size alone.

    ``status`` is ``ignored`` for a path that maps to no archive key, ``deferred`` for daily
    files beyond the first ``limit``, ``skip`` if the object exists with the same size, otherwise ``ok``.
    ``inventory`` lists objects known to be archived; objects found under ``root`` take precedence.
    """
    size = (
        F.col("size_bytes")
        if "size_bytes" in files.columns
        else F.length("file_bytes").cast("bigint")
    )
    file_metadata = files.select(
        "file_path", archive_key().alias("object_key"), size.alias("size_bytes")
    )
    is_daily = F.col("object_key").contains("/raw/daily_price/")
    is_deferred = is_daily & ~first_files(file_metadata, is_daily, limit)

    file_sizes = with_stored_size(file_metadata, root)
    if inventory is not None:
        inventory_sizes = inventory.select(
            "object_key", F.col("size_bytes").alias("listed_bytes")
        )
        file_sizes = file_sizes.join(inventory_sizes, "object_key", "left").withColumn(
            "stored_bytes", F.coalesce("stored_bytes", "listed_bytes")
        )
    status = (
        F.when(F.col("object_key").isNull(), "ignored")
        .when(is_deferred, "deferred")
        .when(F.col("stored_bytes") == F.col("size_bytes"), "skip")
        .otherwise("ok")
    )
    return file_sizes.select(
        "file_path", "object_key", "size_bytes", status.alias("status")
    )


def archive_files(
    files: DataFrame,
    root: str,
    inventory: DataFrame | None = None,
    limit: int | None = None,
) -> ArchiveReport:
    """Copy only the ``files`` that :func:`build_sync_plan` finds missing from the archive or different in size."""
    plan = materialize(build_sync_plan(files, root, inventory, limit))
    status_counts = dict(plan.groupBy("status").count().collect())
    warn_about(
        logger,
        "files with unexpected names were ignored",
        plan.filter("status = 'ignored'").select("file_path"),
    )
    warn_about(
        logger,
        "dimension files were not delivered",
        _find_missing_dimension_files(plan),
    )

    pending = plan.filter("status = 'ok'").select("file_path")
    pending_count = status_counts.get("ok", 0)
    if pending_count <= _MAX_LISTED_PATHS:
        files_to_copy = files.filter(
            F.col("file_path").isin([path for (path,) in pending.collect()])
        )
    else:
        files_to_copy = files.join(
            broadcast_if_small(pending, pending_count), "file_path", "left_semi"
        )
    report = ArchiveReport(
        plan,
        write_objects(files_to_copy.withColumn("object_key", archive_key()), root),
        status_counts.get("skip", 0),
    )
    logger.info("archive: copied %d files, skipped %d", report.copied, report.skipped)
    return report


def _find_missing_dimension_files(plan: DataFrame) -> DataFrame:
    """Return the missing dimension files. Each feed needs a product file, and at least one the shared category file."""
    feed, path = F.col("feed"), F.col("file_path")
    archivable = plan.filter(F.col("object_key").isNotNull()).withColumn(
        "feed", feed_name()
    )

    def is_missing(name: str) -> Column:
        return (F.count_if(path == F.concat(feed, F.lit(f"/{name}"))) == 0).alias(
            "is_absent"
        )

    products = archivable.groupBy(
        F.concat(feed, F.lit(f"/{PRODUCT_FILE}")).alias("name")
    ).agg(is_missing(PRODUCT_FILE))
    categories = archivable.agg(
        F.lit(CATEGORY_FILE).alias("name"), is_missing(CATEGORY_FILE)
    )
    return products.unionByName(categories).filter("is_absent")
