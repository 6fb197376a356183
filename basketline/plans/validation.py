"""Validate daily source files before loading. Invalid files do not fail these jobs."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.paths import DELIVERY
from basketline.operators.calendar import distinct_days
from basketline.scratch import materialize, scratch_area
from basketline.session import run_concurrently
from basketline.sources.files import FileTable
from basketline.sources.records import (
    QUOTE_FIELDS,
    any_unreadable,
    open_daily_files,
    quote_lines,
    read_records,
    with_header_layout,
)
from basketline.sources.tables import Partitioning, TableSpec
from basketline.sources.warehouse import Warehouse

FILE_REPORT = TableSpec(
    "source_file_report",
    "file_path STRING, dt DATE, status STRING, line_count BIGINT, malformed_lines BIGINT, unreadable_lines BIGINT",
    order=("file_path",),
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    "file_path STRING, line_no BIGINT, dt DATE, reason STRING, line_text STRING",
    Partitioning.DAY,
    order=("file_path", "line_no"),
)
ACCEPTED_LINES = TableSpec(
    "accepted_lines",
    "file_path STRING, line_no BIGINT, dt DATE, product_id BIGINT, category_id BIGINT, name STRING, price DOUBLE, "
    "change_date DATE",
    Partitioning.DAY,
    order=("file_path", "line_no"),
)


def build_file_report(source_files: DataFrame) -> DataFrame:
    """Return one row per file in a daily folder, with its first failed check (or ``ok``) and error counts by type."""
    files = FileTable(source_files)
    line_counts = (
        read_records(files, open_daily_files(files), QUOTE_FIELDS)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("line_count"),
            F.count("defect").alias("malformed_lines"),
            F.count_if(any_unreadable(QUOTE_FIELDS)).alias("unreadable_lines"),
        )
    )
    file_metadata = with_header_layout(
        files.open(DELIVERY.in_daily_folder()), QUOTE_FIELDS
    ).select(
        "file_path",
        DELIVERY.day().alias("dt"),
        "has_columns",
        F.substring("file_bytes", -1, 1).alias("last_byte"),
    )
    status = (
        F.when(DELIVERY.day_digits() == "", "bad_name")
        .when(F.col("dt").isNull(), "bad_date")
        .when(F.length("last_byte") == 0, "empty")
        .when(~F.col("has_columns"), "bad_header")
        .when(F.col("line_count").isNull(), "no_rows")
        .when(F.col("last_byte") != F.lit(b"\n"), "truncated")
        .otherwise("ok")
    )
    report = file_metadata.join(line_counts, "file_path", "left")
    return report.select(
        "file_path", "dt", status.alias("status"), *line_counts.columns[1:]
    ).fillna(0)


def validate_files(warehouse: Warehouse, source_files: DataFrame) -> DataFrame:
    """Write and return the :func:`build_file_report` result for ``source_files``."""
    warehouse.table(FILE_REPORT).replace(build_file_report(source_files))
    return warehouse.read(FILE_REPORT)


def validate_lines(warehouse: Warehouse, source_files: DataFrame) -> DataFrame:
    """Route each data line of the daily files to the accepted or rejected table, and return the rejected table.

    Only the day partitions covered by the files are overwritten.
    """
    files = FileTable(source_files)
    daily_files = open_daily_files(files)
    lines = quote_lines(files, daily_files, check_dates=True)
    store_lines(
        warehouse, lines, distinct_days(daily_files), ACCEPTED_LINES, REJECTED_LINES
    )
    return warehouse.read(REJECTED_LINES)


def store_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    days: Collection[date],
    accepted_spec: TableSpec,
    rejected_spec: TableSpec,
) -> None:
    """Split the parsed ``lines`` into accepted and rejected rows, and overwrite ``days`` in each table."""
    is_rejected = F.col("is_rejected")
    flagged = (
        lines.withColumnRenamed("position", "line_no")
        .withColumn("is_rejected", F.col("reason").isNotNull())
        .withColumn("line_text", F.when(is_rejected, F.col("line_text")))
    )
    with scratch_area(warehouse.spark):
        staged = materialize(flagged.drop("defect", "unreadable"), "is_rejected")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(accepted_spec).replace_days(
                staged.filter(~is_rejected), days
            ),
            lambda: warehouse.table(rejected_spec).replace_days(
                staged.filter(is_rejected), days
            ),
        )
