"""Next-day batch job: ingest and clean delivered files, compute daily prices and update the fixed-weight indices."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import in_date_range
from basketline.functions.paths import CATEGORY_FILE, DELIVERY, PRODUCT_FILE
from basketline.operators.basket import as_base_prices, build_basket, sku_weights
from basketline.operators.calendar import distinct_days
from basketline.operators.fixed_weight import index_per_level
from basketline.operators.pricing import daily_prices_with_attributes
from basketline.plans.compute import dimension_versions
from basketline.plans.daily_index import DailyIndex
from basketline.plans.gate import GateOutcome
from basketline.plans.load import bad_headers, load_warehouse
from basketline.plans.notices import warn_about
from basketline.plans.validation import ACCEPTED_LINES, REJECTED_LINES, store_lines
from basketline.scratch import materialize, scratch_area
from basketline.sources.files import FileTable
from basketline.sources.records import QUOTE_FIELDS, open_daily_files, quote_lines
from basketline.sources.tables import Partitioning, TableSpec
from basketline.sources.warehouse import (
    DAILY_PRICES_BY_DAY,
    DIM_CATEGORY,
    DIM_PRODUCT,
    Warehouse,
)

logger = logging.getLogger(__name__)

RAW_DAILY_FILES = TableSpec(
    "raw_daily_files", "file_path STRING, file_bytes BINARY, dt DATE", Partitioning.DAY
)
RAW_DIMENSION_FILES = TableSpec(
    "raw_dimension_files", "file_path STRING, file_bytes BINARY"
)
USABLE_LINES = replace(ACCEPTED_LINES, name="usable_lines")
SKIPPED_LINES = replace(REJECTED_LINES, name="skipped_lines")
FILE_INDEX = DailyIndex(
    "file_index",
    DAILY_PRICES_BY_DAY,
    values=("index_value",),
    counts=("input_files", "input_lines", "valid_lines"),
)


def run_daily_files(
    warehouse: Warehouse,
    delivered_files: DataFrame,
    start: date | None = None,
    end: date | None = None,
    base_date: date | None = None,
    report_to: str | None = None,
) -> GateOutcome:
    """Ingest the delivered dimension files and the daily files from ``start`` to ``end`` (all dates by default).

    Files are stored byte for byte and upserted by path. Prices are recomputed only for days with a new
    or changed file, each from all its stored files, so a late-arriving file needs no full reload. The base
    date is the first day with prices until a run sets ``base_date``, which then persists across runs.
    """
    if base_date is not None:
        FILE_INDEX.name_base(warehouse, base_date)
    raw_table = warehouse.table(RAW_DAILY_FILES)
    with scratch_area(warehouse.spark):
        _store_raw_files(warehouse, delivered_files, start, end)
        days = raw_table.changed_days(USABLE_LINES.name)
        days = (
            list(map(date.fromisoformat, raw_table.partitions()))
            if days is None
            else days
        )
        if days:
            _rebuild_daily_prices(warehouse, FileTable(raw_table.read_days(days)), days)
        _load_dimensions(warehouse)
        FILE_INDEX.update(
            warehouse,
            lambda *prices: _compute_index_levels(warehouse, *prices),
            dimension_versions(warehouse),
        )
        FILE_INDEX.record(warehouse, days, _compute_daily_counts(warehouse, days))
    raw_table.caught_up(USABLE_LINES.name)
    return FILE_INDEX.publish(warehouse, report_to)


def _store_raw_files(
    warehouse: Warehouse,
    delivered_files: DataFrame,
    start: date | None,
    end: date | None,
) -> None:
    files = delivered_files.select(
        "file_path", "file_bytes", DELIVERY.day().alias("dt")
    )
    is_dimension = DELIVERY.is_dimension(CATEGORY_FILE) | DELIVERY.is_dimension(
        PRODUCT_FILE
    )
    warn_about(
        logger,
        "files with unexpected names were skipped",
        files.filter(~is_dimension & F.isnull("dt")),
    )
    daily_files = files.filter(
        F.isnotnull("dt") & in_date_range(F.col("dt"), start, end)
    )
    _upsert_files(warehouse, RAW_DAILY_FILES, daily_files, distinct_days(daily_files))
    _upsert_files(
        warehouse, RAW_DIMENSION_FILES, files.filter(is_dimension).drop("dt"), None
    )


def _upsert_files(
    warehouse: Warehouse, spec: TableSpec, files: DataFrame, days: list[date] | None
) -> None:
    """Upsert new or changed ``files`` into the table, keyed by ``file_path``."""
    table = warehouse.table(spec)
    stored_fingerprints = materialize(
        table.read_days(days).select(_file_fingerprint().alias("kept"))
    )
    updates = materialize(
        files.join(
            stored_fingerprints, _file_fingerprint() == F.col("kept"), "left_anti"
        )
    )
    if not updates.isEmpty():
        table.update(
            lambda existing: existing.join(
                updates.select("file_path"), "file_path", "left_anti"
            ).unionByName(updates),
            None if days is None else distinct_days(updates),
        )


def _file_fingerprint() -> Column:
    return F.concat(F.sha2("file_bytes", 256), "file_path")


def _rebuild_daily_prices(
    warehouse: Warehouse, files: FileTable, days: list[date]
) -> None:
    opened_files = open_daily_files(files)
    store_lines(
        warehouse, quote_lines(files, opened_files), days, USABLE_LINES, SKIPPED_LINES
    )
    warn_about(
        logger,
        "files that lack a column were skipped",
        bad_headers(opened_files, QUOTE_FIELDS),
    )
    warn_about(
        logger,
        "lines of files were skipped",
        warehouse.table(SKIPPED_LINES).read_days(days),
    )
    prices = daily_prices_with_attributes(
        warehouse.table(USABLE_LINES).read_days(days),
        order=F.struct("file_path", "line_no"),
    )
    warehouse.table(DAILY_PRICES_BY_DAY).replace_days(prices, days)


def _load_dimensions(warehouse: Warehouse) -> None:
    raw_table = warehouse.table(RAW_DIMENSION_FILES)
    if raw_table.changed_days(DIM_PRODUCT.name) is None:
        warehouse.create_tables([DAILY_PRICES_BY_DAY])
        load_warehouse(warehouse, FileTable(raw_table.read()), dimensions_only=True)
        raw_table.caught_up(DIM_PRODUCT.name)


def _compute_index_levels(
    warehouse: Warehouse, prices: DataFrame, base_prices: DataFrame
) -> DataFrame:
    categories = warehouse.read(DIM_CATEGORY)
    basket = build_basket(
        as_base_prices(base_prices),
        sku_weights(warehouse.read(DIM_PRODUCT), categories),
        "top_category_id",
    )
    return index_per_level(prices.drop("category_id"), materialize(basket), categories)


def _compute_daily_counts(warehouse: Warehouse, days: list[date]) -> DataFrame:
    """Count files and lines per day. ``input_lines`` only covers files with a valid header."""
    file_counts, valid_counts, skipped_counts = (
        warehouse.table(spec)
        .read_days(days)
        .groupBy("dt")
        .agg(F.count("*").alias(name))
        for spec, name in (
            (RAW_DAILY_FILES, "input_files"),
            (USABLE_LINES, "valid_lines"),
            (SKIPPED_LINES, "skipped"),
        )
    )
    counts = (
        file_counts.join(valid_counts, "dt", "left")
        .join(skipped_counts, "dt", "left")
        .fillna(0)
    )
    return counts.withColumn("input_lines", F.col("valid_lines") + F.col("skipped"))
