"""Merge corrected, withdrawn and new quotes into the stored daily prices."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import in_dates
from basketline.operators.amendments import apply_corrections
from basketline.operators.calendar import distinct_days
from basketline.operators.pricing import (
    daily_prices,
    daily_prices_with_attributes,
    quote_count,
)
from basketline.operators.sieve import bloom_filter_join
from basketline.plans.compute import stale_days
from basketline.scratch import materialize, scratch_area
from basketline.session import bounded_tasks, run_concurrently
from basketline.sources.inputs import SCHEMAS
from basketline.sources.tables import Partitioning, TableSpec
from basketline.sources.warehouse import DAILY_PRICES_BY_DAY, PRICE_INDEX, Warehouse

logger = logging.getLogger(__name__)

# Retains every correction received, so that a late-arriving older one cannot overwrite a newer one.
CORRECTION_LOG = TableSpec(
    "correction_log",
    SCHEMAS["quote_corrections"],
    Partitioning.DAY,
    dated_by="issued_at",
)
# The current quote count and uncorrected value of each price affected by corrections.
PRICE_REVISIONS = TableSpec(
    "price_revisions",
    "dt DATE, product_id BIGINT, quote_count BIGINT, previous_price DOUBLE",
    Partitioning.DAY,
)

_PRICE_KEYS = ["dt", "product_id"]


def store_uncorrected_prices(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Initialize the daily price table from the uncorrected quotes and clear the price revisions."""
    revisions_table = warehouse.table(PRICE_REVISIONS)
    revisions_table.replace(revisions_table.read_days([]))
    with bounded_tasks(warehouse.spark, quotes.count()):
        warehouse.table(DAILY_PRICES_BY_DAY).replace(
            daily_prices_with_attributes(quotes)
        )


def apply_logged_corrections(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Apply all logged corrections to ``quotes``. Jobs that rebuild stored prices use this to preserve corrections."""
    if warehouse.table(CORRECTION_LOG).version() is None:
        return quotes
    return apply_corrections(quotes, warehouse.read(CORRECTION_LOG))


def merge_corrections(
    warehouse: Warehouse, quotes: DataFrame, corrections: DataFrame
) -> list[date]:
    """Upsert or delete the daily prices affected by ``corrections``, leaving ``quotes`` unchanged.

    Affected prices are recomputed from their quotes and the full correction log, so the merge is idempotent
    and independent of order and batching. Returns the days whose index must be recomputed: all
    days if the base date is affected.
    """
    log_table = warehouse.table(CORRECTION_LOG)
    prices_table = warehouse.table(DAILY_PRICES_BY_DAY)
    log_table.update(
        lambda existing: existing.unionByName(corrections).distinct(),
        distinct_days(corrections, "issued_at"),
    )
    with bounded_tasks(warehouse.spark, quotes.count()), scratch_area(warehouse.spark):
        correction_log = materialize(log_table.read())
        affected_keys = materialize(
            _get_affected_price_keys(quotes, correction_log, corrections)
        )
        days = distinct_days(affected_keys)
        affected_day_quotes = quotes.filter(in_dates(F.col("dt"), days))
        candidate_quotes = affected_day_quotes.select(
            "quote_id", *_PRICE_KEYS, "category_id", "name", "price"
        )
        uncorrected = materialize(
            bloom_filter_join(candidate_quotes, affected_keys, _PRICE_KEYS, "left_semi")
        )
        corrected = materialize(
            apply_corrections(uncorrected, correction_log).join(
                affected_keys, _PRICE_KEYS, "left_semi"
            )
        )
        uncorrected_prices = daily_prices(uncorrected).withColumnRenamed(
            "price", "previous_price"
        )
        revisions = (
            daily_prices(corrected, quote_count())
            .drop("price")
            .join(uncorrected_prices, _PRICE_KEYS, "left")
        )

        def replace_affected_rows(updates: DataFrame, spec: TableSpec) -> None:
            table = warehouse.table(spec)
            table.update(
                lambda existing: bloom_filter_join(
                    existing, affected_keys, _PRICE_KEYS, "left_anti"
                ).unionByName(updates),
                days,
            )

        run_concurrently(
            warehouse.spark,
            lambda: replace_affected_rows(
                daily_prices_with_attributes(corrected), DAILY_PRICES_BY_DAY
            ),
            lambda: replace_affected_rows(revisions, PRICE_REVISIONS),
        )

    if days and _affects_base_date(warehouse, days[0]):
        days = sorted({*days, *distinct_days(prices_table.read())})
    logger.info(
        "corrections merged; the index of %d days needs computing again", len(days)
    )
    return days


def get_revised_prices(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Return every stored daily price with its ``quote_count`` and its uncorrected value as ``previous_price``."""
    revisions = warehouse.read(PRICE_REVISIONS)
    counts = daily_prices(quotes, quote_count()).select(
        *_PRICE_KEYS, F.col("quote_count").alias("delivered_count")
    )
    is_revised = F.col("quote_count").isNotNull()
    return (
        warehouse.read(DAILY_PRICES_BY_DAY)
        .join(counts, _PRICE_KEYS, "left")
        .join(revisions, _PRICE_KEYS, "left")
        .select(
            *_PRICE_KEYS,
            "price",
            F.coalesce("quote_count", "delivered_count").alias("quote_count"),
            F.when(is_revised, F.col("previous_price"))
            .otherwise(F.col("price"))
            .alias("previous_price"),
        )
    )


def _affects_base_date(warehouse: Warehouse, first_affected_date: date) -> bool:
    """Check whether the base date is affected. If no index is stored, the earliest day is treated as the base date."""
    if warehouse.table(PRICE_INDEX).version() is not None:
        return stale_days(warehouse) is None
    return first_affected_date <= (
        warehouse.table(DAILY_PRICES_BY_DAY).first_day() or first_affected_date
    )


def _get_affected_price_keys(
    quotes: DataFrame, correction_log: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return every ``(dt, product_id)`` key a newly corrected quote has had, originally or in a logged correction."""
    corrected_ids = corrections.select("quote_id").distinct()
    quote_keys = quotes.select("quote_id", *_PRICE_KEYS).unionByName(
        correction_log.filter(~F.col("withdrawn")).select("quote_id", *_PRICE_KEYS)
    )
    return (
        bloom_filter_join(quote_keys, corrected_ids, ["quote_id"], "left_semi")
        .select(*_PRICE_KEYS)
        .dropna()
        .distinct()
    )
