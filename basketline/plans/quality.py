"""Quarantine abnormal prices for review and record daily data quality metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import date_range, in_date_range
from basketline.operators.calendar import date_bounds, explode_date_range
from basketline.operators.pricing import (
    daily_prices,
    daily_prices_with_attributes,
    first_category,
    quote_count,
)
from basketline.operators.screening import flag_abnormal
from basketline.operators.sieve import bloom_filter_join
from basketline.plans.corrections import apply_logged_corrections
from basketline.plans.price_history import HistoryTables, PriceHistory
from basketline.scratch import materialize, scratch_area
from basketline.session import bounded_tasks
from basketline.sources.tables import Partitioning, TableSpec
from basketline.sources.warehouse import DAILY_PRICES, Warehouse

ABNORMAL_PRICES = TableSpec(
    "abnormal_prices",
    "dt DATE, product_id BIGINT, category_id BIGINT, name STRING, price DOUBLE, is_jump BOOLEAN, is_outlier BOOLEAN",
    Partitioning.MONTH,
    order=DAILY_PRICES.order,
)
QUALITY_METRICS = TableSpec(
    "quality_metrics",
    "dt DATE, input_rows BIGINT, platform_count BIGINT, valid_rows BIGINT, priced_products BIGINT, "
    "abnormal_prices BIGINT, filled_prices BIGINT",
    Partitioning.MONTH,
    order=("dt",),
)
# Price history used for the metrics. Unlike the daily run's history, it includes quotes with a negative volume.
METRICS_HISTORY = HistoryTables.named("quality")


def quarantine(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Split prices into normal and abnormal, overwrite the daily and abnormal tables, and return the abnormal rows."""
    join_keys = ["dt", "product_id"]
    with bounded_tasks(warehouse.spark, quotes.count()), scratch_area(warehouse.spark):
        prices = materialize(
            daily_prices_with_attributes(apply_logged_corrections(warehouse, quotes))
        )
        # The name column dominates the data size, and neither the jump nor the outlier check needs it.
        flagged = flag_abnormal(prices.drop("name"))
        abnormal = materialize(
            flagged.filter("is_abnormal").select(*join_keys, "is_jump", "is_outlier")
        )
        warehouse.table(ABNORMAL_PRICES).replace(
            bloom_filter_join(prices, abnormal, join_keys)
        )
        warehouse.table(DAILY_PRICES).replace(
            bloom_filter_join(prices, abnormal, join_keys, "left_anti")
        )
    return warehouse.read(ABNORMAL_PRICES)


def record_quality(
    warehouse: Warehouse,
    quotes: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write quality metrics from ``start`` to ``end``, defaulting to the date range of ``quotes``.

    Jumps and gaps are detected against the price history from earlier runs, so a single day can be
    added or reprocessed using only its own quotes. Returns the full metrics table.
    """
    quotes = quotes.filter(in_date_range(F.col("dt"), start, end))
    with scratch_area(warehouse.spark):
        platform_count = F.count_distinct("platform").alias("platform_count")
        input_counts = materialize(
            quotes.groupBy("dt").agg(F.count("*").alias("input_rows"), platform_count)
        )
        bounds = list(filter(None, (start, end, *date_bounds(input_counts).first())))
        if bounds:
            _record_daily_metrics(
                warehouse, quotes, input_counts, min(bounds), max(bounds)
            )
    return warehouse.read(QUALITY_METRICS)


def _record_daily_metrics(
    warehouse: Warehouse,
    quotes: DataFrame,
    input_counts: DataFrame,
    start: date,
    end: date,
) -> None:
    """Upsert daily metrics. Unpriced days just before ``start`` are backfilled too, keeping their input counts."""
    history = PriceHistory(warehouse, METRICS_HISTORY)
    prices = daily_prices(quotes, first_category(), quote_count()).withColumn(
        "sales_volume", F.lit(0)
    )
    update_start, price_counts = history.add(prices, start, end)
    calendar = explode_date_range(
        warehouse.spark.range(1), F.lit(update_start), F.lit(end)
    ).select("dt")

    def merge_metrics(existing: DataFrame) -> DataFrame:
        all_input_counts = (
            existing.filter(F.col("dt") < start)
            .select(input_counts.columns)
            .unionByName(input_counts)
        )
        return (
            calendar.join(all_input_counts, "dt", "left")
            .join(price_counts, "dt", "left")
            .fillna(0)
        )

    warehouse.table(QUALITY_METRICS).update(
        merge_metrics, date_range(update_start, end)
    )
