"""Queries that backfill the streaming jobs by replaying the stored input tables in batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketline.plans.compute import store_dimensions
from basketline.queries.dataset import Dataset, create_temp_warehouse
from basketline.queries.shared_sql import SHARED_CTES, geometric_mean_sql
from basketline.sources.tables import TableSpec
from basketline.sources.warehouse import PRICE_INDEX
from basketline.streaming import audit, feed, ingest, offers, prices
from basketline.streaming.runner import replay

_PRICE_COLUMNS = ("quote_id", "dt", "product_id", "category_id", "price")
_OFFER_COLUMNS = ("quote_id", "product_id", "shop_id", "price")


def _get_replay_source(data: Dataset, *columns: str) -> tuple[DataFrame, str]:
    """Return the quotes to replay and their timestamp column. Pass ``columns`` to avoid staging unused columns."""
    return (
        data.quotes().select(*columns, "received_at") if columns else data.quotes()
    ), "received_at"


def _replay_quotes(
    data: Dataset,
    job: Callable[..., StreamingQuery],
    output_table: TableSpec,
    *columns: str,
) -> DataFrame:
    warehouse = create_temp_warehouse(data.spark)
    replay(job, warehouse, [_get_replay_source(data, *columns)])
    return warehouse.read(output_table)


def stream_daily_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all quotes, including late arrivals and duplicates, into the daily price table and return it."""
    prices_df = _replay_quotes(
        Dataset(spark, data_dir),
        prices.upsert_daily_prices,
        prices.LIVE_PRICES,
        *_PRICE_COLUMNS,
    )
    return prices_df.drop("log_sum", "category_quote_id")


STREAM_DAILY_PRICE_UPSERT_SQL = f"""{SHARED_CTES}
SELECT dt, product_id, arg_min(category_id, quote_id) AS category_id, {geometric_mean_sql()} AS price, count(*) AS quote_count,
    max(received_at) AS last_received_at
FROM valid GROUP BY dt, product_id"""


def stream_daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the index table incrementally per micro-batch. The final result matches a full batch computation."""
    data = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    store_dimensions(warehouse, data.table("products"), data.table("categories"))
    replay(
        prices.maintain_index, warehouse, [_get_replay_source(data, *_PRICE_COLUMNS)]
    )
    return warehouse.read(PRICE_INDEX)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each product and shop."""
    data = Dataset(spark, data_dir)
    columns = (*_OFFER_COLUMNS, "dt", "platform")
    return _replay_quotes(
        data, offers.track_current_prices, offers.CURRENT_PRICES, *columns
    ).drop("received_at")


STREAM_LATEST_PRICE_SQL = f"""{SHARED_CTES}
SELECT product_id, shop_id, quote_id, dt, price, platform,
    count(*) OVER (PARTITION BY product_id, shop_id) AS quote_count
FROM valid WHERE shop_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, shop_id ORDER BY dt DESC, received_at DESC, quote_id DESC) = 1"""


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for quotes above 4x or below 0.25x the previous price for the same product and shop."""
    alerts_df = _replay_quotes(
        Dataset(spark, data_dir),
        offers.alert_on_jumps,
        offers.JUMP_ALERTS,
        *_OFFER_COLUMNS,
    )
    return alerts_df.drop("raised_in_batch")


STREAM_JUMP_ALERTS_SQL = f"""{SHARED_CTES}
SELECT quote_id, product_id, shop_id, price, lag(quote_id) OVER h AS previous_quote_id,
    lag(price) OVER h AS previous_price,
    CASE WHEN price > 4 * previous_price THEN 'up' WHEN 4 * price < previous_price THEN 'down' END AS direction
FROM valid WHERE shop_id IS NOT NULL
WINDOW h AS (PARTITION BY product_id, shop_id ORDER BY received_at, quote_id) QUALIFY direction IS NOT NULL"""


def stream_repeat_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes, returning each one's first arrival time and occurrence count."""
    deduplicated_df = _replay_quotes(
        Dataset(spark, data_dir), feed.filter_repeats, feed.DISTINCT_QUOTES
    )
    return deduplicated_df.select(
        "quote_id", "dt", F.col("received_at").alias("first_received_at"), "copies"
    )


STREAM_REPEAT_FILTER_SQL = """
SELECT min(quote_id) AS quote_id, dt, min(received_at) AS first_received_at, count(*) AS copies
FROM price_quotes GROUP BY dt, product_id, category_id, name, price, change_date, platform, shop_id, sales_volume"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received, invalid and late quotes per platform and hour."""
    columns = ("dt", "product_id", "price", "platform")
    return _replay_quotes(
        Dataset(spark, data_dir), feed.monitor_feed, feed.FEED_HEALTH, *columns
    )


STREAM_FEED_HEALTH_SQL = """
SELECT date_trunc('hour', received_at) AS hour_start, coalesce(platform, 'unknown') AS platform,
    count(*) AS quote_count,
    count(*) FILTER ((product_id IS NOT NULL AND price > 0 AND isfinite(price)) IS NOT TRUE) AS invalid_count,
    count(*) FILTER (received_at >= dt + INTERVAL 25 HOUR) AS late_count, min(dt) AS oldest_dt
FROM price_quotes GROUP BY 1, 2"""


def stream_shop_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each shop's quotes, starting a new session after more than three days of inactivity."""
    return _replay_quotes(
        Dataset(spark, data_dir), feed.track_shop_activity, feed.SHOP_PERIODS, "shop_id"
    )


STREAM_SHOP_ACTIVITY_SQL = """
WITH marked AS (
    SELECT shop_id, received_at,
        received_at > lag(received_at) OVER (PARTITION BY shop_id ORDER BY received_at) + INTERVAL 72 HOUR AS starts
    FROM price_quotes WHERE shop_id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY shop_id ORDER BY received_at) AS period FROM marked)
SELECT shop_id, min(received_at) AS started_at, max(received_at) AS last_seen_at, count(*) AS quote_count
FROM numbered GROUP BY shop_id, period"""


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each correction to its original quote, matching only if issued within a week of the quote's arrival."""
    data = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    sources = [
        _get_replay_source(data, "quote_id", "shop_id", "price"),
        (data.table("quote_corrections"), "issued_at"),
    ]
    replay(audit.audit_corrections, warehouse, sources)
    return warehouse.read(audit.CORRECTION_AUDIT).drop("issued_at")


STREAM_CORRECTION_MATCH_SQL = """
SELECT DISTINCT correction_id, c.quote_id, withdrawn, q.quote_id IS NOT NULL AS is_matched, shop_id,
    q.price AS old_price, c.price AS new_price
FROM quote_corrections c
LEFT JOIN price_quotes q ON q.quote_id = c.quote_id
    AND issued_at BETWEEN received_at AND received_at + INTERVAL 168 HOUR"""


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily files in arrival order and return a per-day ingestion summary."""
    warehouse = create_temp_warehouse(spark)
    replay(
        ingest.ingest_files,
        warehouse,
        [(Dataset(spark, data_dir).files(), "modified_at")],
    )
    return ingest.summarize_ingestion(warehouse)
