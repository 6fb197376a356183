"""Queries that rebuild or revise stored price and index history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.dates import in_date_range
from basketline.operators.fixed_weight import index_before_and_after_corrections
from basketline.operators.reports import get_total_series
from basketline.operators.volume_weighted import FORMULAS, SERIES_KEYS
from basketline.plans import corrections, history, layers, reviews
from basketline.plans.compute import store_dimensions
from basketline.queries.dataset import Dataset, create_temp_warehouse
from basketline.queries.shared_sql import (
    INDEX_EXPR,
    INDEX_FORMULA_EXPRS,
    SHARED_CTES,
    calendar_sql,
    forward_fill_sql,
    matched,
    geometric_mean_sql,
    screen_prices_sql,
)
from basketline.sources.warehouse import PRICE_INDEX

REBUILD_START = date(2025, 6, 10)
REBUILD_END = date(2025, 7, 20)


def recompute_from_raw(
    spark: SparkSession,
    data_dir: str,
    start: date = REBUILD_START,
    end: date = REBUILD_END,
    merge_rule: str = "plain",
) -> DataFrame:
    """Build all days with the default merge rule, rebuild a range with ``merge_rule``, and return the overall index."""
    data = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    store_dimensions(warehouse, data.table("products"), data.table("categories"))
    ingested_dates = layers.land_quotes(warehouse, data.quotes())
    if ingested_dates:
        layers.rebuild_days(warehouse, ingested_dates[0], ingested_dates[-1])
    layers.rebuild_days(warehouse, start, end, merge_rule)
    return get_total_series(warehouse.read(PRICE_INDEX)).withColumn(
        "rebuilt", in_date_range(F.col("dt"), start, end)
    )


_REBUILD_RANGE_FILTER = f"dt BETWEEN '{REBUILD_START}' AND '{REBUILD_END}'"
RECOMPUTE_FROM_RAW_SQL = f"""{SHARED_CTES},
prices AS (SELECT dt, product_id, if({_REBUILD_RANGE_FILTER}, avg(price), {geometric_mean_sql()}) AS price FROM valid GROUP BY dt, product_id)
SELECT dt, {INDEX_EXPR} AS index_value, {_REBUILD_RANGE_FILTER} AS rebuilt FROM ({matched("prices")}) GROUP BY dt"""


def merge_quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the uncorrected daily prices, merge all corrections into them, and return the updated table."""
    data = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    corrections.store_uncorrected_prices(warehouse, data.quotes())
    corrections.merge_corrections(
        warehouse, data.quotes(), data.table("quote_corrections")
    )
    return corrections.get_revised_prices(warehouse, data.quotes())


_CORRECTED_CTES = """
winners AS (
    SELECT * FROM quote_corrections
    QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY issued_at DESC, correction_id DESC) = 1),
corrected AS (
    SELECT * FROM (
        SELECT quote_id, dt, product_id, price, category_id, sales_volume
        FROM price_quotes ANTI JOIN winners USING (quote_id)
        UNION ALL
        SELECT quote_id, w.dt, w.product_id, w.price, category_id, sales_volume
        FROM winners w LEFT JOIN price_quotes USING (quote_id) WHERE NOT withdrawn)
    WHERE product_id IS NOT NULL AND price > 0 AND isfinite(price))"""

MERGE_QUOTE_CORRECTIONS_SQL = f"""{SHARED_CTES}, {_CORRECTED_CTES},
after AS (SELECT dt, product_id, {geometric_mean_sql()} AS price, count(*) AS quote_count FROM corrected GROUP BY dt, product_id)
SELECT after.*, daily.price AS previous_price FROM after LEFT JOIN daily USING (dt, product_id)"""


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of corrections on each day's overall index, to decide which days to republish."""
    data = Dataset(spark, data_dir)
    return index_before_and_after_corrections(
        data.quotes(), data.table("quote_corrections"), data.weights()
    )


CORRECTION_IMPACT_SQL = f"""{SHARED_CTES}, {_CORRECTED_CTES},
after AS (SELECT dt, product_id, {geometric_mean_sql()} AS price FROM corrected GROUP BY dt, product_id),
revised AS (SELECT dt, {INDEX_EXPR} AS corrected_index FROM ({matched("after")}) GROUP BY dt)
SELECT dt, index_value AS delivered_index, corrected_index, corrected_index - index_value AS revision
FROM overall FULL JOIN revised USING (dt)"""


def reviewed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall index after manual review, dropping erroneous quotes and keeping confirmed price jumps."""
    data = Dataset(spark, data_dir)
    return reviews.apply_reviews(
        create_temp_warehouse(spark),
        data.quotes(),
        data.table("quote_reviews"),
        data.weights(),
    )


REVIEWED_INDEX_SQL = f"""{SHARED_CTES},
verdicts AS (SELECT quote_id, arg_max(is_error, (reviewed_at, review_id)) AS is_error FROM quote_reviews GROUP BY 1),
rest AS (
    SELECT dt, product_id, {geometric_mean_sql()} AS price, count(is_error) > 0 AS genuine
    FROM valid LEFT JOIN verdicts USING (quote_id) WHERE is_error IS NOT TRUE GROUP BY dt, product_id),
judged AS (
    SELECT *, coalesce(price > 4 * lag(price) OVER (PARTITION BY product_id ORDER BY dt), false) AS jump FROM rest),
series AS (SELECT dt, {INDEX_EXPR} AS index_value FROM ({matched("judged")}) WHERE genuine OR NOT jump GROUP BY dt)
SELECT dt, index_value, count(*) FILTER (jump AND NOT genuine) AS held_count,
    count(*) FILTER (jump AND genuine) AS released_count
FROM judged LEFT JOIN series USING (dt) GROUP BY dt, index_value"""


def index_history_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all history with corrections, reviews, screening, forward fill, annual rebasing and the publish gate."""
    data = Dataset(spark, data_dir)
    return history.rebuild_history(
        create_temp_warehouse(spark),
        data.quotes(),
        data.table("products"),
        data.dim_category(),
        data.table("quote_corrections"),
        data.table("quote_reviews"),
    )


_SERIES_JOIN_CONDITION = " AND ".join(
    f"l.{key} IS NOT DISTINCT FROM y.{key}" for key in SERIES_KEYS
)

# A chain starts at the latest base date, on or before the row's own, for which the series has no link factor.
_CHAIN_START_EXPRS = ", ".join(
    f"max(b.base_date) FILTER (l.{formula} IS NULL) AS {formula}_chained_from"
    for formula in FORMULAS
)
_CHAINED_INDEX_EXPRS = ", ".join(
    f"y.{formula} * coalesce(product(l.{formula} / 100) FILTER (l.dt > {formula}_chained_from), 1) AS chained_{formula}"
    for formula in FORMULAS
)

INDEX_HISTORY_ALL_RULES_SQL = f"""{SHARED_CTES}, {_CORRECTED_CTES},
verdicts AS (
    SELECT quote_id, arg_max(is_error, (reviewed_at, review_id)) AS is_error FROM quote_reviews r
    WHERE NOT EXISTS (FROM quote_corrections c WHERE c.quote_id = r.quote_id AND issued_at > reviewed_at) GROUP BY 1),
prices AS (
    SELECT dt, product_id, {geometric_mean_sql()} AS price, sum(coalesce(sales_volume, 0)) AS q,
        arg_min(category_id, quote_id) AS category_id, count(is_error) > 0 AS genuine
    FROM corrected LEFT JOIN verdicts USING (quote_id)
    WHERE is_error IS NOT TRUE AND coalesce(sales_volume, 0) >= 0 GROUP BY dt, product_id),
accepted AS (SELECT dt, product_id, price, q FROM ({screen_prices_sql("prices")}) WHERE genuine OR NOT is_abnormal),
span AS ({calendar_sql("prices")}),
filled AS (SELECT * REPLACE (if(is_filled, 0, q) AS q) FROM ({forward_fill_sql("accepted", "span")})),
bases AS (
    SELECT min(dt) AS base_date, lead(min(dt), 1, DATE '9999-12-31') OVER h AS next_base
    FROM accepted GROUP BY year(dt) WINDOW h AS (ORDER BY min(dt))),
compared AS (
    SELECT f.*, bases.*, b.price AS p0, b.q AS q0
    FROM bases JOIN accepted b ON b.dt = base_date AND b.price > 0
    JOIN filled f ON f.product_id = b.product_id AND f.dt BETWEEN base_date AND next_base),
members AS (
    SELECT *, 'overall' AS index_level, NULL::BIGINT AS category_id, NULL::BIGINT AS sku FROM compared
    UNION ALL SELECT *, 'sku', NULL, product_id FROM compared
    UNION ALL SELECT c.*, 'category', ancestor_id, NULL
    FROM compared c JOIN listed USING (product_id) JOIN lineage USING (category_id)),
yearly AS (
    SELECT dt, index_level, category_id, sku AS product_id, base_date, dt = next_base AS is_link,
        {INDEX_FORMULA_EXPRS}, count(*) AS sample_count, count(*) FILTER (is_filled) AS filled_count,
        sum(p0 * q0) AS total_weight
    FROM members GROUP BY 1, 2, 3, 4, 5, 6),
started AS (
    SELECT y.*, {_CHAIN_START_EXPRS}
    FROM yearly y JOIN bases b ON b.base_date <= y.base_date
    LEFT JOIN yearly l ON l.is_link AND l.dt = b.base_date AND {_SERIES_JOIN_CONDITION}
    WHERE NOT y.is_link GROUP BY ALL),
linked AS (
    SELECT y.dt, y.index_level, y.category_id, y.product_id, y.base_date, y.laspeyres, y.paasche, y.fisher, {_CHAINED_INDEX_EXPRS},
        laspeyres_chained_from, paasche_chained_from, fisher_chained_from,
        y.sample_count, y.filled_count, y.total_weight
    FROM started y LEFT JOIN yearly l ON l.is_link AND l.dt <= y.dt AND {_SERIES_JOIN_CONDITION}
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 12, 13, 14, 15, 16, 17),
gate AS (
    SELECT dt, round(chained_laspeyres / nullif(lag(chained_laspeyres) OVER (ORDER BY dt), 0), 12) AS day_ratio
    FROM linked WHERE index_level = 'overall')
SELECT linked.*, coalesce(day_ratio NOT BETWEEN 0.5 AND 1.5, false) AS blocked FROM linked JOIN gate USING (dt)"""
