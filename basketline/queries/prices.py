"""Queries for daily prices, price gaps and price changes."""

from pyspark.sql import DataFrame, SparkSession

from basketline.functions.fields import MISSING_TOKENS
from basketline.operators import dynamics, gaps, pricing, shops
from basketline.queries.dataset import Dataset
from basketline.queries.shared_sql import (
    SHARED_CTES,
    forward_fill_sql,
    geometric_mean_sql,
)
from basketline.scratch import materialize


def jevons_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric mean price per day and product, keeping the first quoted category and name."""
    return pricing.daily_prices_with_attributes(Dataset(spark, data_dir).quotes())


JEVONS_DAILY_PRICE_SQL = f"""{SHARED_CTES}
SELECT dt, product_id, arg_min(category_id, quote_id) AS category_id,
    arg_min(name, quote_id) FILTER (name NOT IN {MISSING_TOKENS}) AS name, {geometric_mean_sql()} AS price
FROM valid GROUP BY dt, product_id"""


def daily_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arithmetic and volume-weighted mean prices across shops per day and product."""
    return pricing.average_prices(Dataset(spark, data_dir).quotes())


DAILY_AVERAGE_PRICE_SQL = f"""{SHARED_CTES}
SELECT dt, product_id, avg(price) AS mean_price,
    coalesce(sum(price * sales_volume) / nullif(sum(sales_volume), 0), avg(price)) AS weighted_price,
    sum(sales_volume)::BIGINT AS sales_volume, sum(price * sales_volume) AS sales_amount,
    count(*) AS quote_count, count(DISTINCT shop_id) AS shop_count
FROM sold GROUP BY dt, product_id"""


def sales_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily consumption weight by sales amount and by volume."""
    return pricing.consumption_weights(Dataset(spark, data_dir).traded_prices())


SALES_WEIGHTS_SQL = f"""{SHARED_CTES}
SELECT dt, product_id, q AS sales_volume, price * q AS sales_amount,
    price * q / nullif(sum(price * q) OVER (PARTITION BY dt), 0) AS amount_weight,
    q / nullif(sum(q) OVER (PARTITION BY dt), 0) AS volume_weight
FROM traded"""


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each product's daily price for up to three days without a quote."""
    return gaps.fill_gaps(Dataset(spark, data_dir).prices())


FILL_MISSING_PRICES_SQL = (
    f"{SHARED_CTES} SELECT * EXCLUDE (category_id) FROM ({forward_fill_sql('daily')})"
)


def suspended_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when a product is suspended from the index after more than three days without a price."""
    return gaps.suspensions(Dataset(spark, data_dir).prices())


SUSPENDED_SKUS_SQL = f"""{SHARED_CTES},
runs AS (
    SELECT product_id, dt, lead(dt) OVER (PARTITION BY product_id ORDER BY dt) AS next_dt,
        coalesce(next_dt - 1, max(dt) OVER ()) AS to_dt
    FROM daily)
SELECT product_id, dt + 4 AS from_dt, to_dt, (to_dt - dt - 3)::INT AS suspended_days, next_dt IS NOT NULL AS resumed
FROM runs WHERE to_dt - dt > 3"""


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each product's daily prices into spells (periods of constant price)."""
    return dynamics.spells(Dataset(spark, data_dir).prices())


PRICE_SPELLS_SQL = f"""{SHARED_CTES},
marked AS (
    SELECT *, coalesce(price <> lag(price) OVER h OR dt - lag(dt) OVER h > 4, true) AS starts,
        CASE WHEN lead(dt) OVER h IS NULL THEN 'last' WHEN lead(dt) OVER h - dt > 4 THEN 'gap'
            WHEN lead(price) OVER h > price THEN 'rise' ELSE 'fall' END AS ending
    FROM daily WINDOW h AS (PARTITION BY product_id ORDER BY dt)),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY product_id ORDER BY dt) AS spell FROM marked)
SELECT product_id, min(dt) AS from_dt, max(dt) AS to_dt, min(price) AS price, count(*) AS priced_days,
    arg_max(ending, dt) AS ended_by
FROM numbered GROUP BY product_id, spell"""


def price_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's observed price change counts with the count in the products table."""
    data = Dataset(spark, data_dir)
    return dynamics.change_counts(data.prices(), data.table("products"))


PRICE_CHANGE_COUNTS_SQL = f"""{SHARED_CTES},
steps AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY dt) AS previous FROM daily WHERE price > 0)
SELECT product_id, count(*) AS priced_days,
    count(*) FILTER (price > previous) AS rise_count, count(*) FILTER (price < previous) AS fall_count,
    avg(abs(ln(price / previous))) FILTER (price <> previous) AS mean_log_change,
    (SELECT max(coalesce(change_count, 0)) FROM products p WHERE p.product_id = s.product_id) AS listed_changes
FROM steps s GROUP BY product_id"""


def price_diffusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diffusion index of 30-day price rises versus falls, an early indicator of broad inflation."""
    return dynamics.diffusion(Dataset(spark, data_dir).categorized_prices())


PRICE_DIFFUSION_SQL = f"""{SHARED_CTES}
SELECT n.dt, n.category_id // 1000000 * 1000000 AS top_category_id,
    count(*) FILTER (n.price > o.price) AS rise_count, count(*) FILTER (n.price < o.price) AS fall_count,
    count(*) FILTER (n.price = o.price) AS same_count, 100 * (rise_count + same_count / 2) / count(*) AS diffusion
FROM daily n JOIN daily o ON o.product_id = n.product_id AND o.dt = n.dt - 30
WHERE n.category_id IS NOT NULL GROUP BY 1, 2"""


def promotion_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's discount and sales lift on major promotion days, and flag pre-promotion markups."""
    return dynamics.promotion_measures(Dataset(spark, data_dir).traded_prices())


PROMOTION_EFFECTS_SQL = f"""{SHARED_CTES}
SELECT p.dt AS promo_dt, p.product_id,
    median(e.price) FILTER (p.dt - e.dt >= 10) AS usual_price, p.price / usual_price AS price_ratio,
    p.q / nullif(avg(e.q) FILTER (p.dt - e.dt >= 10), 0) AS volume_ratio,
    coalesce(max(e.price) FILTER (p.dt - e.dt < 10) > max(e.price) FILTER (p.dt - e.dt >= 10), false)
        AS marked_up_before
FROM traded p JOIN traded e ON e.product_id = p.product_id AND e.dt BETWEEN p.dt - 30 AND p.dt - 1
WHERE strftime(p.dt, '%m-%d') IN ('06-18', '11-11', '12-12') AND p.price > 0 AND e.price > 0
GROUP BY p.dt, p.product_id, p.price, p.q HAVING usual_price IS NOT NULL"""


_OFFERS_CTE = """
offers AS (SELECT dt, product_id, shop_id, min(price) AS price FROM valid WHERE shop_id IS NOT NULL GROUP BY ALL)"""


def shop_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price dispersion across shops and identify the cheapest shop per day and product."""
    return shops.compute_price_dispersion(
        materialize(shops.get_lowest_shop_offers(Dataset(spark, data_dir).quotes()))
    )


SHOP_PRICE_DISPERSION_SQL = f"""{SHARED_CTES}, {_OFFERS_CTE}
SELECT dt, product_id, count(*) AS shop_count, min(price) AS low_price, median(price) AS median_price,
    max(price) AS high_price, first(shop_id ORDER BY price, shop_id) AS cheapest_shop
FROM offers GROUP BY dt, product_id HAVING count(*) >= 2"""


def shop_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's monthly price level relative to other shops selling the same products on the same days."""
    return shops.compute_monthly_price_levels(
        materialize(shops.get_lowest_shop_offers(Dataset(spark, data_dir).quotes()))
    )


SHOP_PRICE_LEVEL_SQL = f"""{SHARED_CTES}, {_OFFERS_CTE},
ratios AS (
    SELECT *, price / exp(avg(ln(price)) OVER (
        PARTITION BY dt, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )) AS ratio FROM offers)
SELECT date_trunc('month', dt)::DATE AS month_start, shop_id, count(*) AS offer_count,
    count(DISTINCT product_id) AS product_count, 100 * exp(avg(ln(ratio))) AS price_level
FROM ratios WHERE ratio IS NOT NULL GROUP BY 1, 2"""
