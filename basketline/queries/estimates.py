"""Queries for statistical estimates and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from basketline.models import clusters, elasticity, forecast, nowcast, uncertainty
from basketline.operators.dynamics import change_profiles
from basketline.plans import learning
from basketline.queries.dataset import Dataset, create_temp_warehouse
from basketline.queries.shared_sql import SHARED_CTES, round_half_even_sql


def index_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard error of the daily overall index by bootstrapping the basket's products."""
    dataset = Dataset(spark, data_dir)
    return uncertainty.bootstrap_index(dataset.prices(), dataset.weights())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    dataset = Dataset(spark, data_dir)
    return elasticity.category_elasticities(dataset.quotes(), dataset.table("products"))


PRICE_ELASTICITY_SQL = f"""{SHARED_CTES},
observed AS (
    SELECT product_id, shop_id, price, sales_volume, quantile_disc(price, 0.5) OVER (PARTITION BY product_id) AS middle
    FROM valid QUALIFY shop_id IS NOT NULL AND sales_volume > 0 AND price BETWEEN middle / 4 AND middle * 4),
centred AS (
    SELECT product_id, ln(price) - avg(ln(price)) OVER shop AS x,
        ln(sales_volume) - avg(ln(sales_volume)) OVER shop AS y,
        price > min(price) OVER shop AS differs
    FROM observed WINDOW shop AS (PARTITION BY product_id, shop_id))
SELECT category_id, count(*) AS observation_count, count(DISTINCT product_id) AS product_count,
    CASE WHEN bool_or(differs) THEN {round_half_even_sql("sum(x * y) / sum(x * x)", 8)} END AS elasticity
FROM centred JOIN listed USING (product_id) GROUP BY category_id"""


def cpi_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict official monthly inflation per category from online prices, ahead of its release."""
    dataset = Dataset(spark, data_dir)
    return nowcast.nowcast(dataset.quotes(), dataset.table("official_cpi"))


CPI_NOWCAST_SQL = f"""{SHARED_CTES},
medians AS (
    SELECT category_id // 1000000 * 1000000 AS category_id, product_id, date_trunc('month', dt)::DATE AS month_start,
        median(price) AS price
    FROM valid WHERE category_id IS NOT NULL GROUP BY 1, 2, 3),
online AS (
    SELECT category_id, n.month_start, 100 * exp(avg(ln(n.price / o.price))) AS online_mom
    FROM medians n JOIN medians o USING (category_id, product_id)
    WHERE o.month_start = n.month_start - INTERVAL 1 MONTH GROUP BY 1, 2),
examples AS (
    SELECT m.month_start, e.online_mom AS x, arg_max(mom_index, released_on) AS y
    FROM (SELECT DISTINCT month_start FROM online) m JOIN online e ON e.month_start < m.month_start
    JOIN official_cpi c ON c.category_id = e.category_id AND ref_month = e.month_start
    WHERE mom_index IS NOT NULL AND released_on <= last_day(m.month_start)
    GROUP BY m.month_start, e.category_id, e.month_start, e.online_mom),
lines AS (
    SELECT month_start, count(*) AS n, max(x) - min(x) AS width, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM examples GROUP BY 1)
SELECT online.*, coalesce(n, 0) AS training_rows,
    CASE WHEN n >= 10 AND width >= 1e-9 THEN a + b * online_mom END AS predicted_mom
FROM online LEFT JOIN lines USING (month_start)"""


def nowcast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error against the final CPI per category, for the nowcast and two naive baselines."""
    return nowcast.nowcast_errors(
        cpi_nowcast(spark, data_dir), Dataset(spark, data_dir).table("official_cpi")
    )


NOWCAST_ACCURACY_SQL = f"""
WITH final AS (
    SELECT category_id, ref_month AS month_start, arg_max(mom_index, released_on) AS actual
    FROM official_cpi GROUP BY 1, 2)
SELECT category_id, count(*) AS month_count, avg(abs(predicted_mom - actual)) AS nowcast_error,
    avg(abs(online_mom - actual)) AS online_error, avg(abs(100 - actual)) AS no_change_error
FROM ({CPI_NOWCAST_SQL}) JOIN final USING (category_id, month_start)
WHERE predicted_mom IS NOT NULL AND actual IS NOT NULL GROUP BY 1"""


def category_index_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's index forecast, holding out the last two weeks, and return forecasts with actuals."""
    dataset = Dataset(spark, data_dir)
    return forecast.backtest_forecast(dataset.prices(), dataset.weights())


def category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict top-level categories from product names, including for products with a missing or unknown category."""
    dataset = Dataset(spark, data_dir)
    return learning.train_name_model(
        create_temp_warehouse(spark), dataset.table("products"), dataset.dim_category()
    ).drop("name")


def quote_error_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on review decisions and predict each valid quote's error probability to prioritize the review queue."""
    dataset = Dataset(spark, data_dir)
    return learning.train_error_model(
        create_temp_warehouse(spark), dataset.quotes(), dataset.table("quote_reviews")
    )


def price_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four groups by price behaviour, from rigid (0) to volatile (3)."""
    return clusters.cluster_profiles(change_profiles(Dataset(spark, data_dir).prices()))
