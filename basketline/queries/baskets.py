"""Queries for basket composition, coverage, turnover and resampling."""

from pyspark.sql import DataFrame, SparkSession

from basketline.operators import basket, rebasing
from basketline.queries.dataset import Dataset
from basketline.queries.shared_sql import SHARED_CTES


def sku_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall weight of each product dimension entry, including those with no quotes."""
    return Dataset(spark, data_dir).weights()


SKU_WEIGHTS_SQL = f"""{SHARED_CTES}
SELECT product_id, entry_category_id AS category_id, top_category_id, w AS weight
FROM entries WHERE product_id IS NOT NULL"""


def base_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed basket: each base-date product with its base price, weight and top-level category id."""
    dataset = Dataset(spark, data_dir)
    return basket.basket_shares(dataset.prices(), dataset.weights())


BASE_BASKET_SQL = f"""{SHARED_CTES}
SELECT product_id, entry_category_id AS category_id, top_category_id, dt AS base_date, p0 AS base_price,
    sum(w) AS weight, sum(w) / nullif(sum(sum(w)) OVER (), 0) AS weight_share
FROM matched WHERE dt = (SELECT min(dt) FROM daily) GROUP BY 1, 2, 3, 4, 5"""


def basket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price coverage of the fixed basket, by count and by weight."""
    dataset = Dataset(spark, data_dir)
    return basket.daily_coverage(dataset.prices(), dataset.weights())


BASKET_COVERAGE_SQL = f"""{SHARED_CTES},
basket AS (SELECT * FROM matched WHERE dt = (SELECT min(dt) FROM daily))
SELECT d.dt, top_category_id, count(*) AS basket_count, count(p.price) AS priced_count,
    coalesce(sum(w) FILTER (p.price IS NOT NULL), 0) / nullif(sum(w), 0) AS weight_coverage
FROM basket b JOIN days d ON d.dt >= b.dt LEFT JOIN daily p ON p.dt = d.dt AND p.product_id = b.product_id
GROUP BY 1, 2"""


def basket_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as in the fixed basket, under observation (new) or delisted."""
    return basket.classify_membership(Dataset(spark, data_dir).prices())


BASKET_MEMBERSHIP_SQL = f"""{SHARED_CTES}
SELECT product_id,
    CASE WHEN max(dt) < (SELECT max(dt) FROM valid) - 30 THEN 'delisted'
        WHEN min(dt) = (SELECT min(dt) FROM valid) THEN 'basket' ELSE 'observation' END AS status,
    min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS priced_days
FROM valid GROUP BY product_id"""


def basket_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total weight of products retained, added and removed at each yearly rebase."""
    dataset = Dataset(spark, data_dir)
    return rebasing.yearly_turnover(dataset.prices(), dataset.weights())


BASKET_TURNOVER_SQL = f"""{SHARED_CTES},
bases AS (SELECT min(dt) AS base_date, lag(min(dt)) OVER (ORDER BY min(dt)) AS previous FROM daily GROUP BY year(dt)),
new AS (
    SELECT base_date, product_id, price FROM bases JOIN daily ON dt = base_date WHERE price > 0 AND previous NOT NULL),
old AS (SELECT base_date, product_id, price FROM bases JOIN daily ON dt = previous WHERE price > 0)
SELECT base_date, top_category_id,
    CASE WHEN old.price IS NULL THEN 'entered' WHEN new.price IS NULL THEN 'left' ELSE 'kept' END AS movement,
    count(DISTINCT product_id) AS product_count, sum(w) AS total_weight
FROM new FULL JOIN old USING (base_date, product_id) JOIN entries USING (product_id) GROUP BY 1, 2, 3"""


def resample_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new basket from a 10% sample of all current products, stratified by category."""
    dataset = Dataset(spark, data_dir)
    return basket.sample_basket(dataset.prices(), dataset.table("products"))
