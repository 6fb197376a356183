"""The fixed-weight Laspeyres index and its variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketline.operators import contributions, fixed_weight, rebasing
from basketline.operators.pricing import daily_prices_with_attributes
from basketline.plans.compute import compute_index, store_dimensions
from basketline.queries.dataset import Dataset, create_temp_warehouse
from basketline.queries.shared_sql import (
    INDEX_EXPR,
    SHARED_CTES,
    forward_fill_sql,
    round_half_even_sql,
    matched,
    geometric_mean_sql,
)
from basketline.scratch import materialize
from basketline.sources.warehouse import DAILY_PRICES, PRICE_INDEX

NAMED_BASE_DATE = date(2025, 5, 17)


def laspeyres_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily overall price index and its sample count directly from the quotes."""
    data = Dataset(spark, data_dir)
    return fixed_weight.overall_index(data.prices(), data.weights())


LASPEYRES_TOTAL_SQL = f"{SHARED_CTES} SELECT * FROM overall"


def price_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall and top-level category indices directly from the quotes, without writing tables."""
    return Dataset(spark, data_dir).index()


def compute_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily prices and dimensions, compute the index table from them, and return that table."""
    data = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    store_dimensions(warehouse, data.table("products"), data.table("categories"))
    warehouse.table(DAILY_PRICES).replace(daily_prices_with_attributes(data.quotes()))
    compute_index(warehouse)
    return warehouse.read(PRICE_INDEX)


PRICE_INDEX_DAILY_SQL = f"{SHARED_CTES} SELECT * FROM index_table"


def index_at_base(
    spark: SparkSession, data_dir: str, base_date: date = NAMED_BASE_DATE
) -> DataFrame:
    """Compute the overall index relative to the basket and prices of ``base_date`` instead of the first day."""
    data = Dataset(spark, data_dir)
    return fixed_weight.overall_index(data.prices(), data.weights(), base_date)


INDEX_AT_BASE_SQL = f"""{SHARED_CTES},
base AS (SELECT product_id, price AS p0 FROM daily WHERE dt = '{NAMED_BASE_DATE}' AND price > 0)
SELECT dt, {INDEX_EXPR} AS index_value, count(*) AS sample_count
FROM daily JOIN base USING (product_id) JOIN entries USING (product_id) WHERE dt >= '{NAMED_BASE_DATE}' GROUP BY dt"""


def sku_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily index relative to the base date, for drill-down analysis."""
    return fixed_weight.product_index(Dataset(spark, data_dir).prices())


SKU_INDEX_SQL = f"""{SHARED_CTES}
SELECT p.dt, product_id, p.price, b.price AS base_price, 100 * p.price / b.price AS index_value
FROM daily p JOIN daily b USING (product_id) WHERE b.dt = (SELECT min(dt) FROM daily) AND b.price > 0"""


def filled_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall index, forward-filling short gaps and suspending products with longer gaps."""
    data = Dataset(spark, data_dir)
    return fixed_weight.gap_filled_index(data.prices(), data.weights())


FILLED_INDEX_SQL = f"""{SHARED_CTES}, filled AS ({forward_fill_sql("daily")})
SELECT dt, {INDEX_EXPR} AS index_value, count(*) AS sample_count, count(*) FILTER (is_filled) AS filled_count
FROM ({matched("filled")}) GROUP BY dt"""


def screened_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall index with and without abnormal prices."""
    data = Dataset(spark, data_dir)
    return fixed_weight.index_with_and_without_abnormal(
        materialize(data.categorized_prices()), data.weights()
    )


SCREENED_INDEX_SQL = f"""{SHARED_CTES},
judged AS (
    SELECT m.*, m.is_abnormal OR b.is_abnormal AS excluded FROM ({matched("flagged")}) m
    JOIN flagged b ON b.product_id = m.product_id AND b.dt = (SELECT min(dt) FROM daily))
SELECT dt, {INDEX_EXPR} AS raw_index,
    100 * sum(w * price / p0) FILTER (NOT excluded) / nullif(sum(w) FILTER (NOT excluded), 0) AS screened_index,
    count(*) FILTER (excluded) AS excluded_count
FROM judged GROUP BY dt"""


def trimmed_mean_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a core index with 10% of the weight trimmed from each tail, alongside the untrimmed index."""
    data = Dataset(spark, data_dir)
    return fixed_weight.trimmed_index(data.prices(), data.weights())


TRIMMED_MEAN_INDEX_SQL = f"""{SHARED_CTES},
stacked AS (
    SELECT dt, w, price, p0, sum(w) OVER (PARTITION BY dt) AS total,
        sum(w) OVER (PARTITION BY dt ORDER BY price / p0 ROWS UNBOUNDED PRECEDING) AS top,
        greatest(least(top, 0.9 * total) - greatest(top - w, 0.1 * total), 0) AS kept
    FROM matched WHERE w > 0)
SELECT dt, 100 * sum(kept * price / p0) / sum(kept) AS trimmed_index, {INDEX_EXPR} AS full_index, count(*) AS sample_count
FROM stacked GROUP BY dt"""


def platform_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an index for each sales platform using only that platform's quotes."""
    data = Dataset(spark, data_dir)
    return fixed_weight.index_per_platform(data.quotes(), data.weights())


PLATFORM_INDEX_SQL = f"""{SHARED_CTES},
prices AS (SELECT platform, dt, product_id, {geometric_mean_sql()} AS price FROM valid WHERE platform IS NOT NULL GROUP BY ALL),
base AS (
    SELECT platform, product_id, dt AS base_date, price AS p0 FROM prices
    QUALIFY dt = min(dt) OVER (PARTITION BY platform) AND price > 0)
SELECT platform, dt, base_date, {INDEX_EXPR} AS index_value, count(*) AS sample_count
FROM prices JOIN base USING (platform, product_id) JOIN entries USING (product_id) GROUP BY 1, 2, 3"""


def merge_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall index with daily quotes aggregated by geometric, arithmetic and volume-weighted mean."""
    data = Dataset(spark, data_dir)
    return fixed_weight.index_per_merge_rule(data.quotes(), data.weights())


MERGE_RULE_SENSITIVITY_SQL = f"""{SHARED_CTES},
plain AS (SELECT dt, product_id, avg(price) AS price FROM valid GROUP BY ALL),
volume AS (
    SELECT dt, product_id,
        coalesce(sum(price * sales_volume) FILTER (sales_volume > 0) / sum(sales_volume) FILTER (sales_volume > 0),
            avg(price)) AS price
    FROM valid GROUP BY dt, product_id)
SELECT 'geometric' AS merge_rule, dt, index_value FROM overall
UNION ALL SELECT 'plain', dt, {INDEX_EXPR} FROM ({matched("plain")}) GROUP BY dt
UNION ALL SELECT 'volume', dt, {INDEX_EXPR} FROM ({matched("volume")}) GROUP BY dt"""


def late_data_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's index as of the 01:00 run with its final value including late-arriving quotes."""
    data = Dataset(spark, data_dir)
    return fixed_weight.index_before_and_after_late_quotes(
        data.quotes(), data.weights()
    )


LATE_DATA_REVISIONS_SQL = f"""{SHARED_CTES},
timed AS (SELECT *, received_at >= dt + INTERVAL 25 HOUR AS late FROM valid),
punctual AS (SELECT dt, product_id, {geometric_mean_sql()} AS early FROM timed WHERE NOT late GROUP BY ALL)
SELECT dt, 100 * sum(w * early / p0) / nullif(sum(w) FILTER (early IS NOT NULL), 0) AS on_time_value,
    {INDEX_EXPR} AS final_value, (SELECT count(*) FROM timed t WHERE t.dt = m.dt AND late) AS late_quotes
FROM matched m LEFT JOIN punctual USING (dt, product_id) GROUP BY m.dt"""


def rebase_annually(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index with the base date and basket reset annually, chain-linking the years into one series."""
    data = Dataset(spark, data_dir)
    return rebasing.annually_rebased_index(data.prices(), data.weights())


REBASE_ANNUALLY_SQL = f"""{SHARED_CTES},
bases AS (SELECT min(dt) AS base_date, lag(min(dt)) OVER (ORDER BY min(dt)) AS previous FROM daily GROUP BY year(dt)),
baskets AS (SELECT base_date, product_id, price AS p0 FROM daily JOIN bases ON dt = base_date WHERE price > 0),
against AS (
    SELECT base_date, dt, {INDEX_EXPR} AS value, count(*) AS entry_count
    FROM daily JOIN baskets USING (product_id) JOIN entries USING (product_id) GROUP BY 1, 2),
links AS (
    SELECT b.base_date, if(previous IS NULL, 1, value / 100) AS link
    FROM bases b LEFT JOIN against a ON a.base_date = previous AND a.dt = b.base_date),
factors AS (
    SELECT base_date, CASE WHEN bool_and(link IS NOT NULL) OVER h THEN product(link) OVER h END AS factor
    FROM links WINDOW h AS (ORDER BY base_date))
SELECT d.dt, f.base_date, value AS year_index, value * factor AS chained_index, coalesce(entry_count, 0) AS sample_count
FROM (SELECT DISTINCT dt FROM daily) d JOIN factors f ON year(f.base_date) = year(d.dt)
LEFT JOIN against a ON a.base_date = f.base_date AND a.dt = d.dt"""


def category_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the overall index change since the base date into point contributions by top-level category."""
    data = Dataset(spark, data_dir)
    return contributions.category_points(data.prices(), data.weights())


CATEGORY_CONTRIBUTIONS_SQL = f"""{SHARED_CTES},
shares AS (SELECT *, w / nullif(sum(w) OVER (PARTITION BY dt), 0) AS share FROM matched)
SELECT dt, top_category_id, sum(share) AS weight_share, {round_half_even_sql("100 * sum(share * (price / p0 - 1))", 8)} AS points
FROM shares GROUP BY 1, 2"""


def top_sku_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products contributing most to each day's overall index change, to help trace spikes."""
    data = Dataset(spark, data_dir)
    return contributions.top_movers(materialize(data.prices()), data.weights())


TOP_SKU_CONTRIBUTORS_SQL = f"""{SHARED_CTES},
steps AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS day_before FROM daily GROUP BY dt),
weighted AS (
    SELECT dt, product_id, price, p0, sum(w) AS own, nullif(sum(sum(w)) OVER (PARTITION BY dt), 0) AS total
    FROM matched GROUP BY 1, 2, 3, 4),
moves AS (
    SELECT m.dt, m.product_id, b.price AS previous_price, m.price,
        {round_half_even_sql("100 * own * (m.price - b.price) / (p0 * total)", 8)} AS points
    FROM weighted m JOIN steps USING (dt) JOIN daily b ON b.product_id = m.product_id AND b.dt = day_before)
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY abs(points) DESC, product_id)::INT AS place,
    product_id, previous_price, price, points
FROM moves WHERE points <> 0 QUALIFY place <= 10"""
