"""Audit and profiling queries for the feed and dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from basketline.operators import audits, sketches
from basketline.plans import quality
from basketline.queries.dataset import Dataset, create_temp_warehouse
from basketline.queries.shared_sql import SHARED_CTES, calendar_sql, forward_fill_sql


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read and loaded per daily file, with a running total."""
    return audits.rows_loaded(Dataset(spark, data_dir).quotes())


LOAD_AUDIT_SQL = f"""{SHARED_CTES},
files AS (
    SELECT dt, count(*) AS input_rows, (SELECT count(*) FROM daily d WHERE d.dt = q.dt) AS loaded_rows
    FROM price_quotes q GROUP BY dt)
SELECT dt, row_number() OVER (ORDER BY dt)::INT AS file_no, input_rows, loaded_rows,
    sum(loaded_rows) OVER (ORDER BY dt)::BIGINT AS running_rows
FROM files"""


def daily_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received files, late files and feeds with no delivery for each day."""
    return audits.file_deliveries(Dataset(spark, data_dir).table("source_files"))


DAILY_FILE_DELIVERIES_SQL = rf"""
WITH dated AS (
    SELECT split_part(file_path, '/', 1) AS feed, modified_at,
        try_strptime(regexp_extract(file_path, '/daily_price/daily_prices_([0-9]{{8}})\.csv$', 1), '%Y%m%d')::DATE AS dt
    FROM source_files),
spans AS (SELECT feed, min(dt) AS first_dt, max(dt) AS last_dt FROM dated GROUP BY feed)
SELECT dt, count(DISTINCT feed) AS expected_feeds, count(*) - count(modified_at) AS silent_feeds,
    count(modified_at) AS file_count, count(*) FILTER (modified_at >= dt + INTERVAL 25 HOUR) AS late_files
FROM spans JOIN ({calendar_sql("dated")}) ON dt BETWEEN first_dt AND last_dt LEFT JOIN dated USING (feed, dt)
GROUP BY dt"""


def daily_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily counts of input, valid, abnormal and forward-filled rows."""
    return quality.record_quality(
        create_temp_warehouse(spark), Dataset(spark, data_dir).quotes()
    )


DAILY_QUALITY_METRICS_SQL = f"""{SHARED_CTES},
normal AS (SELECT dt, product_id FROM flagged WHERE NOT is_abnormal),
filled AS ({forward_fill_sql("normal")})
SELECT dt,
    (SELECT count(*) FROM price_quotes WHERE dt = c.dt) AS input_rows,
    (SELECT count(DISTINCT platform) FROM price_quotes WHERE dt = c.dt) AS platform_count,
    (SELECT count(*) FROM valid WHERE dt = c.dt) AS valid_rows,
    (SELECT count(*) FROM daily WHERE dt = c.dt) AS priced_products,
    (SELECT count(*) FROM flagged WHERE dt = c.dt AND is_abnormal) AS abnormal_prices,
    (SELECT count(*) FROM filled WHERE dt = c.dt AND is_filled) AS filled_prices
FROM ({calendar_sql("price_quotes")}) c"""


def delivery_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a platform's row count is zero or far below its trailing average."""
    return audits.find_delivery_shortfalls(Dataset(spark, data_dir).quotes())


DELIVERY_SHORTFALLS_SQL = f"""
WITH starts AS (SELECT platform, min(dt) AS first_dt FROM price_quotes WHERE platform IS NOT NULL GROUP BY 1),
counts AS (
    SELECT platform, dt, count(quote_id) AS row_count
    FROM starts JOIN ({calendar_sql("price_quotes")}) ON dt >= first_dt LEFT JOIN price_quotes USING (platform, dt)
    GROUP BY 1, 2)
SELECT *,
    avg(row_count) OVER (PARTITION BY platform ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows,
    if(row_count = 0, 'missing', 'thin') AS status
FROM counts QUALIFY row_count = 0 OR row_count < usual_rows / 2"""


def quote_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes per day by outcome (used or exclusion reason), including category mismatches with ``products``."""
    dataset = Dataset(spark, data_dir)
    return audits.quote_outcomes(
        dataset.quotes(), dataset.table("products"), dataset.weights()
    )


QUOTE_CATALOG_AUDIT_SQL = f"""{SHARED_CTES},
judged AS (
    SELECT dt, product_id,
        EXISTS (FROM products WHERE product_id = q.product_id) AS is_known,
        CASE WHEN quote_id NOT IN (SELECT quote_id FROM valid) THEN 'invalid'
            WHEN NOT EXISTS (FROM products WHERE product_id = q.product_id) THEN 'unknown_product'
            WHEN NOT EXISTS (FROM entries WHERE product_id = q.product_id) THEN 'no_weight'
            WHEN NOT EXISTS (FROM matched WHERE product_id = q.product_id) THEN 'not_in_basket'
            ELSE 'used' END AS outcome,
        category_id IS NOT NULL
            AND NOT EXISTS (FROM products WHERE product_id = q.product_id AND category_id = q.category_id) AS differs
    FROM price_quotes q)
SELECT dt, outcome, count(*) AS quote_count, count(DISTINCT product_id) AS product_count,
    count(*) FILTER (is_known AND differs) AS misfiled_count
FROM judged GROUP BY 1, 2"""


def weight_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that product weights sum to one, child weights sum to the parent's, and parent id prefixes match."""
    dataset = Dataset(spark, data_dir)
    return audits.weight_sums(dataset.table("products"), dataset.dim_category())


WEIGHT_SUM_AUDIT_SQL = """
WITH sums AS (
    SELECT *,
        (SELECT count(*) FROM products WHERE category_id = c.category_id) AS product_rows,
        (SELECT sum(weight) FROM products WHERE category_id = c.category_id AND isfinite(weight)) AS product_weight,
        (SELECT count(*) FROM categories WHERE parent = c.category_id) AS child_count,
        (SELECT sum(weight) FROM categories WHERE parent = c.category_id AND isfinite(weight)) AS child_weight
    FROM categories c)
SELECT category_id, product_rows, product_weight, child_count, child_weight,
    abs(product_weight - 1) <= 0.0001 AS products_ok,
    CASE WHEN isfinite(weight) THEN abs(child_weight - weight) <= 0.0001 END AS children_ok,
    CASE WHEN parent IS NULL THEN 'root' WHEN parent NOT IN (SELECT category_id FROM categories) THEN 'unknown'
        WHEN parent // 1000000 <> category_id // 1000000 THEN 'other_branch' ELSE 'ok' END AS parent_status
FROM sums"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper price quantiles per category and month."""
    return sketches.estimate_price_quantiles(Dataset(spark, data_dir).quotes())


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and shop counts per platform and month, with totals."""
    return sketches.estimate_distinct_coverage(Dataset(spark, data_dir).quotes())


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products and shops (heavy hitters) in each platform's feed."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).quotes())
