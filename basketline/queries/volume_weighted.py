"""Price indices weighted by sales volume, and multilateral indices that include new products."""

from pyspark.sql import DataFrame, SparkSession

from basketline.filesystem import join_uri
from basketline.operators import multilateral, volume_weighted
from basketline.operators.pricing import positive_prices
from basketline.plans import trends
from basketline.queries.dataset import Dataset, create_temp_warehouse
from basketline.queries.shared_sql import (
    FISHER_RATIO_EXPR,
    INDEX_FORMULA_EXPRS,
    SHARED_CTES,
)
from basketline.scratch import materialize


def volume_weighted_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall Laspeyres, Paasche and Fisher indices per day."""
    return volume_weighted.indices_by(
        volume_weighted.match_base(Dataset(spark, data_dir).traded_prices()), "dt"
    )


VOLUME_WEIGHTED_INDICES_SQL = f"""{SHARED_CTES}
SELECT dt, {INDEX_FORMULA_EXPRS}, count(*) AS sample_count FROM traded_matched GROUP BY dt"""


def index_with_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return all three indices at overall, category and product level, with their sample counts."""
    dataset = Dataset(spark, data_dir)
    matched_df = volume_weighted.match_base(dataset.traded_prices())
    indices_df = volume_weighted.all_levels(
        matched_df, dataset.table("products"), dataset.dim_category()
    )
    return trends.store_results(create_temp_warehouse(spark), indices_df).drop(
        "created_at"
    )


INDEX_WITH_COVERAGE_SQL = f"""{SHARED_CTES},
members AS (
    SELECT *, 'overall' AS index_level, NULL::BIGINT AS category_id, NULL::BIGINT AS sku FROM traded_matched
    UNION ALL SELECT *, 'sku', NULL, product_id FROM traded_matched
    UNION ALL SELECT m.*, 'category', ancestor_id, NULL
    FROM traded_matched m JOIN listed USING (product_id) JOIN lineage USING (category_id)),
wide AS (
    SELECT dt, index_level, category_id, sku, base_date, {INDEX_FORMULA_EXPRS},
        count(*) AS sample_count, sum(p0 * q0) AS total_weight
    FROM members GROUP BY 1, 2, 3, 4, 5)
SELECT dt, index_level, category_id, sku AS product_id, unnest(['laspeyres', 'paasche', 'fisher']) AS index_type,
    unnest([laspeyres, paasche, fisher]) AS index_value, base_date, sample_count, total_weight
FROM wide"""


def trend_query_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the overall Laspeyres and Fisher trend from the stored result table as JSON; return its records."""
    warehouse = create_temp_warehouse(spark)
    matched_df = volume_weighted.match_base(Dataset(spark, data_dir).traded_prices())
    trends.store_results(warehouse, volume_weighted.overall_level(matched_df))
    return trends.export_trend(warehouse, join_uri(warehouse.root, "trend.json"))


TREND_QUERY_JSON_SQL = f"""
SELECT dt, unnest(['laspeyres', 'fisher']) AS index_type, unnest([laspeyres, fisher]) AS index_value
FROM ({VOLUME_WEIGHTED_INDICES_SQL})"""


def long_tail_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate price indices for the top 20% of products by base-date revenue and for the long tail."""
    return volume_weighted.head_and_tail_indices(
        Dataset(spark, data_dir).traded_prices()
    )


LONG_TAIL_INDEX_SQL = f"""{SHARED_CTES},
segments AS (
    SELECT product_id, row_number() OVER (ORDER BY round(p0 * 10000)::HUGEINT * q0 DESC, product_id) AS place,
        if(place <= (count(*) OVER () + 4) // 5, 'head', 'tail') AS segment
    FROM traded_matched WHERE dt = base_date)
SELECT dt, segment, {INDEX_FORMULA_EXPRS}, count(*) AS sample_count
FROM traded_matched JOIN segments USING (product_id) GROUP BY dt, segment"""


def chained_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily chained Fisher index alongside the fixed-base Fisher index."""
    return volume_weighted.chained_fisher(
        materialize(positive_prices(Dataset(spark, data_dir).traded_prices()))
    )


CHAINED_DAILY_INDEX_SQL = f"""{SHARED_CTES},
prices AS (SELECT * FROM traded WHERE price > 0),
steps AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS day_before, min(dt) OVER () AS first_day FROM prices GROUP BY dt),
ratios AS (
    SELECT s.dt, a.dt AS against, {FISHER_RATIO_EXPR} AS ratio
    FROM (SELECT DISTINCT dt, unnest([day_before, first_day]) AS other FROM steps) s
    JOIN prices b ON b.dt = s.dt JOIN prices a ON a.dt = s.other AND a.product_id = b.product_id GROUP BY 1, 2)
SELECT s.dt, l.ratio AS link, 100 * coalesce(product(l.ratio) OVER (ORDER BY s.dt), 1) AS chained_index,
    100 * d.ratio AS direct_index
FROM steps s LEFT JOIN ratios l ON l.dt = s.dt AND l.against = day_before
LEFT JOIN ratios d ON d.dt = s.dt AND d.against = first_day"""


def multilateral_fisher_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly GEKS-Fisher index, which includes new products without chain drift."""
    return multilateral.geks_index(Dataset(spark, data_dir).quotes())


MULTILATERAL_FISHER_INDEX_SQL = f"""{SHARED_CTES},
monthly AS (
    SELECT date_trunc('month', dt)::DATE AS month_start, product_id, exp(avg(ln(price))) AS price,
        sum(sales_volume) AS q
    FROM sold GROUP BY 1, 2),
ratios AS (
    SELECT a.month_start AS origin, b.month_start, {FISHER_RATIO_EXPR} AS ratio
    FROM monthly a JOIN monthly b USING (product_id) GROUP BY 1, 2)
SELECT t.month_start, 100 * exp(avg(ln(k.ratio * t.ratio))) AS index_value, count(k.ratio * t.ratio) AS link_months
FROM ratios t LEFT JOIN ratios k ON k.month_start = t.origin AND k.origin = (SELECT min(month_start) FROM monthly)
GROUP BY 1"""


def time_product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily time-product dummy index to all prices, including those of new, paused and delisted products."""
    return multilateral.time_product_dummy_index(Dataset(spark, data_dir).prices())
