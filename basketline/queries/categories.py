"""Queries for the category hierarchy and the price indices at each level."""

from pyspark.sql import DataFrame, SparkSession

from basketline.operators import hierarchy
from basketline.operators.fixed_weight import listed_category_index
from basketline.operators.reports import find_turning_points
from basketline.queries.dataset import Dataset
from basketline.queries.shared_sql import INDEX_EXPR, SHARED_CTES


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each category by following parent links to any depth."""
    return hierarchy.ancestors(Dataset(spark, data_dir).dim_category())


CATEGORY_ANCESTORS_SQL = f"""{SHARED_CTES}
SELECT l.category_id, ancestor_id, len(visited)::INT - 1 AS distance, hierarchy AS ancestor_level,
    category AS ancestor_name
FROM lineage l JOIN categories c ON c.category_id = ancestor_id"""


def category_index_any_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily index of every category, at any level, over all products in its subtree."""
    dataset = Dataset(spark, data_dir)
    return hierarchy.index_at_every_level(
        dataset.prices(), dataset.weights(), dataset.dim_category()
    )


CATEGORY_INDEX_ANY_LEVEL_SQL = f"""{SHARED_CTES},
levels AS (SELECT category_id AS ancestor_id, hierarchy FROM categories)
SELECT dt, ancestor_id AS category_id, hierarchy, {INDEX_EXPR} AS index_value, count(*) AS sample_count
FROM matched JOIN lineage l ON l.category_id = entry_category_id JOIN levels USING (ancestor_id) GROUP BY 1, 2, 3"""


def rollup_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leaf indices to the overall index, averaging by category weight at each level."""
    dataset = Dataset(spark, data_dir)
    return hierarchy.roll_up(
        dataset.prices(), dataset.dim_product(), dataset.dim_category()
    )


ROLLUP_BOTTOM_UP_SQL = f"""{SHARED_CTES},
links AS (
    SELECT c.category_id, c.parent, c.weight
    FROM categories c JOIN categories p ON p.category_id = c.parent AND c.hierarchy = p.hierarchy + 1
    UNION ALL SELECT category_id, NULL, weight FROM categories WHERE hierarchy = 1),
leaves AS (
    SELECT d.dt, c.hierarchy, c.category_id,
        100 * sum(p.weight * d.price / b.price) / nullif(sum(p.weight), 0) AS index_value
    FROM daily d JOIN daily b ON b.product_id = d.product_id AND b.price > 0 AND b.dt = (SELECT min(dt) FROM daily)
    JOIN products p ON p.product_id = d.product_id JOIN categories c ON c.category_id = p.category_id
    WHERE NOT isnan(p.price) AND isfinite(p.weight) AND NOT EXISTS (FROM links WHERE parent = c.category_id)
    GROUP BY 1, 2, 3 HAVING index_value IS NOT NULL),
climb AS (
    SELECT *, (SELECT max(hierarchy) FROM categories) AS level FROM leaves
    UNION ALL (
        SELECT * REPLACE (level - 1 AS level) FROM climb WHERE hierarchy < level
        UNION ALL
        SELECT dt, level - 1, parent, sum(weight * index_value) / sum(weight), level - 1
        FROM climb JOIN links USING (category_id) WHERE hierarchy = level AND isfinite(weight)
        GROUP BY dt, level, parent HAVING sum(weight) <> 0))
SELECT dt, hierarchy, category_id, index_value FROM climb WHERE hierarchy = level"""


def category_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks and troughs of each category's price cycle."""
    dataset = Dataset(spark, data_dir)
    return find_turning_points(
        listed_category_index(dataset.prices(), dataset.weights())
    )


CATEGORY_TURNING_POINTS_SQL = f"""{SHARED_CTES},
series AS (SELECT entry_category_id AS category_id, dt, {INDEX_EXPR} AS value FROM matched GROUP BY 1, 2),
smooth AS (
    SELECT category_id, dt, median(value) OVER (
        PARTITION BY category_id ORDER BY dt RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING
    ) AS smoothed FROM series WHERE value IS NOT NULL)
SELECT category_id, dt,
    CASE WHEN smoothed - max(smoothed) OVER past >= 1e-9 AND max(smoothed) OVER future - smoothed < 1e-9 THEN 'peak'
        WHEN min(smoothed) OVER past - smoothed >= 1e-9 AND smoothed - min(smoothed) OVER future < 1e-9 THEN 'trough'
    END AS kind, smoothed
FROM smooth
WINDOW own AS (PARTITION BY category_id ORDER BY dt),
    past AS (own RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
    future AS (own RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 30 DAY FOLLOWING)
QUALIFY kind IS NOT NULL AND count(*) OVER past >= 15 AND count(*) OVER future >= 15"""
