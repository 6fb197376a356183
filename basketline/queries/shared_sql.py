"""SQL expressions and CTEs shared by the DuckDB queries."""


def round_half_even_sql(expression: str, scale: int) -> str:
    return f"round_even(({expression}) * 1e{scale}, 0) / 1e{scale}"


def geometric_mean_sql(price_col: str = "price") -> str:
    """Build an aggregate expression for the geometric mean of ``price_col``, rounded to four decimal places."""
    return round_half_even_sql(f"exp(avg(ln({price_col})))", 4)


INDEX_EXPR = "100 * sum(w * price / p0) / nullif(sum(w), 0)"
LASPEYRES_EXPR = "100 * sum(price * q0) / nullif(sum(p0 * q0), 0)"
PAASCHE_EXPR = "100 * sum(price * q) / nullif(sum(p0 * q), 0)"
INDEX_FORMULA_EXPRS = f"{LASPEYRES_EXPR} AS laspeyres, {PAASCHE_EXPR} AS paasche, sqrt(({LASPEYRES_EXPR}) * ({PAASCHE_EXPR})) AS fisher"

# The Fisher ratio of period b relative to period a.
FISHER_RATIO_EXPR = """sqrt(sum(b.price * a.q) / nullif(sum(a.price * a.q), 0)
    * sum(b.price * b.q) / nullif(sum(a.price * b.q), 0))"""


def matched(prices_table: str) -> str:
    """Build SQL that joins each row of ``prices_table`` to its base price ``p0`` and weight, once per basket entry."""
    return f"""
    SELECT p.*, b.price AS p0, e.w, e.entry_category_id, e.top_category_id
    FROM {prices_table} p
    JOIN {prices_table} b ON b.product_id = p.product_id AND b.price > 0 AND b.dt = (SELECT min(dt) FROM {prices_table})
    JOIN entries e ON e.product_id = p.product_id"""


def screen_prices_sql(prices_table: str) -> str:
    """Build SQL that adds anomaly flags and the daily category median and median absolute deviation, in ticks."""
    return f"""
    SELECT *, is_jump OR is_outlier AS is_abnormal FROM (
        SELECT *,
            coalesce(ticks > 4 * lag(ticks) OVER (PARTITION BY product_id ORDER BY dt), false) AS is_jump,
            category_id IS NOT NULL AND spread > 0 AND abs(ticks - middle) > 5 * spread AS is_outlier
        FROM (
            SELECT *, median(abs(ticks - middle)) OVER (PARTITION BY dt, category_id) AS spread
            FROM (
                SELECT *, median(ticks) OVER (PARTITION BY dt, category_id) AS middle
                FROM (SELECT *, round(price * 10000) AS ticks FROM {prices_table}))))"""


def calendar_sql(source_table: str) -> str:
    """Build SQL that generates every date from the minimum to the maximum ``dt`` in ``source_table``."""
    return f"SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM {source_table}"


def forward_fill_sql(prices_table: str, calendar_table: str = "days") -> str:
    """Build SQL that forward-fills each product's price rows for up to three days over ``calendar_table``."""
    return f"""
    SELECT p.* REPLACE (d.dt AS dt), p.dt < d.dt AS is_filled, p.dt AS source_dt
    FROM {calendar_table} d JOIN {prices_table} p ON p.dt BETWEEN d.dt - 3 AND d.dt
    QUALIFY row_number() OVER (PARTITION BY d.dt, p.product_id ORDER BY p.dt DESC) = 1"""


# Queries follow this WITH clause with a SELECT, or with a comma and additional CTEs.
SHARED_CTES = f"""
WITH RECURSIVE
valid AS (SELECT * FROM price_quotes WHERE product_id IS NOT NULL AND price > 0 AND isfinite(price)),
sold AS (SELECT * REPLACE (coalesce(sales_volume, 0) AS sales_volume) FROM valid WHERE coalesce(sales_volume, 0) >= 0),
daily AS (
    SELECT dt, product_id, {geometric_mean_sql()} AS price, arg_min(category_id, quote_id) AS category_id
    FROM valid GROUP BY ALL),
traded AS (
    SELECT dt, product_id, {geometric_mean_sql()} AS price, arg_min(category_id, quote_id) AS category_id,
        sum(sales_volume)::BIGINT AS q
    FROM sold GROUP BY ALL),
days AS ({calendar_sql("daily")}),
entries AS (
    SELECT product_id, category_id AS entry_category_id, category_id // 1000000 * 1000000 AS top_category_id,
        p.weight * c.weight AS w
    FROM products p JOIN categories c USING (category_id)
    WHERE NOT isnan(p.price) AND isfinite(p.weight * c.weight)),
matched AS ({matched("daily")}),
overall AS (SELECT dt, {INDEX_EXPR} AS index_value, count(*) AS sample_count FROM matched GROUP BY dt),
by_name AS (
    SELECT dt, c.category AS category_name, 100 * sum(w * m.price / p0) / nullif(sum(w), 0) AS index_value
    FROM matched m JOIN categories c ON c.category_id = m.top_category_id AND c.hierarchy = 1 GROUP BY ALL),
index_table AS (
    SELECT dt, '总指数' AS index_level, '__ALL__' AS category_name, 'laspeyres' AS index_type, index_value FROM overall
    UNION ALL SELECT dt, '类目指数', category_name, 'laspeyres', index_value FROM by_name),
traded_matched AS (
    SELECT t.dt, t.product_id, t.price, t.q, b.dt AS base_date, b.price AS p0, b.q AS q0
    FROM traded t JOIN traded b ON b.product_id = t.product_id AND b.price > 0 AND b.dt = (SELECT min(dt) FROM traded)),
flagged AS ({screen_prices_sql("daily")}),
listed AS (SELECT product_id, min(category_id) AS category_id FROM products WHERE category_id IS NOT NULL GROUP BY 1),
lineage AS (
    SELECT category_id, category_id AS ancestor_id, parent, [category_id] AS visited FROM categories
    UNION ALL
    SELECT l.category_id, c.category_id, c.parent, list_append(l.visited, c.category_id)
    FROM lineage l JOIN categories c ON c.category_id = l.parent WHERE NOT list_contains(l.visited, c.category_id))"""
