"""Queries that report on, export and publish the index table."""

from pyspark.sql import DataFrame, SparkSession

from basketline.filesystem import join_uri
from basketline.operators import reports
from basketline.operators.fixed_weight import latest_index_rows, overall_index
from basketline.plans import publish
from basketline.plans.gate import OVERALL_INDEX
from basketline.plans.refresh import EXPORT_FOLDER
from basketline.queries.dataset import Dataset, create_temp_warehouse
from basketline.queries.shared_sql import SHARED_CTES, round_half_even_sql
from basketline.scratch import new_scratch_path
from basketline.sources.warehouse import PRICE_INDEX


def index_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five days of the overall index as a sanity check."""
    data = Dataset(spark, data_dir)
    return reports.get_head_and_tail(overall_index(data.prices(), data.weights()))


INDEX_HEAD_TAIL_SQL = f"""{SHARED_CTES},
ends AS (
    (SELECT 'head' AS section, * FROM overall ORDER BY dt LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM overall ORDER BY dt DESC LIMIT 5))
SELECT section, row_number() OVER (PARTITION BY section ORDER BY dt)::INT AS place, dt,
    {round_half_even_sql("index_value", 2)} AS index_value
FROM ends"""


def latest_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top-level categories by their index value on the latest day."""
    data = Dataset(spark, data_dir)
    return reports.rank_categories(
        latest_index_rows(data.quotes(), data.weights(), data.dim_category())
    )


LATEST_CATEGORY_RANKING_SQL = f"""{SHARED_CTES}
SELECT row_number() OVER (ORDER BY round(n.index_value, 9) DESC NULLS LAST, category_name)::INT AS place,
    category_name, dt, {round_half_even_sql("n.index_value", 2)} AS index_value
FROM by_name n WHERE dt = (SELECT max(dt) FROM overall)"""


def monthly_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly index levels with month-on-month and year-on-year figures, comparable with official statistics."""
    return reports.compute_monthly_metrics(Dataset(spark, data_dir).index())


MONTHLY_INFLATION_SQL = f"""{SHARED_CTES},
months AS (
    SELECT category_name, date_trunc('month', dt)::DATE AS month_start, count(*) AS day_count,
        avg(index_value) AS mean_index
    FROM index_table WHERE index_value IS NOT NULL GROUP BY 1, 2)
SELECT n.*, 100 * n.mean_index / nullif(m.mean_index, 0) AS mom_index,
    100 * n.mean_index / nullif(y.mean_index, 0) AS yoy_index
FROM months n
LEFT JOIN months m ON m.category_name = n.category_name AND m.month_start = n.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.category_name = n.category_name AND y.month_start = n.month_start - INTERVAL 12 MONTH"""


def publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the overall index, blocking days when it changes by more than 50%; return each day's gate result."""
    data = Dataset(spark, data_dir)
    index_df = overall_index(data.prices(), data.weights()).select("dt", "index_value")
    return OVERALL_INDEX.publish(create_temp_warehouse(spark), index_df).series


PUBLISH_GATE_SQL = f"""{SHARED_CTES}
SELECT dt, index_value, lag(dt) OVER h AS previous_dt, index_value / nullif(lag(index_value) OVER h, 0) AS day_ratio,
    coalesce(round(day_ratio, 12) NOT BETWEEN 0.5 AND 1.5, false) AS blocked
FROM overall WINDOW h AS (ORDER BY dt)"""


def _export_reports_to_folder(spark: SparkSession, data_dir: str) -> str:
    warehouse = create_temp_warehouse(spark)
    warehouse.table(PRICE_INDEX).replace(Dataset(spark, data_dir).index())
    export_dir = join_uri(warehouse.root, EXPORT_FOLDER)
    publish.export_reports(warehouse, export_dir)
    return export_dir


def export_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index table and the series for the two trend charts; return the exported series."""
    export_dir = _export_reports_to_folder(spark, data_dir)
    return reports.build_chart_points(
        publish.TOTAL_TREND.read(spark, export_dir),
        publish.CATEGORY_TREND.read(spark, export_dir),
    )


EXPORT_TREND_REPORT_SQL = f"""{SHARED_CTES}
SELECT if(index_level = '总指数', 'total', 'category') AS chart, category_name AS series,
    row_number() OVER (PARTITION BY index_level, category_name ORDER BY dt)::INT AS point_no, dt, index_value
FROM index_table"""


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and publish the three report files, and return a manifest of the published files."""
    return publish.publish_reports(
        spark,
        _export_reports_to_folder(spark, data_dir),
        new_scratch_path(spark, "published"),
    )
