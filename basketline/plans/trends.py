"""Write the volume-weighted result table and export individual series as JSON."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.operators.reports import trend
from basketline.operators.volume_weighted import SERIES_KEYS, coverage_rows
from basketline.sources.exports import write_json_file
from basketline.sources.tables import Partitioning, TableSpec
from basketline.sources.warehouse import Warehouse

INDEX_RESULTS = TableSpec(
    "index_results",
    "dt DATE, index_level STRING, category_id BIGINT, product_id BIGINT, index_type STRING, index_value DOUBLE, "
    "base_date DATE, sample_count BIGINT, total_weight DOUBLE, created_at TIMESTAMP",
    Partitioning.MONTH,
    order=("dt", *SERIES_KEYS, "index_type"),
)


def store_results(warehouse: Warehouse, levels: DataFrame) -> DataFrame:
    """Overwrite the result table with one row per series, day and formula in ``levels``, and return it."""
    warehouse.table(INDEX_RESULTS).replace(
        coverage_rows(levels).withColumn("created_at", F.current_timestamp())
    )
    return warehouse.read(INDEX_RESULTS)


def export_trend(
    warehouse: Warehouse,
    output_path: str,
    level: str = "overall",
    formulas: Sequence[str] = ("laspeyres", "fisher"),
    category_id: int | None = None,
    product_id: int | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write one series to ``output_path`` as JSON, sorted by date, and return the exported records.

    Passing ``start`` or ``end`` prunes the month partitions outside that range.
    """
    series = trend(
        warehouse.read(INDEX_RESULTS, start, end),
        level,
        formulas,
        category_id,
        product_id,
    )
    write_json_file(series, output_path, ("dt", "index_type"))
    return warehouse.spark.read.json(str(output_path), series.schema)
