"""Jobs that archive, validate and load the source files."""

from pyspark.sql import DataFrame, SparkSession

from basketline.functions.paths import DELIVERY
from basketline.operators.basket import sku_weights
from basketline.operators.fixed_weight import overall_index
from basketline.operators.reports import get_total_series
from basketline.plans import archive, validation
from basketline.plans.load import load_warehouse
from basketline.plans.refresh import refresh
from basketline.queries.dataset import Dataset, create_temp_warehouse
from basketline.scratch import new_scratch_path
from basketline.sources.files import FileTable
from basketline.sources.warehouse import (
    DAILY_PRICES,
    DIM_CATEGORY,
    DIM_PRODUCT,
    PRICE_INDEX,
)


def archive_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted upload by copying files missing from the archive, and return each file's status."""
    dataset = Dataset(spark, data_dir)
    return archive.archive_files(
        dataset.files(),
        new_scratch_path(spark, "archive"),
        dataset.table("archive_objects"),
    ).files


ARCHIVE_RAW_FILES_SQL = r"""
WITH keyed AS (
    SELECT file_path, octet_length(file_bytes)::BIGINT AS size_bytes,
        CASE WHEN regexp_full_match(file_path, '[^/]*/(products|categories)\.csv')
            THEN regexp_replace(file_path, '/', '/raw/')
        WHEN regexp_full_match(file_path, '[^/]*/daily_price/daily_prices_[0-9]{8}\.csv')
            THEN regexp_replace(file_path, '/daily_price/(daily_prices_([0-9]{8}))', '/raw/daily_price/dt=\2/\1')
        END AS object_key
    FROM source_files)
SELECT file_path, k.object_key, k.size_bytes,
    CASE WHEN k.object_key IS NULL THEN 'ignored' WHEN a.size_bytes = k.size_bytes THEN 'skip' ELSE 'ok' END AS status
FROM keyed k LEFT JOIN archive_objects a ON a.object_key = k.object_key"""


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the name, header, field counts, types, dates and completeness of each daily source file."""
    return validation.validate_files(
        create_temp_warehouse(spark), Dataset(spark, data_dir).files()
    )


def rejected_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line of the daily files and return the rejected lines with their location and reason."""
    return validation.validate_lines(
        create_temp_warehouse(spark), Dataset(spark, data_dir).files()
    )


def load_warehouse_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV files into a warehouse and return its daily price table."""
    warehouse = create_temp_warehouse(spark)
    load_warehouse(warehouse, FileTable(Dataset(spark, data_dir).files()))
    return warehouse.read(DAILY_PRICES)


def local_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the source files and return the stored overall index with daily sample counts."""
    warehouse = create_temp_warehouse(spark, in_catalog=True)
    refresh(warehouse, FileTable(Dataset(spark, data_dir).files()), DELIVERY)
    weights = sku_weights(warehouse.read(DIM_PRODUCT), warehouse.read(DIM_CATEGORY))
    sample_counts = overall_index(warehouse.read(DAILY_PRICES), weights).select(
        "dt", "sample_count"
    )
    return get_total_series(warehouse.read(PRICE_INDEX)).join(sample_counts, "dt")
