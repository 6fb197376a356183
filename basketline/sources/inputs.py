"""Schemas and readers for the typed but uncleaned input tables, each a Parquet file or folder in one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketline.filesystem import join_uri

BATCH_BYTES_SETTING = "spark.basketline.batchBytes"
DEFAULT_BATCH_BYTES = 16 * 2**30

QUOTE_COLUMNS = (
    "quote_id BIGINT, dt DATE, product_id BIGINT, category_id BIGINT, name STRING, price DOUBLE, "
    "change_date STRING, platform STRING, shop_id STRING, sales_volume BIGINT, received_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    "price_quotes": QUOTE_COLUMNS,
    "products": "product_id BIGINT, category_id BIGINT, name STRING, weight DOUBLE, price DOUBLE, change_count BIGINT",
    "categories": "category_id BIGINT, category STRING, hierarchy INT, weight DOUBLE, price DOUBLE, parent BIGINT",
    "source_files": "file_path STRING, modified_at TIMESTAMP_NTZ, file_bytes BINARY",
    "archive_objects": "object_key STRING, size_bytes BIGINT, uploaded_at TIMESTAMP_NTZ",
    "quote_corrections": (
        "correction_id BIGINT, quote_id BIGINT, withdrawn BOOLEAN, dt DATE, product_id BIGINT, price DOUBLE, "
        "issued_at TIMESTAMP_NTZ"
    ),
    "quote_reviews": "review_id BIGINT, quote_id BIGINT, is_error BOOLEAN, reviewed_at TIMESTAMP_NTZ",
    "official_cpi": "category_id BIGINT, ref_month DATE, mom_index DOUBLE, released_on DATE",
}


def input_path(data_dir: str, table_name: str) -> str:
    return join_uri(data_dir, f"{table_name}.parquet")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def stream_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    file_format: str = "parquet",
    split_backlog: bool = True,
) -> DataFrame:
    """Stream rows from files that arrive anywhere under ``inbox``.

    By default Spark ignores files more than a week older than the newest, so ``maxFileAge`` is raised to include them.
    With ``split_backlog``, :data:`BATCH_BYTES_SETTING` caps the micro-batch size; a larger file gets its own batch.
    """
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if split_backlog:
        options["maxBytesPerTrigger"] = spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        )
    return spark.readStream.load(str(inbox), file_format, schema, **options)
