"""Ingest daily CSV files as they arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketline.functions.paths import DELIVERY
from basketline.plans.validation import ACCEPTED_LINES
from basketline.sources.files import FileTable
from basketline.sources.records import open_daily_files, quote_lines
from basketline.sources.tables import TableSpec
from basketline.sources.warehouse import Warehouse
from basketline.streaming.runner import start_job

CLEAN_LINES = replace(ACCEPTED_LINES, name="clean_lines", batched=True)
INGESTED_FILES = TableSpec(
    "ingested_files", "file_path STRING, dt DATE, size_bytes BIGINT", batched=True
)


def ingest_files(
    warehouse: Warehouse, delivered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each daily file's valid lines to the clean layer and record the file as ingested, exactly once."""

    def process_batch(
        batch_warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        files = FileTable(batch_df)
        daily_files = open_daily_files(files)
        valid_lines = (
            quote_lines(files, daily_files)
            .filter(F.col("reason").isNull())
            .withColumnRenamed("position", "line_no")
        )
        batch_warehouse.table(CLEAN_LINES).append_batch(valid_lines, batch_id)
        batch_warehouse.table(INGESTED_FILES).append_batch(
            daily_files.withColumn("size_bytes", F.length("file_bytes")), batch_id
        )

    return start_job(
        warehouse,
        CLEAN_LINES.name,
        delivered.filter(DELIVERY.day().isNotNull()),
        process_batch,
        every,
    )


def summarize_ingestion(warehouse: Warehouse) -> DataFrame:
    """Return daily counts of ingested files, valid lines and distinct products."""
    file_counts = (
        warehouse.read(INGESTED_FILES)
        .groupBy("dt")
        .agg(F.count("*").alias("file_count"))
    )
    line_counts = (
        warehouse.read(CLEAN_LINES)
        .groupBy("dt")
        .agg(
            F.count("*").alias("kept_lines"),
            F.count_distinct("product_id").alias("product_count"),
        )
    )
    return file_counts.join(line_counts, "dt", "left").fillna(0)
