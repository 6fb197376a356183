"""Incrementally update daily prices and the price index from the quote stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketline.functions.numbers import PRICE_DECIMALS, round_half_even
from basketline.operators.calendar import distinct_days
from basketline.operators.cleaning import valid_quotes
from basketline.plans.compute import update_index
from basketline.sources.tables import Partitioning, TableSpec
from basketline.sources.warehouse import Warehouse
from basketline.streaming.runner import start_job

# A rounded geometric mean cannot be updated with late quotes, so each row also stores the sum of log prices.
LIVE_PRICES = TableSpec(
    "live_daily_prices",
    "dt DATE, product_id BIGINT, category_id BIGINT, price DOUBLE, quote_count BIGINT, "
    "last_received_at TIMESTAMP_NTZ, log_sum DOUBLE, category_quote_id BIGINT",
    Partitioning.DAY,
    order=("dt", "category_id", "product_id"),
)


def upsert_daily_prices(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert one price per date and product, regardless of how late or how often quotes arrive."""
    return start_job(
        warehouse,
        LIVE_PRICES.name,
        _to_partial_aggregates(quotes),
        _merge_prices,
        every,
    )


def maintain_index(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert prices as in :func:`upsert_daily_prices`, then recompute the index for each batch's affected dates.

    Weights come from the dimension tables. The two jobs share a table and checkpoint, so they must not run
    concurrently. On startup, this job backfills the index for any prices the other wrote in the meantime.
    """

    def process_batch(
        batch_warehouse: Warehouse, parts: DataFrame, batch_id: int
    ) -> None:
        _merge_prices(batch_warehouse, parts, batch_id)
        update_index(batch_warehouse, LIVE_PRICES)

    if warehouse.table(LIVE_PRICES).version() is not None:
        update_index(warehouse, LIVE_PRICES)
    return start_job(
        warehouse,
        LIVE_PRICES.name,
        _to_partial_aggregates(quotes),
        process_batch,
        every,
    )


def _to_partial_aggregates(quotes: DataFrame) -> DataFrame:
    """Convert each valid quote to a partial aggregate, so new and existing rows can be merged the same way."""
    return valid_quotes(quotes).select(
        "dt",
        "product_id",
        "category_id",
        F.lit(1).alias("quote_count"),
        F.col("received_at").alias("last_received_at"),
        F.log("price").alias("log_sum"),
        F.when(F.col("category_id").isNotNull(), F.col("quote_id")).alias(
            "category_quote_id"
        ),
    )


def _merge_prices(warehouse: Warehouse, parts: DataFrame, batch_id: int) -> None:
    def merge_aggregates(existing: DataFrame) -> DataFrame:
        return (
            existing.drop("price")
            .unionByName(parts)
            .groupBy("dt", "product_id")
            .agg(
                F.min_by("category_id", "category_quote_id").alias("category_id"),
                F.min("category_quote_id").alias("category_quote_id"),
                F.sum("quote_count").alias("quote_count"),
                F.max("last_received_at").alias("last_received_at"),
                F.sum("log_sum").alias("log_sum"),
            )
            .withColumn(
                "price",
                round_half_even(
                    F.exp(F.col("log_sum") / F.col("quote_count")), PRICE_DECIMALS
                ),
            )
        )

    warehouse.table(LIVE_PRICES).update(
        merge_aggregates, distinct_days(parts), batch_id
    )
