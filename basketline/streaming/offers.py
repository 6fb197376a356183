"""Track the current price of each offer (a product at a shop) and alert on price jumps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketline.functions.quotes import JUMP_FACTOR, jump_direction
from basketline.operators.groups import Groups, materialize_lookup
from basketline.operators.shops import filter_shop_quotes
from basketline.scratch import materialize
from basketline.sources.tables import TableSpec
from basketline.sources.warehouse import Warehouse
from basketline.streaming.runner import start_job

_OFFER_KEYS = ("product_id", "shop_id")
_RECENCY_COLUMNS = ("dt", "received_at", "quote_id", "price", "platform")


def _get_latest_quotes(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy(*_OFFER_KEYS)
        .agg(
            F.max(F.struct(*_RECENCY_COLUMNS)).alias("newest"),
            F.sum("quote_count").alias("quote_count"),
        )
        .select(*_OFFER_KEYS, "newest.*", "quote_count")
    )


def _get_last_two_deliveries(quotes: DataFrame) -> DataFrame:
    delivery_keys = [*_OFFER_KEYS, "received_at"]
    recency_rank = F.row_number().over(
        Window.partitionBy(*_OFFER_KEYS).orderBy(F.desc("received_at"))
    )
    recent_deliveries = (
        quotes.select(delivery_keys)
        .distinct()
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= 2)
    )
    return quotes.join(recent_deliveries, delivery_keys, "left_semi")


def _get_active_alerts(verdicts: DataFrame) -> DataFrame:
    latest = verdicts.groupBy("quote_id").agg(
        F.max_by(F.struct(*verdicts.columns), "raised_in_batch").alias("verdict")
    )
    return latest.select("verdict.*").filter(F.col("direction").isNotNull())


CURRENT_PRICES = TableSpec(
    "current_prices",
    "product_id BIGINT, shop_id STRING, quote_id BIGINT, dt DATE, price DOUBLE, platform STRING, "
    "quote_count BIGINT, received_at TIMESTAMP_NTZ",
    order=_OFFER_KEYS,
    batched=True,
    merge=_get_latest_quotes,
)
RECENT_QUOTES = TableSpec(
    "recent_quotes",
    "product_id BIGINT, shop_id STRING, received_at TIMESTAMP_NTZ, quote_id BIGINT, price DOUBLE",
    order=_OFFER_KEYS,
    batched=True,
    merge=_get_last_two_deliveries,
)
# A row with a null direction is a tombstone that retracts an alert from an earlier batch.
JUMP_ALERTS = TableSpec(
    "jump_alerts",
    "quote_id BIGINT, product_id BIGINT, shop_id STRING, price DOUBLE, previous_quote_id BIGINT, "
    "previous_price DOUBLE, direction STRING, raised_in_batch BIGINT",
    batched=True,
    merge=_get_active_alerts,
)


def track_current_prices(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each offer's latest quote by quote date, so a late-arriving older quote never overwrites a newer one."""

    def upsert(batch_warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        batch_warehouse.table(CURRENT_PRICES).upsert_batch(batch_df, batch_id)

    offers = filter_shop_quotes(quotes).select(
        *_OFFER_KEYS, *_RECENCY_COLUMNS, F.lit(1).alias("quote_count")
    )
    return start_job(warehouse, CURRENT_PRICES.name, offers, upsert, every)


def alert_on_jumps(
    warehouse: Warehouse,
    quotes: DataFrame,
    every: str | None = None,
    factor: float = JUMP_FACTOR,
) -> StreamingQuery:
    """Append an alert for each quote more than ``factor`` times above or below the offer's previous price.

    An offer's deliveries must arrive in ``received_at`` order, but may be split arbitrarily across batches.
    If a new quote sorts immediately before a stored quote from the same delivery, the stored quote is re-evaluated.
    """

    def process_batch(
        batch_warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        # State is updated last, so a retry of an interrupted batch reads the same state.
        state_table = batch_warehouse.table(RECENT_QUOTES)
        if state_table.has_applied(batch_id):
            return
        recent_quotes = state_table.read_keys(
            materialize_lookup(batch_df.select(*_OFFER_KEYS).distinct()), batch_id
        )
        combined_quotes = (
            materialize(recent_quotes)
            .withColumn("is_new", F.lit(False))
            .unionByName(batch_df)
        )
        with_previous = Groups.of(combined_quotes, *_OFFER_KEYS).with_previous(
            "previous", ["quote_id", "price", "is_new"], ["received_at", "quote_id"]
        )
        alert_candidates = with_previous.rows.withColumns(
            {
                "previous_quote_id": F.col("previous.quote_id"),
                "previous_price": F.col("previous.price"),
                "direction": jump_direction(
                    F.col("price"), F.col("previous.price"), factor
                ),
                "raised_in_batch": F.lit(batch_id),
            }
        )
        should_emit = F.when(F.col("is_new"), F.isnotnull("direction")).otherwise(
            F.col("previous.is_new")
        )
        batch_warehouse.table(JUMP_ALERTS).append_batch(
            alert_candidates.filter(should_emit), batch_id
        )
        state_table.upsert_batch(batch_df, batch_id)

    offers = filter_shop_quotes(quotes).select(
        *_OFFER_KEYS, "received_at", "quote_id", "price", F.lit(True).alias("is_new")
    )
    return start_job(warehouse, JUMP_ALERTS.name, offers, process_batch, every)
