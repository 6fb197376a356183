"""Quote feed monitoring: deduplication, hourly health metrics and shop activity sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketline.functions.quotes import is_late, is_valid_quote, platform_or_unknown
from basketline.layout import WEEK_COLUMN, repartition_by_week
from basketline.operators.calendar import distinct_days
from basketline.operators.pricing import quote_count
from basketline.scratch import materialize
from basketline.session import bounded_tasks, session_settings
from basketline.sources.inputs import QUOTE_COLUMNS
from basketline.sources.tables import Partitioning, TableSpec
from basketline.sources.warehouse import Warehouse
from basketline.streaming.runner import start_job

SESSION_GAP = timedelta(hours=72)

DISTINCT_QUOTES = TableSpec(
    "distinct_quotes",
    f"{QUOTE_COLUMNS}, copies BIGINT",
    Partitioning.DAY,
    ("dt", "quote_id"),
)
FEED_HEALTH = TableSpec(
    "feed_health",
    "hour_start TIMESTAMP_NTZ, platform STRING, quote_count BIGINT, invalid_count BIGINT, late_count BIGINT, "
    "oldest_dt DATE",
    Partitioning.MONTH,
    order=("hour_start", "platform"),
    dated_by="hour_start",
)


def _merge_sessions(stretches: DataFrame) -> DataFrame:
    shop_window = Window.partitionBy("shop_id").orderBy("started_at")
    previous_end = F.max("last_seen_at").over(
        shop_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.withColumn(
            "after_silence", F.col("started_at") > previous_end + F.lit(SESSION_GAP)
        )
        .withColumn("period_no", F.count_if("after_silence").over(shop_window))
        .groupBy("shop_id", "period_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("quote_count").alias("quote_count"),
        )
    )


SHOP_PERIODS = TableSpec(
    "shop_periods",
    "shop_id STRING, started_at TIMESTAMP_NTZ, last_seen_at TIMESTAMP_NTZ, quote_count BIGINT",
    order=("shop_id", "started_at"),
    batched=True,
    merge=_merge_sessions,
)


def filter_repeats(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate quotes, keeping the lowest ID, the earliest arrival time and the number of ``copies``.

    Duplicates share a date, so each batch is compared only with existing quotes for the dates it contains.
    """
    dedup_keys = [
        name for name in quotes.columns if name not in ("quote_id", "received_at")
    ]

    def upsert(batch_warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        def deduplicate(existing: DataFrame) -> DataFrame:
            combined_quotes = repartition_by_week(
                existing.unionByName(batch_df), "product_id", "shop_id"
            )
            return combined_quotes.groupBy(WEEK_COLUMN, *dedup_keys).agg(
                F.min("quote_id").alias("quote_id"),
                F.min("received_at").alias("received_at"),
                F.sum("copies").alias("copies"),
            )

        counts_by_date = dict(batch_df.groupBy("dt").count().collect())
        with bounded_tasks(batch_warehouse.spark, sum(counts_by_date.values())):
            batch_warehouse.table(DISTINCT_QUOTES).update(
                deduplicate, sorted(counts_by_date), batch_id
            )

    # A streaming query uses the file split settings that were in effect when it started.
    with bounded_tasks(quotes.sparkSession):
        return start_job(
            warehouse,
            DISTINCT_QUOTES.name,
            quotes.withColumn("copies", F.lit(1)),
            upsert,
            every,
        )


def monitor_feed(
    warehouse: Warehouse,
    quotes: DataFrame,
    every: str | None = None,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Count total, invalid and late quotes per platform and hour of arrival.

    There is one row per hour and platform regardless of quote volume, so Spark's state store
    can hold them all in a few ``state_partitions``. Update mode emits only the rows that changed.
    """
    join_keys = ["hour_start", "platform"]
    hourly_counts = (
        quotes.groupBy(F.window("received_at", "1 hour"), platform_or_unknown())
        .agg(
            quote_count(),
            F.count_if(~is_valid_quote()).alias("invalid_count"),
            F.count_if(is_late()).alias("late_count"),
            F.min("dt").alias("oldest_dt"),
        )
        .withColumn("hour_start", F.col("window.start"))
        .drop("window")
    )

    def upsert(batch_warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        batch_warehouse.table(FEED_HEALTH).update(
            lambda existing: existing.join(updates, join_keys, "left_anti").unionByName(
                updates
            ),
            distinct_days(updates, "hour_start"),
            batch_id,
        )

    with session_settings(
        quotes.sparkSession, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        return start_job(
            warehouse, FEED_HEALTH.name, hourly_counts, upsert, every, mode="update"
        )


def track_shop_activity(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize each shop's quotes, starting a new session after a gap longer than :data:`SESSION_GAP`.

    Quotes are pre-aggregated per shop in tumbling windows of that length, which cannot span two sessions.
    A high-volume shop therefore adds few rows to the merge, and a late quote can still join two sessions.
    """
    tumbling_window = F.window(
        "received_at", f"{int(SESSION_GAP.total_seconds())} seconds"
    )

    def upsert(batch_warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = batch_df.groupBy("shop_id", tumbling_window).agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("last_seen_at"),
            quote_count(),
        )
        batch_warehouse.table(SHOP_PERIODS).upsert_batch(partial_sessions, batch_id)

    shop_events = quotes.filter(F.col("shop_id").isNotNull()).select(
        "shop_id", "received_at"
    )
    return start_job(warehouse, SHOP_PERIODS.name, shop_events, upsert, every)
