"""Match corrections to their original quotes to build an audit trail by shop."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketline.functions.dates import date_range
from basketline.sources.tables import Partitioning, TableSpec
from basketline.sources.warehouse import Warehouse
from basketline.streaming.runner import start_job

RECEIVED_QUOTES = TableSpec(
    "received_quotes",
    "quote_id BIGINT, received_at TIMESTAMP_NTZ, shop_id STRING, old_price DOUBLE",
    Partitioning.DAY,
    dated_by="received_at",
    batched=True,
)
CORRECTION_AUDIT = TableSpec(
    "correction_audit",
    "correction_id BIGINT, quote_id BIGINT, withdrawn BOOLEAN, is_matched BOOLEAN, shop_id STRING, "
    "old_price DOUBLE, new_price DOUBLE, issued_at TIMESTAMP_NTZ",
    Partitioning.DAY,
    order=("correction_id",),
    dated_by="issued_at",
)

MATCH_DAYS = 7

_CORRECTION_COLUMNS = (
    "correction_id",
    "quote_id",
    "withdrawn",
    "new_price",
    "issued_at",
)


def audit_corrections(
    warehouse: Warehouse,
    quotes: DataFrame,
    corrections: DataFrame,
    every: str | None = None,
    match_days: int = MATCH_DAYS,
) -> StreamingQuery:
    """Store each correction once, matched to its quote if issued within ``match_days`` of the quote's arrival.

    Either side of the join may be read first: new corrections are matched against quotes received in the
    preceding ``match_days``, and new quotes trigger rematching of corrections issued in the following ``match_days``.
    """
    match_window = timedelta(days=match_days)

    def process_batch(
        batch_warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        quotes_table = batch_warehouse.table(RECEIVED_QUOTES)
        quotes_table.append_batch(
            batch_df.filter(F.col("correction_id").isNull()), batch_id
        )
        issue_dates = _get_affected_issue_dates(batch_df, match_window)
        candidates = quotes_table.read_days(
            {
                day
                for issued in issue_dates
                for day in date_range(issued - match_window, issued)
            }
        )
        new_corrections = batch_df.filter(F.col("correction_id").isNotNull()).select(
            *_CORRECTION_COLUMNS
        )
        batch_warehouse.table(CORRECTION_AUDIT).update(
            lambda existing: _match_corrections_to_quotes(
                existing.select(*_CORRECTION_COLUMNS)
                .unionByName(new_corrections)
                .distinct(),
                candidates,
                match_window,
            ),
            issue_dates,
            batch_id,
        )

    events = quotes.select(
        "quote_id", "received_at", "shop_id", F.col("price").alias("old_price")
    ).unionByName(
        corrections.withColumnRenamed("price", "new_price").select(
            *_CORRECTION_COLUMNS
        ),
        allowMissingColumns=True,
    )
    return start_job(warehouse, CORRECTION_AUDIT.name, events, process_batch, every)


def _get_affected_issue_dates(
    batch_df: DataFrame, match_window: timedelta
) -> set[date]:
    dates = (
        batch_df.select(
            F.col("issued_at").cast("date"), F.col("received_at").cast("date")
        )
        .distinct()
        .collect()
    )
    return {
        day
        for issued, received in dates
        for day in (
            [issued] if issued else date_range(received, received + match_window)
        )
    }


def _match_corrections_to_quotes(
    corrections: DataFrame, quotes: DataFrame, match_window: timedelta
) -> DataFrame:
    # Corrections are the smaller side of the join. Semi-join on them first to avoid shuffling all quotes.
    referenced_quotes = quotes.join(corrections, "quote_id", "left_semi")
    in_window = F.coalesce(
        F.col("issued_at").between(
            F.col("received_at"), F.col("received_at") + F.lit(match_window)
        ),
        F.lit(False),
    )
    return corrections.join(referenced_quotes, "quote_id", "left").withColumns(
        {
            "is_matched": in_window,
            **{
                name: F.when(in_window, F.col(name))
                for name in ("shop_id", "old_price")
            },
        }
    )
