"""Streaming jobs neither drop nor duplicate rows when data arrives out of order or a micro-batch fails."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from basketline.operators.reports import get_total_series
from basketline.queries import streams
from basketline.queries.dataset import Dataset
from basketline.scratch import materialize, get_shared_folder
from basketline.session import session_settings
from basketline.sources.files import stream_whole_files
from basketline.sources.inputs import BATCH_BYTES_SETTING, SCHEMAS, stream_inbox
from basketline.sources.tables import Table
from basketline.streaming import audit, feed, ingest, offers, prices
from tests.support import (
    assert_rows,
    day,
    make_quote,
    make_quotes_df,
    run_sql,
    write_files,
)
from tests.three_days import FEED_FILES


class StreamingSource:
    def __init__(self, spark, folder, table="price_quotes"):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = stream_inbox(spark, self.folder, SCHEMAS[table])

    def deliver(self, df):
        df.write.parquet(self.folder, mode="append")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingSource(spark, tmp_path / "inbox")


@pytest.fixture
def run_until(monkeypatch):
    """Run a job, injecting a failure right after the first call to the given Table method completes."""

    def run(method_name, job, *job_args):
        original = getattr(Table, method_name)

        def call_then_fail(*args, **kwargs):
            original(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patched.setattr(Table, method_name, call_then_fail)
            job(*job_args).awaitTermination()

    return run


IN_ANY_ORDER = "quote_id % 2 = 0"
IN_ARRIVAL_ORDER = "received_at < '2025-06-02'"


@pytest.mark.parametrize(
    ("job", "spec", "sql", "first_batch"),
    [
        (
            prices.upsert_daily_prices,
            prices.LIVE_PRICES,
            streams.STREAM_DAILY_PRICE_UPSERT_SQL,
            IN_ANY_ORDER,
        ),
        (
            offers.track_current_prices,
            offers.CURRENT_PRICES,
            streams.STREAM_LATEST_PRICE_SQL,
            IN_ANY_ORDER,
        ),
        (
            offers.alert_on_jumps,
            offers.JUMP_ALERTS,
            streams.STREAM_JUMP_ALERTS_SQL,
            IN_ARRIVAL_ORDER,
        ),
        (
            feed.filter_repeats,
            feed.DISTINCT_QUOTES,
            streams.STREAM_REPEAT_FILTER_SQL,
            IN_ANY_ORDER,
        ),
        (
            feed.monitor_feed,
            feed.FEED_HEALTH,
            streams.STREAM_FEED_HEALTH_SQL,
            IN_ANY_ORDER,
        ),
        (
            feed.track_shop_activity,
            feed.SHOP_PERIODS,
            streams.STREAM_SHOP_ACTIVITY_SQL,
            IN_ANY_ORDER,
        ),
    ],
    ids=["prices", "current", "jumps", "repeats", "health", "activity"],
)
def test_job_recovers_from_failures(
    spark, warehouse, messy_dir, inbox, run_until, job, spec, sql, first_batch
):
    quotes = Dataset(spark, messy_dir).quotes()
    inbox.deliver(quotes.filter(first_batch))
    run_until(
        "update" if spec.merge is None else "upsert_batch", job, warehouse, inbox.stream
    )
    inbox.deliver(quotes.filter(~F.expr(first_batch)))
    run_until("_write", job, warehouse, inbox.stream)
    job(warehouse, inbox.stream).awaitTermination()

    expected = run_sql(messy_dir, sql)
    actual = warehouse.read(spec).withColumnRenamed("received_at", "first_received_at")
    assert_rows(actual.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (prices.upsert_daily_prices, prices.LIVE_PRICES),
        (feed.filter_repeats, feed.DISTINCT_QUOTES),
        (feed.track_shop_activity, feed.SHOP_PERIODS),
        (offers.track_current_prices, offers.CURRENT_PRICES),
        (offers.alert_on_jumps, offers.RECENT_QUOTES),
    ],
    ids=["prices", "repeats", "activity", "current", "jumps"],
)
def test_late_row_does_not_rewrite_unaffected_files(spark, warehouse, inbox, job, spec):
    def ingest_and_list_files(quotes: list[dict]) -> set[str]:
        inbox.deliver(make_quotes_df(spark, quotes))
        job(warehouse, inbox.stream).awaitTermination()
        return set(warehouse.read(spec).inputFiles())

    before = ingest_and_list_files(
        [
            make_quote(day_num, product, 5.0)
            for day_num in range(1, 9)
            for product in range(500)
        ]
    )
    after = ingest_and_list_files(
        [make_quote(2, 1, 6.0, quote_id=0, received_at=datetime(2025, 6, 1))]
    )
    assert (
        all(f"dt={day(2)}" in file for file in before - after)
        and len(after - before) == 1
    )


def test_backlog_is_split_into_micro_batches(spark, warehouse, tmp_path):
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        backlog = StreamingSource(spark, tmp_path / "backlog")
    for day_num in (1, 2, 3):
        backlog.deliver(
            make_quotes_df(spark, [make_quote(day_num, 1, 5.0)]).coalesce(1)
        )
    query = offers.track_current_prices(warehouse, backlog.stream)
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_rows(
        warehouse.read(offers.CURRENT_PRICES).select("dt", "quote_count"), [(day(3), 3)]
    )


@pytest.mark.parametrize(
    "batches", [([0, 1], [2], [3]), ([0, 3], [2], [1]), ([0, 1, 3], [2])], ids=str
)
def test_alerts_are_emitted_exactly_once_across_batches(
    spark, warehouse, inbox, batches
):
    quotes = [
        make_quote(1, 1, 10.0),
        make_quote(2, 1, 10.0),
        make_quote(2, 1, 100.0),
        make_quote(2, 1, 90.0),
    ]
    for batch in batches:
        inbox.deliver(
            make_quotes_df(
                spark,
                [{**quotes[quote_id], "quote_id": quote_id} for quote_id in batch],
            )
        )
        offers.alert_on_jumps(warehouse, inbox.stream).awaitTermination()
    assert_rows(
        warehouse.read(offers.JUMP_ALERTS).drop("raised_in_batch"),
        [(2, 1, "s", 100, 1, 10, "up")],
    )


def test_scratch_tables_are_cleaned_up_between_batches(spark, warehouse, inbox):
    existing_df = materialize(spark.range(3))
    shared_dir = Path(get_shared_folder(spark))
    dirs_before = set(shared_dir.iterdir())
    query = offers.alert_on_jumps(warehouse, inbox.stream, every="100 milliseconds")
    try:
        for day_num, price in enumerate((1.0, 9.0), 1):
            inbox.deliver(
                make_quotes_df(spark, [make_quote(day_num, 1, price, quote_id=day_num)])
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(warehouse.read(offers.JUMP_ALERTS), [(2, 1, "s", 9, 1, 1, "up", 1)])
    assert set(shared_dir.iterdir()) == dirs_before and existing_df.count() == 3


def test_late_quote_merges_activity_periods_at_exact_session_gap(
    spark, warehouse, inbox
):
    start = datetime(2025, 3, 7)
    session_gap = timedelta(hours=72)
    for offsets, periods in (([0, 2], [(0, 0, 1), (2, 2, 1)]), ([1], [(0, 2, 3)])):
        inbox.deliver(
            make_quotes_df(
                spark,
                [
                    make_quote(1, 1, 1.0, received_at=start + offset * session_gap)
                    for offset in offsets
                ],
            )
        )
        feed.track_shop_activity(warehouse, inbox.stream).awaitTermination()
        expected = [
            ("s", start + first * session_gap, start + last * session_gap, count)
            for first, last, count in periods
        ]
        assert_rows(warehouse.read(feed.SHOP_PERIODS), expected)


def test_matches_corrections_that_arrive_before_quotes(
    spark, warehouse, messy_dir, inbox, tmp_path, run_until
):
    dataset = Dataset(spark, messy_dir)
    corrections = StreamingSource(spark, tmp_path / "fixes", "quote_corrections")
    job_args = warehouse, inbox.stream, corrections.stream
    corrections.deliver(dataset.table("quote_corrections"))
    audit.audit_corrections(*job_args).awaitTermination()
    inbox.deliver(dataset.quotes())
    run_until("append_batch", audit.audit_corrections, *job_args)
    audit.audit_corrections(*job_args).awaitTermination()
    expected = run_sql(messy_dir, streams.STREAM_CORRECTION_MATCH_SQL)
    assert_rows(warehouse.read(audit.CORRECTION_AUDIT).drop("issued_at"), expected)


def test_files_are_ingested_exactly_once(spark, warehouse, tmp_path, run_until):
    late_file = "daily_price/daily_prices_20250517.csv"
    folder = write_files(
        tmp_path / "feed",
        {path: text for path, text in FEED_FILES.items() if path != late_file},
    )
    run_until(
        "append_batch",
        ingest.ingest_files,
        warehouse,
        stream_whole_files(spark, folder),
    )
    write_files(tmp_path / "feed", {late_file: FEED_FILES[late_file]})
    ingest.ingest_files(warehouse, stream_whole_files(spark, folder)).awaitTermination()
    assert_rows(
        ingest.summarize_ingestion(warehouse),
        [(day(1), 1, 6, 5), (day(2), 1, 6, 6), (day(3), 1, 4, 4)],
    )
