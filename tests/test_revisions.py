"""Test repeated runs of jobs that update or append to historical data."""

import json
from datetime import datetime

import pytest

from basketline.operators.reports import get_total_series
from basketline.plans import quality, reviews
from basketline.plans.corrections import (
    merge_corrections,
    get_revised_prices,
    store_uncorrected_prices,
)
from basketline.queries.dataset import Dataset
from basketline.queries.prices import JEVONS_DAILY_PRICE_SQL
from basketline.sources.warehouse import DAILY_PRICES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    make_df,
    make_quote,
    make_quotes_df,
)


def test_merge_corrections_is_order_independent_and_idempotent(spark, warehouse):
    quotes_df = make_quotes_df(
        spark,
        [
            make_quote(1, 1, 4.0),
            make_quote(2, 1, 4.0),
            make_quote(2, 1, 9.0),
            make_quote(40, 1, 7.0),
        ],
    )
    earlier_ts = datetime(2025, 8, 1)
    later_ts = datetime(2025, 8, 2)
    key_update = (1, 2, False, day(3), 5, 2.0, earlier_ts)
    price_update = (2, 2, False, day(2), 1, 1.0, later_ts)
    deletion = (3, 4, True, day(40), None, None, earlier_ts)
    insertion = (4, 99, False, day(0), 1, 3.0, earlier_ts)

    def merge(*corrections):
        return merge_corrections(
            warehouse, quotes_df, make_df(spark, "quote_corrections", corrections)
        )

    store_uncorrected_prices(warehouse, quotes_df)
    assert merge(key_update, deletion) == [day(2), day(3), day(40)]
    assert merge(price_update, insertion) == [day(0), day(1), day(2), day(3)]
    merge(key_update, key_update, deletion)
    expected = [(day(0), 1, 3, 1, None), (day(1), 1, 4, 1, 4), (day(2), 1, 3, 2, 6)]
    assert_rows(get_revised_prices(warehouse, quotes_df), expected)


def test_incremental_quality_metrics_use_stored_price_history(spark, warehouse):
    latest_quotes = [make_quote(3, 1, 50.0)]
    earlier_quotes = [
        *(make_quote(1, product_id, 10.0) for product_id in (1, 2, 3)),
        make_quote(2, 1, None),
    ]
    expected = [
        (day(1), 3, 1, 3, 3, 0, 0),
        (day(2), 1, 1, 0, 0, 0, 3),
        (day(3), 1, 1, 1, 1, 1, 3),
    ]
    quality.record_quality(
        warehouse, make_quotes_df(spark, earlier_quotes + latest_quotes), end=day(2)
    )
    for _ in range(2):
        assert_rows(
            quality.record_quality(warehouse, make_quotes_df(spark, latest_quotes)),
            expected,
        )


def test_review_approval_releases_held_price(spark, warehouse):
    quotes_df = make_quotes_df(spark, [make_quote(1, 1, 10.0), make_quote(2, 1, 50.0)])
    weights_df = make_df(spark, "product_id BIGINT, weight DOUBLE", [(1, 1.0)])
    review_rows = [
        (1, 77, True, datetime(2025, 6, 1)),
        (2, 2, False, datetime(2025, 6, 1)),
    ]

    index_df = reviews.apply_reviews(
        warehouse,
        quotes_df,
        make_df(spark, "quote_reviews", review_rows[:1]),
        weights_df,
    )
    assert_rows(index_df, [(day(1), 100, 0, 0), (day(2), None, 1, 0)])
    assert_rows(warehouse.read(reviews.HELD_PRICES), [(day(2), 1, 50, day(1), 10)])

    index_df = reviews.apply_reviews(
        warehouse, quotes_df, make_df(spark, "quote_reviews", review_rows), weights_df
    )
    assert_rows(index_df, [(day(1), 100, 0, 0), (day(2), 500, 0, 1)])
    assert warehouse.read(reviews.HELD_PRICES).isEmpty()
    assert_rows(warehouse.read(reviews.UNMATCHED_VERDICTS), review_rows[:1])


def test_quarantine_writes_each_price_to_exactly_one_table(spark, warehouse, messy_dir):
    for _ in range(2):
        quarantined_df = quality.quarantine(
            warehouse, Dataset(spark, messy_dir).quotes()
        )
    all_prices_df = warehouse.read(DAILY_PRICES).unionByName(
        quarantined_df.drop("is_jump", "is_outlier")
    )
    assert not quarantined_df.isEmpty()
    assert_matches_sql(all_prices_df, messy_dir, JEVONS_DAILY_PRICE_SQL)
