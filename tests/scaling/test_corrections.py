"""Tests that merging corrections limits the shuffle to the affected quotes."""

from datetime import datetime

from basketline.plans.corrections import (
    merge_corrections,
    get_revised_prices,
    store_uncorrected_prices,
)
from tests.support import assert_rows, day, make_df, make_quote, make_quotes_df


def test_stored_prices_are_bloom_filtered_before_joining_corrections(
    spark, warehouse, writes
):
    quotes = make_quotes_df(spark, [make_quote(1, 1, 10.0), make_quote(1, 2, 20.0)])
    corrections = make_df(
        spark,
        "quote_corrections",
        [(1, 1, False, day(1), 1, 11.0, datetime(2026, 1, 1))],
    )
    store_uncorrected_prices(warehouse, quotes)
    merge_corrections(warehouse, quotes, corrections)
    assert_rows(
        get_revised_prices(warehouse, quotes),
        [(day(1), 1, 11.0, 1, 10.0), (day(1), 2, 20.0, 1, 20.0)],
    )
    *_, merge_write = (
        write for write in writes if write.path.endswith("fact_sku_daily_price")
    )
    assert merge_write.bounded and "bit_or" in merge_write.plan
