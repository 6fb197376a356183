"""Scaling tests for average prices, where counting distinct shops per product retains nearly one row per quote."""

from basketline.operators.pricing import average_prices
from tests.support import assert_rows, make_quote, make_quotes_df


def test_means_and_shop_counts_are_computed_in_bounded_tasks(spark, writes):
    prices = average_prices(
        make_quotes_df(
            spark,
            [make_quote(1, 1, 10.0, shop_id=shop) for shop in ("a", "a", "A", None)],
        )
    )
    assert [write.bounded for write in writes] == [True]
    assert_rows(
        prices.select("mean_price", "quote_count", "shop_count"), [(10.0, 4, 2)]
    )
