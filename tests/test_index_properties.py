"""Test price index invariants that must hold for any input."""

import pytest
from pyspark.sql import functions as F

from basketline.operators.basket import join_basket
from basketline.operators.fixed_weight import overall_index
from basketline.operators.pricing import daily_prices_with_attributes
from basketline.queries.dataset import Dataset
from tests.support import assert_rows, day, collect_sorted_rows

TOLERANCE = 1e-9


@pytest.fixture
def data(spark, messy_dir):
    return Dataset(spark, messy_dir)


def triple_on_day_two(df, *columns):
    return df.withColumns(
        {
            name: F.col(name) * F.when(F.col("dt") == day(2), 3).otherwise(1)
            for name in columns
        }
    )


def test_index_starts_at_100_and_is_bounded_by_price_relatives(data):
    prices_df = data.prices()
    weights_df = data.weights().filter("weight > 0")
    price_relative = 100 * F.col("price") / F.col("base_price")
    bounds_df = (
        join_basket(prices_df, weights_df)
        .groupBy("dt")
        .agg(F.min(price_relative), F.max(price_relative))
    )
    daily_rows = collect_sorted_rows(
        bounds_df.join(overall_index(prices_df, weights_df).drop("sample_count"), "dt")
    )
    assert daily_rows[0][-1] == 100
    assert all(
        low - TOLERANCE <= value <= high + TOLERANCE
        for _, low, high, value in daily_rows
    )


def test_daily_prices_are_independent_of_quote_order(data):
    shuffled_df = data.quotes().repartition(7).sortWithinPartitions(F.desc("quote_id"))
    assert_rows(
        daily_prices_with_attributes(shuffled_df),
        daily_prices_with_attributes(data.quotes()),
        within=0,
    )
