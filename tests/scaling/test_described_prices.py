"""Scaling tests for the daily price table, where product names account for most of the data size."""

import re

from basketline.operators.pricing import daily_prices_with_attributes
from tests.support import get_physical_plan, make_quote, make_quotes_df


def test_names_are_sorted_by_product_and_shuffled_once(spark):
    plan = get_physical_plan(
        daily_prices_with_attributes(
            make_quotes_df(spark, [make_quote(1, 1, 10.0), make_quote(2, 1, 10.0)])
        )
    )
    assert plan.count("Exchange") == 1
    assert re.search(
        r"(?s)hashpartitioning\(product_id#\w+, _week.*Sort \[product_id", plan
    )
