"""Scaling tests for auditing quotes against the product catalog."""

from basketline.operators.audits import quote_outcomes
from basketline.session import session_settings
from tests.support import assert_rows, day, make_df, make_quote, make_quotes_df


def test_quote_counts_are_joined_to_catalog_once(spark, writes):
    products = make_df(
        spark,
        "product_id BIGINT, category_id BIGINT",
        [(1, 7), (1, 8), (2, None), (None, 9)],
    )
    product_category_pairs = [(1, 8), (1, 9), (1, None), (2, 7), (3, 7)]
    quotes = make_quotes_df(
        spark,
        [
            make_quote(1, product, 10.0, category_id=category)
            for product, category in product_category_pairs
        ],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outcomes = quote_outcomes(quotes, products, products.filter("product_id = 1"))
    expected = [("used", 3, 1, 1), ("no_weight", 1, 1, 1), ("unknown_product", 1, 1, 0)]
    assert_rows(outcomes, [(day(1), *row) for row in expected])
    assert [(write.bounded, write.plan.count("Join")) for write in writes[-1:]] == [
        (True, 1)
    ]
