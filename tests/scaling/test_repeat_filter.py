"""Scaling tests for quote deduplication, where row order matters because full rows are shuffled."""

from basketline.streaming.feed import DISTINCT_QUOTES, filter_repeats
from basketline.streaming.runner import replay
from tests.support import assert_rows, make_quote, make_quotes_df


def test_deduplication_partitions_by_offer_and_week_in_bounded_tasks(
    spark, warehouse, writes
):
    quotes = make_quotes_df(
        spark,
        [
            make_quote(1, None, 10.0),
            make_quote(1, None, 10.0),
            make_quote(2, None, 10.0),
        ],
    )
    replay(filter_repeats, warehouse, [(quotes, "received_at")], deliveries=1)
    assert_rows(
        warehouse.read(DISTINCT_QUOTES).select("quote_id", "copies"), [(1, 2), (3, 1)]
    )
    assert "hashpartitioning(product_id" in writes[-1].plan and all(
        write.bounded for write in writes
    )
