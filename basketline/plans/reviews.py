"""Apply manual review decisions to the overall index."""

import logging

from pyspark.sql import DataFrame

from basketline.operators.amendments import (
    any_genuine,
    apply_review_decisions,
    flag_jumps_for_review,
    find_orphan_reviews,
)
from basketline.operators.fixed_weight import index_without_held
from basketline.operators.pricing import daily_prices
from basketline.plans.notices import warn_about
from basketline.scratch import materialize
from basketline.session import run_concurrently
from basketline.sources.inputs import SCHEMAS
from basketline.sources.tables import Partitioning, TableSpec
from basketline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

HELD_PRICES = TableSpec(
    "held_prices",
    "dt DATE, product_id BIGINT, price DOUBLE, previous_dt DATE, previous_price DOUBLE",
    Partitioning.MONTH,
    order=("dt", "product_id"),
)
UNMATCHED_VERDICTS = TableSpec(
    "unmatched_verdicts", SCHEMAS["quote_reviews"], order=("review_id",)
)
REVIEWED_INDEX = TableSpec(
    "reviewed_index",
    "dt DATE, index_value DOUBLE, held_count BIGINT, released_count BIGINT",
    order=("dt",),
)


def apply_reviews(
    warehouse: Warehouse, quotes: DataFrame, reviews: DataFrame, weights: DataFrame
) -> DataFrame:
    """Drop quotes rejected in review, hold unapproved price jumps, then write and return the index.

    Held prices and reviews that reference unknown quotes are stored for follow-up.
    """
    flagged = materialize(
        flag_jumps_for_review(
            daily_prices(apply_review_decisions(quotes, reviews), any_genuine())
        )
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(HELD_PRICES).replace(flagged.filter("is_held")),
        lambda: warehouse.table(UNMATCHED_VERDICTS).replace(
            find_orphan_reviews(reviews, quotes)
        ),
        lambda: warehouse.table(REVIEWED_INDEX).replace(
            index_without_held(flagged, weights)
        ),
    )
    warn_about(
        logger,
        "verdicts name unknown quotes",
        warehouse.read(UNMATCHED_VERDICTS).select("quote_id"),
    )
    return warehouse.read(REVIEWED_INDEX)
