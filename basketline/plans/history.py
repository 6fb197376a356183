"""Full rebuild of the published index history with all business rules applied.

The steps run in this order, each on the output of the previous one:

1. Apply source corrections, which update, delete and insert quotes.
2. Drop quotes reviewed as errors. A review is ignored if its quote was corrected afterwards.
3. Aggregate quotes into daily prices with volumes.
4. Quarantine price jumps and category outliers, unless one of their quotes was reviewed as genuine.
5. Fill gaps of up to three days; after that a product is suspended.
6. Select a new base date and basket for each year, from observed prices only, and chain-link the years.
   A series that enters at a rebase is chained from that date.
7. Compute Laspeyres, Paasche and Fisher indices overall, per category and per product.
8. Block days on which the overall Laspeyres index changes by more than 50%.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import in_date_range
from basketline.operators.amendments import (
    any_genuine,
    apply_corrections,
    apply_review_decisions,
    drop_stale_reviews,
)
from basketline.operators.calendar import broadcast_calendar, last_day
from basketline.operators.gaps import fill_gaps
from basketline.operators.pricing import first_category, traded_prices
from basketline.operators.rebasing import (
    chain_from_own_base,
    join_yearly_baskets,
    yearly_base_prices,
    yearly_comparisons,
)
from basketline.operators.screening import flag_abnormal
from basketline.operators.volume_weighted import FORMULAS, SERIES_KEYS, all_levels
from basketline.plans.gate import Publication
from basketline.scratch import materialize
from basketline.session import bounded_tasks
from basketline.sources.tables import Partitioning, TableSpec
from basketline.sources.warehouse import Warehouse

HISTORY = TableSpec(
    "index_history",
    "dt DATE, index_level STRING, category_id BIGINT, product_id BIGINT, base_date DATE, "
    "laspeyres DOUBLE, paasche DOUBLE, fisher DOUBLE, "
    "chained_laspeyres DOUBLE, chained_paasche DOUBLE, chained_fisher DOUBLE, "
    "laspeyres_chained_from DATE, paasche_chained_from DATE, fisher_chained_from DATE, "
    "sample_count BIGINT, filled_count BIGINT, total_weight DOUBLE",
    Partitioning.MONTH,
    order=("index_level", "dt", "category_id", "product_id"),
)
HISTORY_QUARANTINE = TableSpec(
    "history_quarantine",
    "dt DATE, product_id BIGINT, category_id BIGINT, price DOUBLE, is_jump BOOLEAN, is_outlier BOOLEAN",
    Partitioning.MONTH,
    order=("dt", "product_id"),
)
HISTORY_PUBLICATION = Publication(
    "index_history", tuple(f"chained_{formula}" for formula in FORMULAS)
)


def build_screened_prices(
    quotes: DataFrame, corrections: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build daily traded prices and flag those to quarantine with ``is_held`` (steps 1 to 4)."""
    cleaned_quotes = apply_review_decisions(
        apply_corrections(quotes, corrections), drop_stale_reviews(reviews, corrections)
    )
    flagged = flag_abnormal(
        materialize(traded_prices(cleaned_quotes, first_category(), any_genuine()))
    )
    return flagged.withColumn("is_held", F.col("is_abnormal") & ~F.col("is_genuine"))


def compute_chained_indices(
    screened_prices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    base_date: date | None = None,
) -> DataFrame:
    """Compute each series against its year's base and chain-link it back to its own first base (steps 5 to 7)."""
    accepted = screened_prices.filter(~F.col("is_held")).select(
        "dt", "product_id", "price", "sales_volume"
    )
    filled = materialize(
        fill_gaps(accepted, until=last_day(screened_prices)).drop("source_dt")
    )
    comparisons = yearly_comparisons(
        filled,
        can_be_base=~F.col("is_filled") & in_date_range(F.col("dt"), base_date, None),
    )
    matched = join_yearly_baskets(
        filled, comparisons, yearly_base_prices(accepted, comparisons, "sales_volume")
    )
    with_filled_count = matched.withColumn(
        "filled_count", F.col("is_filled").cast("bigint")
    )
    level_indices = all_levels(
        with_filled_count, products, categories, counters=["filled_count"]
    )
    indices = level_indices.join(broadcast_calendar(comparisons), ["dt", "base_date"])
    return chain_from_own_base(indices, FORMULAS, SERIES_KEYS).withColumnRenamed(
        "base_sales", "total_weight"
    )


def rebuild_history(
    warehouse: Warehouse,
    quotes: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    corrections: DataFrame,
    reviews: DataFrame,
    base_date: date | None = None,
) -> DataFrame:
    """Overwrite the quarantine and history tables and publish the overall series.

    Returns the history with a ``blocked`` flag per day. The history starts on the first day with an
    accepted price, or the first such day on or after ``base_date`` if given.
    """
    with bounded_tasks(warehouse.spark, quotes.count()):
        screened_prices = materialize(
            build_screened_prices(quotes, corrections, reviews)
        )
        warehouse.table(HISTORY_QUARANTINE).replace(screened_prices.filter("is_held"))
        warehouse.table(HISTORY).replace(
            compute_chained_indices(screened_prices, products, categories, base_date)
        )
    history = warehouse.read(HISTORY)
    outcome = HISTORY_PUBLICATION.publish(
        warehouse, history.filter(F.col("index_level") == "overall")
    )
    return history.join(
        broadcast_calendar(outcome.series.select("dt", "blocked")), "dt"
    )
