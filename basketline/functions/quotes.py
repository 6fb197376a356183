"""Business rules for quotes: validity, late arrival, top-level category and price jumps."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last six digits of a category id encode the levels below its top-level category.
TOP_LEVEL_STEP = 1_000_000

# A day's quotes are due at 01:00 on the next day.
LATE_THRESHOLD_HOURS = 25

# A price increase of more than 300% counts as a jump.
JUMP_FACTOR = 4.0


def has_usable_price() -> Column:
    """Check that the price is positive and finite. Both comparisons support Parquet predicate pushdown."""
    price = F.col("price")
    return price.isNotNull() & (price > 0) & (price < math.inf)


def is_valid_quote() -> Column:
    """Check that the quote has a product id and a usable price. The result is never null."""
    return F.col("product_id").isNotNull() & has_usable_price()


def is_late() -> Column:
    """Check whether the quote missed the cutoff for its daily run."""
    cutoff = F.col("dt").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(LATE_THRESHOLD_HOURS)
    )
    return F.col("received_at") >= cutoff


def units_sold() -> Column:
    """Return the sales volume, treating null as zero."""
    return F.coalesce("sales_volume", F.lit(0))


def platform_or_unknown() -> Column:
    return F.coalesce("platform", F.lit("unknown")).alias("platform")


def top_category_id(category_id: Column) -> Column:
    """Zero the last six digits of the id, using integer arithmetic to avoid precision loss on large ids."""
    return category_id - category_id % TOP_LEVEL_STEP


def jump_direction(
    price: Column, previous_price: Column, factor: float = JUMP_FACTOR
) -> Column:
    """Return ``up`` or ``down`` if the price changed by more than ``factor`` times, otherwise null."""
    return F.when(price > previous_price * factor, "up").when(
        price * factor < previous_price, "down"
    )
