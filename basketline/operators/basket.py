"""The fixed basket: the products an index tracks, with their base prices and weights."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.numbers import is_finite
from basketline.functions.quotes import top_category_id
from basketline.operators.calendar import first_day, explode_date_range, last_day
from basketline.operators.cleaning import listed_categories
from basketline.operators.groups import Groups
from basketline.scratch import materialize

# A product with no price for longer than this is considered delisted.
DELISTED_AFTER_DAYS = 30


def sku_weights(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build one weight entry per row of the cleaned product dimension: product weight times category weight.

    Rows with an unknown category or without a finite weight are dropped.
    """
    category_weights = categories.select(
        "category_id", F.col("weight").alias("category_weight")
    )
    return (
        products.join(category_weights, "category_id")
        .select(
            "product_id",
            "category_id",
            top_category_id(F.col("category_id")).alias("top_category_id"),
            (F.col("weight") * F.col("category_weight")).alias("weight"),
        )
        .filter(is_finite(F.col("weight")))
    )


def merge_entries(weights: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate weight entries by product and ``group_cols`` so that duplicate listings do not fan out joins."""
    return weights.groupBy("product_id", *group_cols).agg(
        F.sum("weight").alias("weight"), F.count("*").alias("entry_count")
    )


def as_base_prices(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Select positive prices as ``base_date`` and ``base_price``, prefixing each of ``extra_cols`` with ``base_``."""
    return prices.filter(F.col("price") > 0).select(
        "product_id",
        F.col("dt").alias("base_date"),
        F.col("price").alias("base_price"),
        *(F.col(name).alias(f"base_{name}") for name in extra_cols),
    )


def base_prices(
    prices: DataFrame, *extra_cols: str, base_date: date | None = None
) -> DataFrame:
    """Return the positive prices on ``base_date`` (default: the earliest date) as base prices."""
    return as_base_prices(
        prices.filter(
            F.col("dt") == (first_day(prices) if base_date is None else base_date)
        ),
        *extra_cols,
    )


def build_basket(base: DataFrame, weights: DataFrame, *group_cols: str) -> DataFrame:
    """Inner join ``base`` prices to the total ``weight`` and ``entry_count`` per product and ``group_cols``."""
    return base.join(merge_entries(weights, *group_cols), "product_id")


def join_basket(
    prices: DataFrame,
    weights: DataFrame,
    *group_cols: str,
    base: DataFrame | None = None,
) -> DataFrame:
    """Join each price to its basket rows. ``base`` defaults to the earliest day of ``prices``.

    The basket is built first, so the large side is joined only once. It grows with the number of
    products, so Spark is left to decide whether it is small enough to broadcast.
    """
    return prices.join(
        build_basket(
            base_prices(prices) if base is None else base, weights, *group_cols
        ),
        "product_id",
    )


def basket_shares(prices: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one basket row per product and category, with its share of the total weight."""
    basket = build_basket(
        base_prices(prices), weights, "category_id", "top_category_id"
    )
    share = F.try_divide("weight", basket.agg(F.sum("weight")).scalar()).alias(
        "weight_share"
    )
    return basket.select(
        "product_id",
        "category_id",
        "top_category_id",
        "base_date",
        "base_price",
        "weight",
        share,
    )


def daily_coverage(prices: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the basket's price coverage, by count and by weight, per calendar day and top-level category."""
    basket = build_basket(base_prices(prices), weights, "top_category_id")
    basket_totals = basket.groupBy("top_category_id").agg(
        F.sum("entry_count").alias("basket_count"),
        F.sum("weight").alias("basket_weight"),
    )
    priced_totals = (
        prices.join(basket, "product_id")
        .groupBy("dt", "top_category_id")
        .agg(
            F.sum("entry_count").alias("priced_count"),
            F.sum("weight").alias("priced_weight"),
        )
    )
    return (
        explode_date_range(basket_totals, first_day(prices), last_day(prices))
        .join(priced_totals, ["dt", "top_category_id"], "left")
        .select(
            "dt",
            "top_category_id",
            "basket_count",
            F.coalesce("priced_count", F.lit(0)).alias("priced_count"),
            F.try_divide(
                F.coalesce("priced_weight", F.lit(0.0)), "basket_weight"
            ).alias("weight_coverage"),
        )
    )


def classify_membership(
    prices: DataFrame, delisted_after: int = DELISTED_AFTER_DAYS
) -> DataFrame:
    """Classify each product as ``basket``, ``observation`` (first priced after the base date) or ``delisted``."""
    date_ranges = prices.groupBy("product_id").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count("*").alias("priced_days"),
    )
    status = (
        F.when(F.datediff(last_day(prices), "last_dt") > delisted_after, "delisted")
        .when(F.col("first_dt") == first_day(prices), "basket")
        .otherwise("observation")
    )
    return date_ranges.select(
        "product_id", status.alias("status"), "first_dt", "last_dt", "priced_days"
    )


def sample_basket(
    prices: DataFrame,
    products: DataFrame,
    downsample_factor: int = 10,
    seed: int = 0,
    delisted_after: int = DELISTED_AFTER_DAYS,
) -> DataFrame:
    """Sample one in ``downsample_factor`` active products per category, rounded up, without replacement.

    Products are ordered by a seeded hash of their id, so the sample does not depend on row order.
    ``expansion`` is the sampling weight: the number of products each sampled product represents.
    """
    active_ids = (
        prices.filter(F.col("dt") >= F.date_sub(last_day(prices), delisted_after))
        .select("product_id")
        .distinct()
    )
    eligible = materialize(listed_categories(products).join(active_ids, "product_id"))
    ranked = (
        Groups.of(eligible, "category_id")
        .with_rank("draw_no", [F.xxhash64(F.lit(seed), "product_id"), "product_id"])
        .with_totals(eligible_count=F.count("*"))
        .rows
    )
    sample_size = F.ceil(F.col("eligible_count") / downsample_factor)
    return ranked.filter(F.col("draw_no") <= sample_size).select(
        "product_id",
        "category_id",
        "eligible_count",
        (F.col("eligible_count") / sample_size).alias("expansion"),
    )
