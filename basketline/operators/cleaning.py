"""Dimension table cleaning and quote validation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import parse_iso_day
from basketline.functions.fields import null_if_missing
from basketline.functions.numbers import nan_to_null
from basketline.functions.quotes import has_usable_price, is_valid_quote

# Sentinel optionally assigned to quotes without a category. No real category has a negative id.
UNKNOWN_CATEGORY_ID = -1

_REJECT_CONDITIONS: dict[str, Callable[[], Column]] = {
    "no_product": lambda: F.col("product_id").isNull(),
    "no_category": lambda: F.col("category_id").isNull(),
    "bad_price": lambda: ~has_usable_price(),
    "bad_volume": lambda: F.col("sales_volume") < 0,
    "bad_date": lambda: F.col("change_date").isNotNull() & F.col("change_day").isNull(),
}

# The checks required for prices, for volume weights and for full validation.
PRICE_CHECKS = ("no_product", "bad_price")
VOLUME_CHECKS = ("no_product", "bad_price", "bad_volume")
ALL_CHECKS = tuple(_REJECT_CONDITIONS)


def clean_categories(categories: DataFrame) -> DataFrame:
    """Clean the category dimension without dropping any rows."""
    return categories.select(
        F.col("category").alias("category_name"),
        "category_id",
        F.col("hierarchy").try_cast("int").alias("hierarchy"),
        nan_to_null(F.col("weight")).alias("weight"),
        nan_to_null(F.col("price")).alias("price"),
        "parent",
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Clean the product dimension, dropping rows missing an id, category or list price. Duplicates are kept."""
    return products.select(
        "product_id",
        "category_id",
        null_if_missing(F.col("name")).alias("name"),
        nan_to_null(F.col("weight")).alias("weight"),
        F.col("price").alias("base_price"),
        F.coalesce("change_count", F.lit(0)).alias("change_count"),
    ).dropna(subset=["product_id", "category_id", "base_price"])


def listed_categories(products: DataFrame) -> DataFrame:
    """Return the smallest ``category_id`` listed for each product."""
    listed = products.dropna(subset=["product_id", "category_id"])
    return listed.groupBy("product_id").agg(F.min("category_id").alias("category_id"))


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Filter to quotes with a product id and a finite positive price."""
    return quotes.filter(is_valid_quote())


def traded_quotes(quotes: DataFrame) -> DataFrame:
    """Filter to valid quotes usable for volume weighting: those with a null or non-negative sales volume."""
    return valid_quotes(quotes).filter(
        F.col("sales_volume").isNull() | (F.col("sales_volume") >= 0)
    )


def check_quotes(
    quotes: DataFrame,
    checks: Sequence[str] = ALL_CHECKS,
    keep_uncategorized: bool = False,
) -> DataFrame:
    """Add ``reject_reason``, the first of ``checks`` that a quote fails.

    Quotes that pass also get their ``change_day`` and ``sales_amount``. With ``keep_uncategorized``,
    a null category is replaced with :data:`UNKNOWN_CATEGORY_ID` and so passes the category check.
    """
    if keep_uncategorized:
        quotes = quotes.withColumn(
            "category_id", F.coalesce("category_id", F.lit(UNKNOWN_CATEGORY_ID))
        )
    is_valid = F.col("reject_reason").isNull()
    derived_cols = {
        "change_day": F.col("change_day"),
        "sales_amount": F.col("price") * F.col("sales_volume"),
    }
    return (
        quotes.withColumn("change_day", parse_iso_day(F.col("change_date")))
        .withColumn(
            "reject_reason",
            F.coalesce(*(F.when(_REJECT_CONDITIONS[name](), name) for name in checks)),
        )
        .withColumns(
            {name: F.when(is_valid, value) for name, value in derived_cols.items()}
        )
    )
