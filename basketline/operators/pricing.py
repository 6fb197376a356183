"""Aggregation of quotes into one price per product and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.aggregates import (
    first_non_null,
    geometric_mean,
    weighted_mean,
)
from basketline.functions.fields import null_if_missing
from basketline.functions.numbers import PRICE_DECIMALS, round_half_even
from basketline.functions.quotes import units_sold
from basketline.layout import WEEK_COLUMN, repartition_by_week
from basketline.operators.calendar import broadcast_calendar
from basketline.operators.cleaning import traded_quotes, valid_quotes
from basketline.scratch import materialize
from basketline.session import bounded_tasks

MERGE_RULES = ("geometric", "plain", "volume")


def merged_price(rule: str = "geometric", price: Column | None = None) -> Column:
    """Return an aggregate expression that merges quotes into a single price.

    ``geometric`` (Jevons) dampens outliers and is rounded to four decimal places. ``plain`` is the
    arithmetic mean. ``volume`` weights by units sold and falls back to ``plain`` if there were no sales.
    """
    price = F.col("price") if price is None else price
    if rule == "geometric":
        return round_half_even(geometric_mean(price), PRICE_DECIMALS)
    if rule == "plain":
        return F.avg(price)
    if rule == "volume":
        return F.coalesce(
            weighted_mean(price, F.greatest(units_sold(), F.lit(0))), F.avg(price)
        )
    raise ValueError(f"unknown merge rule {rule!r}; choose from {MERGE_RULES}")


def first_category(order: Column | None = None) -> Column:
    """Return an aggregate expression for the first non-null category by ``order`` (default ``quote_id``)."""
    return first_non_null(
        F.col("category_id"), F.col("quote_id") if order is None else order
    ).alias("category_id")


def quote_count() -> Column:
    """Return an aggregate expression that counts quotes, including duplicates."""
    return F.count("*").alias("quote_count")


def daily_prices(
    quotes: DataFrame,
    *aggregates: Column,
    rule: str = "geometric",
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Aggregate valid quotes into one ``price`` per day, product and ``by`` keys, with any extra ``aggregates``."""
    return (
        valid_quotes(quotes)
        .groupBy(*by, "dt", "product_id")
        .agg(merged_price(rule).alias("price"), *aggregates)
    )


def daily_prices_with_attributes(
    quotes: DataFrame, order: Column | None = None, rule: str = "geometric"
) -> DataFrame:
    """Build the daily price table, with the first non-null category and name for each product and day."""
    order = F.col("quote_id") if order is None else order
    name = first_non_null(null_if_missing(F.col("name")), order).alias("name")
    # Few quotes share a day and product, so map-side aggregation saves less shuffle I/O than compressing the names.
    return (
        repartition_by_week(valid_quotes(quotes), "product_id")
        .groupBy("product_id", WEEK_COLUMN, "dt")
        .agg(first_category(order), name, merged_price(rule).alias("price"))
        .select("dt", "product_id", "category_id", "name", "price")
    )


def traded_prices(quotes: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute daily prices and total ``sales_volume``, excluding quotes with a negative volume."""
    return daily_prices(
        traded_quotes(quotes), F.sum(units_sold()).alias("sales_volume"), *aggregates
    )


def positive_prices(prices: DataFrame) -> DataFrame:
    """Keep only positive prices. Prices that rounded to zero cannot be used in ratios or logarithms."""
    return prices.filter(F.col("price") > 0)


def average_prices(quotes: DataFrame) -> DataFrame:
    """Compute the arithmetic and volume-weighted mean price per day and product, with sales totals and counts.

    The distinct shop count keeps partial aggregates for nearly every quote in a task, so the result
    is materialized eagerly in tasks small enough to avoid spilling.
    """
    price = F.col("price")

    def clamp_to_price_range(mean: Column) -> Column:
        # Floating-point error can push the mean of identical prices slightly outside their range.
        return F.least(F.greatest(mean, F.min(price)), F.max(price))

    averages = (
        traded_quotes(quotes)
        .groupBy("dt", "product_id")
        .agg(
            clamp_to_price_range(merged_price("plain")).alias("mean_price"),
            clamp_to_price_range(merged_price("volume")).alias("weighted_price"),
            F.sum(units_sold()).alias("sales_volume"),
            F.sum(price * units_sold()).alias("sales_amount"),
            quote_count(),
            F.count_distinct("shop_id").alias("shop_count"),
        )
    )
    with bounded_tasks(quotes.sparkSession, quotes.count()):
        return materialize(averages)


def consumption_weights(prices: DataFrame) -> DataFrame:
    """Compute each traded product's share of the daily sales amount and sales volume."""
    sales = prices.select(
        "dt",
        "product_id",
        "sales_volume",
        (F.col("price") * F.col("sales_volume")).alias("sales_amount"),
    )
    daily_totals = sales.groupBy("dt").agg(
        F.sum("sales_amount").alias("day_amount"),
        F.sum("sales_volume").alias("day_volume"),
    )
    return sales.join(broadcast_calendar(daily_totals), "dt").select(
        *sales.columns,
        F.try_divide("sales_amount", "day_amount").alias("amount_weight"),
        F.try_divide("sales_volume", "day_volume").alias("volume_weight"),
    )
