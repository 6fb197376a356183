"""Price comparisons between shops that sell the same product on the same day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import month_start
from basketline.operators.cleaning import valid_quotes
from basketline.operators.groups import Groups


def filter_shop_quotes(quotes: DataFrame) -> DataFrame:
    """Return valid quotes with a non-null ``shop_id``."""
    return valid_quotes(quotes).filter(F.col("shop_id").isNotNull())


def get_lowest_shop_offers(quotes: DataFrame) -> DataFrame:
    """Return each shop's lowest price per day and product."""
    return (
        filter_shop_quotes(quotes)
        .groupBy("dt", "product_id", "shop_id")
        .agg(F.min("price").alias("price"))
    )


def compute_price_dispersion(offers: DataFrame) -> DataFrame:
    """Compute the min, median and max price and the cheapest shop for each product and day with at least two shops."""
    return (
        Groups.of(offers, "product_id", "dt")
        .with_median("median_price", F.col("price"))
        .rows.groupBy("product_id", "dt")
        .agg(
            F.count("*").alias("shop_count"),
            F.min("price").alias("low_price"),
            F.min("median_price").alias("median_price"),
            F.max("price").alias("high_price"),
            F.min(F.struct("price", "shop_id"))["shop_id"].alias("cheapest_shop"),
        )
        .filter(F.col("shop_count") >= 2)
        .select(
            "dt",
            "product_id",
            "shop_count",
            "low_price",
            "median_price",
            "high_price",
            "cheapest_shop",
        )
    )


def compute_monthly_price_levels(offers: DataFrame) -> DataFrame:
    """Compute each shop's monthly price level relative to its competitors (= 100) on the same products and days.

    The competitors' mean log price is derived from the group total minus the shop's own offer, avoiding a self-join.
    """
    log_price = F.log("price")
    groups = Groups.of(offers, "product_id", "dt").with_totals(
        log_total=F.sum(log_price), shop_count=F.count("*")
    )
    log_ratio = log_price - (F.col("log_total") - log_price) / (F.col("shop_count") - 1)
    return (
        groups.rows.filter(F.col("shop_count") >= 2)
        .groupBy(month_start(F.col("dt")).alias("month_start"), "shop_id")
        .agg(
            F.count("*").alias("offer_count"),
            F.count_distinct("product_id").alias("product_count"),
            (F.exp(F.avg(log_ratio)) * 100).alias("price_level"),
        )
    )
