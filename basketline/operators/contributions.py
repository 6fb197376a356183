"""Attribution of changes in the overall index to categories and products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.numbers import percent_of, round_half_even
from basketline.operators.basket import join_basket
from basketline.operators.calendar import broadcast_calendar, priced_days
from basketline.operators.screening import with_previous_price

POINT_DECIMALS = 8


def category_points(prices: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each top-level category's contribution since the base date; the points sum to the index minus 100."""
    weighted_change = F.col("weight") * (F.col("price") / F.col("base_price") - 1)
    category_totals = (
        join_basket(prices, weights, "top_category_id")
        .groupBy("dt", "top_category_id")
        .agg(F.sum("weight").alias("weight"), F.sum(weighted_change).alias("change"))
    )
    day_weight = F.sum("weight").over(Window.partitionBy("dt"))
    return category_totals.select(
        "dt",
        "top_category_id",
        F.try_divide("weight", day_weight).alias("weight_share"),
        round_half_even(percent_of(F.col("change"), day_weight), POINT_DECIMALS).alias(
            "points"
        ),
    )


def top_movers(prices: DataFrame, weights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` products by absolute index contribution since the previous priced day.

    Spark applies the limit in each task before the shuffle, so no task holds a whole day.
    """
    basket_prices = join_basket(prices, weights)
    daily_weights = (
        basket_prices.groupBy("dt")
        .agg(F.sum("weight").alias("day_weight"))
        .join(priced_days(prices), "dt")
    )
    weighted_change = F.col("weight") * (F.col("price") - F.col("previous_price"))
    points = round_half_even(
        percent_of(weighted_change, F.col("base_price") * F.col("day_weight")),
        POINT_DECIMALS,
    )
    rank_window = Window.partitionBy("dt").orderBy(F.abs("points").desc(), "product_id")
    return (
        with_previous_price(basket_prices)
        .join(broadcast_calendar(daily_weights), "dt")
        .withColumn("points", points)
        .filter(
            (F.col("previous_dt") == F.col("previous_day")) & (F.col("points") != 0)
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("dt", "place", "product_id", "previous_price", "price", "points")
    )
