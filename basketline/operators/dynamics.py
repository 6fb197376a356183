"""Product-level price dynamics: price spells, change counts, diffusion index and promotion metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.aggregates import small_group_median
from basketline.functions.numbers import percent_of
from basketline.functions.quotes import top_category_id
from basketline.operators.calendar import (
    broadcast_calendar,
    date_bounds,
    day_range_window,
    distinct_days,
    explode_date_range,
    product_history_window,
)
from basketline.operators.gaps import MAX_FILLED_DAYS
from basketline.operators.pricing import positive_prices
from basketline.operators.screening import with_previous_price
from basketline.scratch import materialize

# Major online promotion days, as (month, day).
PROMOTION_DAYS = ((6, 18), (11, 11), (12, 12))


def spells(prices: DataFrame, max_gap: int = MAX_FILLED_DAYS) -> DataFrame:
    """Collapse each product's history into constant-price spells, with the end reason in ``ended_by``."""
    history_window = product_history_window()
    price = F.col("price")
    next_dt = F.lead("dt").over(history_window)
    next_price = F.lead(price).over(history_window)
    ended_by = (
        F.when(next_dt.isNull(), "last")
        .when(F.datediff(next_dt, "dt") > max_gap + 1, "gap")
        .when(next_price > price, "rise")
        .when(next_price < price, "fall")
    )
    flagged = prices.withColumns(
        {
            "next_dt": next_dt,
            "ended_by": ended_by,
            "day_no": F.row_number().over(history_window),
        }
    )
    # Keep only the last row of each spell. Its start date is the previous spell's next_dt.
    spell_ends = flagged.withColumn(
        "first_dt", F.first("dt").over(history_window)
    ).filter(F.col("ended_by").isNotNull())
    return spell_ends.select(
        "product_id",
        F.coalesce(F.lag("next_dt").over(history_window), "first_dt").alias("from_dt"),
        F.col("dt").alias("to_dt"),
        price,
        (F.col("day_no") - F.lag("day_no", default=0).over(history_window))
        .cast("bigint")
        .alias("priced_days"),
        "ended_by",
    )


def _with_changes(prices: DataFrame) -> DataFrame:
    """Add ``previous_price`` and, where the price differs from it, the absolute ``log_change``."""
    price = F.col("price")
    previous_price = F.col("previous_price")
    log_change = F.when(price != previous_price, F.abs(F.log(price / previous_price)))
    return with_previous_price(positive_prices(prices)).withColumn(
        "log_change", log_change
    )


def change_counts(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Count each product's price increases and decreases, and join the change count from the product list."""
    listed_changes = products.groupBy("product_id").agg(
        F.max(F.coalesce("change_count", F.lit(0))).alias("listed_changes")
    )
    observed_changes = (
        _with_changes(prices)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("priced_days"),
            F.count_if(F.col("price") > F.col("previous_price")).alias("rise_count"),
            F.count_if(F.col("price") < F.col("previous_price")).alias("fall_count"),
            F.avg("log_change").alias("mean_log_change"),
        )
    )
    return observed_changes.join(listed_changes, "product_id", "left")


def change_profiles(prices: DataFrame, min_prices: int = 30) -> DataFrame:
    """Compute the frequency and median size of price changes for products with at least ``min_prices`` prices."""
    return (
        _with_changes(prices)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("price_count"),
            F.try_divide(F.count("log_change"), F.count("previous_price")).alias(
                "change_share"
            ),
            F.coalesce(small_group_median(F.col("log_change")), F.lit(0.0)).alias(
                "change_size"
            ),
        )
        .filter(F.col("price_count") >= min_prices)
        .drop("price_count")
    )


def diffusion(prices: DataFrame, lag_days: int = 30) -> DataFrame:
    """Compute the daily diffusion index per top-level category against ``lag_days`` days earlier; 50 is neutral."""
    price = F.col("price")
    earlier_price = F.col("earlier_price")
    return (
        prices.withColumn(
            "earlier_price",
            F.max(price).over(day_range_window("product_id", -lag_days, -lag_days)),
        )
        .filter(earlier_price.isNotNull() & F.col("category_id").isNotNull())
        .groupBy("dt", top_category_id(F.col("category_id")).alias("top_category_id"))
        .agg(
            F.count_if(price > earlier_price).alias("rise_count"),
            F.count_if(price < earlier_price).alias("fall_count"),
            F.count_if(price == earlier_price).alias("same_count"),
            percent_of(
                F.count_if(price > earlier_price)
                + F.count_if(price == earlier_price) / 2,
                F.count("*"),
            ).alias("diffusion"),
        )
    )


def promotion_measures(
    prices: DataFrame,
    promotion_days: Sequence[tuple[int, int]] = PROMOTION_DAYS,
    lookback_days: int = 30,
    run_up_days: int = 9,
) -> DataFrame:
    """Compute each traded product's discount and sales lift on promotion days, and flag prior markups.

    The baseline period is the part of the lookback window before the run-up.
    """
    promo_dates = F.array(
        *(
            F.make_date(F.year("dt"), F.lit(month), F.lit(day))
            for month, day in promotion_days
        )
    )
    next_promo_dt = F.when(
        F.col("promo_dt") < F.col("dt"), F.add_months("promo_dt", 12)
    ).otherwise(F.col("promo_dt"))
    lookback_calendar = materialize(
        explode_date_range(date_bounds(prices), F.col("first_dt"), F.col("last_dt"))
        .withColumn("promo_dt", F.explode(promo_dates))
        .select("dt", next_promo_dt.alias("promo_dt"))
        .filter(F.datediff("promo_dt", "dt") <= lookback_days)
    )
    # A filter on literal dates is pushed down to the scan, so quotes from other days are never aggregated.
    lookback_prices = prices.filter(F.col("dt").isin(distinct_days(lookback_calendar)))
    joined = positive_prices(lookback_prices).join(
        broadcast_calendar(lookback_calendar), "dt"
    )

    days_before = F.datediff("promo_dt", "dt")
    is_promo_day = days_before == 0
    is_run_up = days_before.between(1, run_up_days)
    is_baseline = days_before > run_up_days
    price = F.col("price")
    volume = F.col("sales_volume")
    baseline_price = small_group_median(F.when(is_baseline, price))
    is_marked_up = F.max(F.when(is_run_up, price)) > F.max(F.when(is_baseline, price))
    return (
        joined.groupBy("promo_dt", "product_id")
        .agg(
            baseline_price.alias("usual_price"),
            (F.max(F.when(is_promo_day, price)) / baseline_price).alias("price_ratio"),
            F.try_divide(
                F.max(F.when(is_promo_day, volume)), F.avg(F.when(is_baseline, volume))
            ).alias("volume_ratio"),
            F.coalesce(is_marked_up, F.lit(False)).alias("marked_up_before"),
        )
        .filter(F.col("price_ratio").isNotNull())
    )
