"""The fixed-weight Laspeyres index and its variants.

    index = 100 * sum(weight * price / base_price) / sum(weight)

Both sums run over the basket entries that are priced on the day, so the weights are renormalised
daily and a missing price neither raises nor lowers the index.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.aggregates import sum_where, weighted_mean
from basketline.functions.quotes import is_late
from basketline.operators.amendments import latest_corrections
from basketline.operators.basket import (
    as_base_prices,
    base_prices,
    build_basket,
    join_basket,
    merge_entries,
)
from basketline.operators.calendar import date_bounds, first_day, product_history_window
from basketline.operators.cleaning import valid_quotes
from basketline.operators.gaps import MAX_FILLED_DAYS, fill_gaps
from basketline.operators.groups import Groups, materialize_lookup
from basketline.operators.pricing import MERGE_RULES, daily_prices, merged_price
from basketline.operators.screening import flag_abnormal
from basketline.scratch import materialize

# Result table labels: "overall index", "category index", the all-categories placeholder, and the formula.
OVERALL_LEVEL = "总指数"
CATEGORY_LEVEL = "类目指数"
ALL_CATEGORIES = "__ALL__"
LASPEYRES = "laspeyres"


def laspeyres(price: Column | None = None, base_price: Column | None = None) -> Column:
    """Return an aggregate expression for the Laspeyres index, ignoring rows with a null ``price``."""
    price = F.col("price") if price is None else price
    base_price = F.col("base_price") if base_price is None else base_price
    return weighted_mean(price / base_price, F.col("weight")) * 100


def index_by(matched: DataFrame, *keys: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Compute ``index_value`` and ``sample_count`` per ``keys`` from prices joined to a basket."""
    sample_count = F.coalesce(F.sum("entry_count"), F.lit(0)).alias("sample_count")
    return matched.groupBy(*keys).agg(
        laspeyres().alias("index_value"), sample_count, *extra
    )


def partial_sums(matched: DataFrame, *keys: str) -> DataFrame:
    """Compute the index numerator and denominator per ``keys``, for rolling up to coarser groups."""
    return matched.groupBy(*keys).agg(
        F.sum(F.col("weight") * (F.col("price") / F.col("base_price"))).alias(
            "weighted_relatives"
        ),
        F.sum("weight").alias("weight"),
        F.sum("entry_count").alias("entry_count"),
    )


def index_from_partial_sums() -> Column:
    """Return an aggregate expression that computes the index from :func:`partial_sums` rows."""
    return (F.try_divide(F.sum("weighted_relatives"), F.sum("weight")) * 100).alias(
        "index_value"
    )


def overall_index(
    prices: DataFrame, weights: DataFrame, base_date: date | None = None
) -> DataFrame:
    """Compute the daily index from ``base_date`` onwards, defaulting to the earliest priced day."""
    base = base_prices(prices, base_date=base_date)
    prices_since_base = (
        prices if base_date is None else prices.filter(F.col("dt") >= base_date)
    )
    return index_by(join_basket(prices_since_base, weights, base=base), "dt")


def listed_category_index(prices: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the daily index per category, using the ``category_id`` from the product list."""
    return index_by(
        join_basket(prices.drop("category_id"), weights, "category_id"),
        "category_id",
        "dt",
    )


def product_index(prices: DataFrame) -> DataFrame:
    """Index each price against the product's base price. No weights are needed, so unlisted products are included."""
    index_value = (F.col("price") / F.col("base_price") * 100).alias("index_value")
    return prices.join(base_prices(prices), "product_id").select(
        "dt", "product_id", "price", "base_price", index_value
    )


def price_index_daily(matched: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the daily result table: the overall index and one index per top-level category name.

    ``matched`` holds prices joined to a basket grouped by ``top_category_id``.
    Top-level categories with the same name are merged. Entries with an unlisted top-level category
    contribute only to the overall index. Both levels are computed in one pass over the prices.
    """
    category_names = categories.filter(F.col("hierarchy") == 1).select(
        F.col("category_id").alias("top_category_id"), "category_name"
    )
    names_by_id = category_names.groupBy("top_category_id").agg(
        F.collect_list("category_name").alias("names")
    )
    category_sums = partial_sums(matched, "dt", "top_category_id")
    # A null name represents the overall index.
    series = F.array_append(F.coalesce("names", F.array()), F.lit(None).cast("string"))
    return (
        category_sums.join(names_by_id, "top_category_id", "left")
        .withColumn("series", F.explode(series))
        .groupBy("dt", "series")
        .agg(index_from_partial_sums())
        .select(
            "dt",
            F.when(F.col("series").isNull(), OVERALL_LEVEL)
            .otherwise(CATEGORY_LEVEL)
            .alias("index_level"),
            F.coalesce("series", F.lit(ALL_CATEGORIES)).alias("category_name"),
            F.lit(LASPEYRES).alias("index_type"),
            "index_value",
        )
    )


def latest_index_rows(
    quotes: DataFrame, weights: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the latest day's :func:`price_index_daily` rows, computing prices only for that day and the base day."""
    quotes = valid_quotes(quotes)
    base_day, latest_day = date_bounds(quotes).first()

    def compute_prices_for_day(day: date | None) -> DataFrame:
        return daily_prices(quotes.filter(F.col("dt") == day))

    basket = materialize_lookup(
        build_basket(
            as_base_prices(compute_prices_for_day(base_day)), weights, "top_category_id"
        )
    )
    basket_quotes = quotes.join(basket, "product_id", "left_semi")
    if basket_quotes.filter(F.col("dt") == latest_day).isEmpty():
        latest_day = date_bounds(basket_quotes).first().last_dt
    return price_index_daily(
        compute_prices_for_day(latest_day).join(basket, "product_id"), categories
    )


def index_per_level(
    prices: DataFrame, basket: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the daily index at the ``overall``, ``category`` (by top-level id) and ``sku`` levels.

    ``basket`` is grouped by ``top_category_id``. The SKU index needs no weight, so it is never null.
    """
    top_categories = (
        categories.filter(F.col("hierarchy") == 1).select("category_id").distinct()
    )
    # A null category represents the overall index.
    series = F.array_distinct(F.array("category_id", F.lit(None)))
    group_indices = (
        partial_sums(
            prices.join(basket, "product_id"), "dt", "base_date", "top_category_id"
        )
        .join(top_categories, F.col("top_category_id") == F.col("category_id"), "left")
        .withColumn("category_id", F.explode(series))
        .groupBy("dt", "base_date", "category_id")
        .agg(index_from_partial_sums(), F.sum("entry_count").alias("sample_count"))
        .withColumn(
            "index_level",
            F.when(F.col("category_id").isNull(), "overall").otherwise("category"),
        )
    )
    entries = basket.groupBy("product_id", "base_date", "base_price").agg(
        F.sum("entry_count").alias("sample_count")
    )
    index_value = (F.col("price") / F.col("base_price") * 100).alias("index_value")
    sku_indices = prices.join(entries, "product_id").select(
        "dt",
        "base_date",
        "product_id",
        index_value,
        "sample_count",
        F.lit("sku").alias("index_level"),
    )
    return group_indices.unionByName(sku_indices, allowMissingColumns=True)


def gap_filled_index(
    prices: DataFrame, weights: DataFrame, max_gap: int = MAX_FILLED_DAYS
) -> DataFrame:
    """Compute the overall index with short gaps forward-filled; ``filled_count`` counts the filled entries."""
    matched = join_basket(fill_gaps(prices, max_gap), weights, base=base_prices(prices))
    return index_by(
        matched,
        "dt",
        extra=[
            sum_where(F.col("is_filled"), F.col("entry_count")).alias("filled_count")
        ],
    )


def index_with_and_without_abnormal(prices: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the overall index with and without entries whose price or base price is abnormal."""
    # Screening has already sorted each product's prices, so take the base price from the first row.
    base_row = F.first(F.struct("dt", "price", "is_abnormal")).over(
        product_history_window()
    )
    prices_with_base = (
        flag_abnormal(prices)
        .withColumn("base", base_row)
        .withColumn("base_price", F.col("base.price"))
    )
    in_basket = (F.col("base.dt") == first_day(prices)) & (F.col("base_price") > 0)
    matched = prices_with_base.filter(in_basket).join(
        merge_entries(weights), "product_id"
    )
    is_excluded = F.col("is_abnormal") | F.col("base.is_abnormal")
    return matched.groupBy("dt").agg(
        laspeyres().alias("raw_index"),
        laspeyres(F.when(~is_excluded, F.col("price"))).alias("screened_index"),
        sum_where(is_excluded, F.col("entry_count")).alias("excluded_count"),
    )


def index_without_held(screened_prices: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the overall index excluding prices held for review, with daily held and released counts."""
    basket = build_basket(base_prices(screened_prices), weights)
    return (
        screened_prices.join(basket, "product_id", "left")
        .groupBy("dt")
        .agg(
            laspeyres(F.when(~F.col("is_held"), F.col("price"))).alias("index_value"),
            F.count_if("is_held").alias("held_count"),
            F.count_if("is_released").alias("released_count"),
        )
    )


def index_per_platform(quotes: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each platform's index from its own quotes, using its earliest priced day as the base."""
    quotes = valid_quotes(quotes).filter(F.col("platform").isNotNull())
    base_days = materialize_lookup(
        quotes.groupBy("platform").agg(F.min("dt").alias("dt"))
    )
    prices = daily_prices(quotes, by=["platform"])
    base = as_base_prices(
        daily_prices(
            quotes.join(base_days, ["platform", "dt"], "left_semi"), by=["platform"]
        ),
        "platform",
    )
    basket = build_basket(base.withColumnRenamed("base_platform", "platform"), weights)
    return index_by(
        prices.join(basket, ["platform", "product_id"]), "platform", "dt", "base_date"
    )


def index_per_merge_rule(quotes: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the overall index for every quote merge rule in a single aggregation."""
    prices = daily_prices(
        quotes, *(merged_price(rule).alias(rule) for rule in MERGE_RULES)
    )
    base = prices.filter(F.col("dt") == first_day(prices)).select(
        "product_id",
        *(
            F.when(F.col(rule) > 0, F.col(rule)).alias(f"base_{rule}")
            for rule in MERGE_RULES
        ),
    )
    results = (
        F.struct(
            F.lit(rule).alias("merge_rule"),
            laspeyres(F.col(rule), F.col(f"base_{rule}")).alias("index_value"),
            F.count(f"base_{rule}").alias("matched"),
        )
        for rule in MERGE_RULES
    )
    return (
        join_basket(prices, weights, base=base)
        .groupBy("dt")
        .agg(F.array(*results).alias("results"))
        .select("dt", F.inline("results"))
        .filter(F.col("matched") > 0)
        .select("merge_rule", "dt", "index_value")
    )


def index_before_and_after_late_quotes(
    quotes: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute the daily index with and without late-arriving quotes."""
    prices = daily_prices(
        quotes,
        merged_price(price=F.when(~is_late(), F.col("price"))).alias("on_time_price"),
        F.count_if(is_late()).alias("late_quotes"),
    )
    return (
        prices.join(build_basket(base_prices(prices), weights), "product_id", "left")
        .groupBy("dt")
        .agg(
            laspeyres(F.col("on_time_price")).alias("on_time_value"),
            laspeyres().alias("final_value"),
            F.sum("late_quotes").alias("late_quotes"),
            F.count("weight").alias("matched"),
        )
        .filter(F.col("matched") > 0)
        .drop("matched")
    )


def index_before_and_after_corrections(
    quotes: DataFrame, corrections: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute the daily index before and after corrections, and the ``revision`` in index points.

    Each version has its own base day, so correcting a base price revises every day.
    """
    price = F.col("price")
    effective_corrections = materialize_lookup(latest_corrections(corrections))
    flagged_quotes = valid_quotes(quotes).join(
        effective_corrections.select("quote_id", "withdrawn"), "quote_id", "left"
    )
    quote_versions = flagged_quotes.select(
        "dt",
        "product_id",
        price.alias("delivered"),
        F.when(F.isnull("withdrawn"), price).alias("corrected"),
    ).unionByName(
        valid_quotes(effective_corrections.filter(~F.col("withdrawn"))).select(
            "dt", "product_id", price.alias("corrected")
        ),
        allowMissingColumns=True,
    )
    price_columns = ("delivered", "corrected")
    prices = materialize(
        quote_versions.groupBy("dt", "product_id").agg(
            *(merged_price(price=F.col(name)).alias(name) for name in price_columns)
        )
    )
    base_days = prices.agg(
        *(F.min(F.when(F.isnotnull(name), F.col("dt"))) for name in price_columns)
    ).first()
    base = (
        prices.filter(F.col("dt").isin(*base_days))
        .groupBy("product_id")
        .agg(
            *(
                F.max(
                    F.when((F.col("dt") == day) & (F.col(name) > 0), F.col(name))
                ).alias(f"base_{name}")
                for name, day in zip(price_columns, base_days)
            )
        )
    )
    is_matched = F.coalesce(
        *(F.col(name) / F.col(f"base_{name}") for name in price_columns)
    ).isNotNull()
    return (
        join_basket(prices, weights, base=base)
        .filter(is_matched)
        .groupBy("dt")
        .agg(
            *(
                laspeyres(F.col(name), F.col(f"base_{name}")).alias(f"{name}_index")
                for name in price_columns
            )
        )
        .withColumn("revision", F.col("corrected_index") - F.col("delivered_index"))
    )


def trimmed_index(
    prices: DataFrame, weights: DataFrame, trim_fraction: float = 0.1
) -> DataFrame:
    """Compute a core index by trimming ``trim_fraction`` of the weight from each tail of a day's price relatives.

    An entry that spans a cutoff keeps the portion of its weight within the retained range.
    """
    positive_weights = merge_entries(weights.filter(F.col("weight") > 0))
    matched = prices.join(
        base_prices(prices).join(positive_weights, "product_id"), "product_id"
    )
    relative = F.col("relative")
    weight = F.col("weight")
    relatives = matched.select(
        "dt",
        "product_id",
        "weight",
        "entry_count",
        (F.col("price") / F.col("base_price")).alias("relative"),
    )
    cumulative_weights = (
        Groups.of(materialize(relatives), "dt")
        .with_running_total("reached", weight, ["relative", "product_id"])
        .with_totals(day_weight=F.sum(weight))
        .rows
    )
    upper_bound = F.least(F.col("reached"), F.col("day_weight") * (1 - trim_fraction))
    lower_bound = F.greatest(
        F.col("reached") - weight, F.col("day_weight") * trim_fraction
    )
    return cumulative_weights.groupBy("dt").agg(
        (
            weighted_mean(relative, F.greatest(upper_bound - lower_bound, F.lit(0.0)))
            * 100
        ).alias("trimmed_index"),
        (weighted_mean(relative, weight) * 100).alias("full_index"),
        F.sum("entry_count").alias("sample_count"),
    )
