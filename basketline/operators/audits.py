"""Data quality audits of file deliveries, loaded rows and weight consistency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.aggregates import sum_where
from basketline.functions.numbers import is_finite
from basketline.functions.paths import DELIVERY, feed_name
from basketline.functions.quotes import is_late, is_valid_quote, top_category_id
from basketline.operators.basket import base_prices
from basketline.operators.calendar import date_window, explode_date_range, last_day
from basketline.operators.groups import materialize_lookup
from basketline.operators.pricing import daily_prices, quote_count
from basketline.scratch import materialize_and_clean_up
from basketline.session import bounded_tasks

WEIGHT_TOLERANCE = 0.0001


def rows_loaded(quotes: DataFrame) -> DataFrame:
    """Count input quotes and loaded daily prices per daily file, with a running total of loaded rows."""
    daily_counts = quotes.groupBy("dt").agg(
        F.count("*").alias("input_rows"),
        F.count_distinct(F.when(is_valid_quote(), F.col("product_id"))).alias(
            "loaded_rows"
        ),
    )
    return daily_counts.select(
        "dt",
        F.row_number().over(date_window()).alias("file_no"),
        "input_rows",
        "loaded_rows",
        F.sum("loaded_rows").over(date_window()).alias("running_rows"),
    )


def file_deliveries(files: DataFrame) -> DataFrame:
    """Count received files, late files and feeds with no delivery for each calendar day.

    A feed is expected to deliver from its first to its last day. No file content is read.
    """
    dated_files = files.select(
        feed_name().alias("feed"),
        DELIVERY.day().alias("dt"),
        F.col("modified_at").alias("received_at"),
    )
    file_counts = (
        dated_files.filter(F.col("dt").isNotNull())
        .groupBy("feed", "dt")
        .agg(F.count("*").alias("files"), F.count_if(is_late()).alias("late_files"))
    )
    date_ranges = file_counts.groupBy("feed").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    return (
        explode_date_range(date_ranges, F.col("first_dt"), F.col("last_dt"))
        .join(file_counts, ["feed", "dt"], "left")
        .fillna(0)
        .groupBy("dt")
        .agg(
            F.count("*").alias("expected_feeds"),
            F.count_if(F.col("files") == 0).alias("silent_feeds"),
            F.sum("files").alias("file_count"),
            F.sum("late_files").alias("late_files"),
        )
    )


def find_delivery_shortfalls(
    quotes: DataFrame, lookback_days: int = 7, min_ratio: float = 0.5
) -> DataFrame:
    """Find days when a platform sent no rows (``missing``) or under ``min_ratio`` of its trailing mean (``thin``)."""
    counts = (
        quotes.groupBy("platform", "dt")
        .agg(F.count("*").alias("delivered"))
        .filter(F.col("platform").isNotNull())
    )
    platform_window = Window.partitionBy("platform").orderBy("dt")
    end_date = F.coalesce(
        F.date_sub(F.lead("dt").over(platform_window), 1), last_day(quotes)
    )
    deliveries = counts.withColumns({"delivered_on": F.col("dt"), "until": end_date})
    row_count = F.col("row_count")
    expected_rows = F.col("usual_rows")
    status = F.when(row_count == 0, "missing").when(
        row_count < expected_rows * min_ratio, "thin"
    )
    return (
        explode_date_range(deliveries, F.col("delivered_on"), F.col("until"))
        .withColumn(
            "row_count",
            F.when(F.col("dt") == F.col("delivered_on"), F.col("delivered")).otherwise(
                0
            ),
        )
        .withColumn(
            "usual_rows",
            F.avg(row_count).over(platform_window.rowsBetween(-lookback_days, -1)),
        )
        .select("platform", "dt", row_count, expected_rows, status.alias("status"))
        .filter(F.col("status").isNotNull())
    )


def quote_outcomes(
    quotes: DataFrame, products: DataFrame, weights: DataFrame
) -> DataFrame:
    """Count quotes and category mismatches per day and outcome (used in the index, or the exclusion reason).

    ``products`` is the raw product list. Quotes are pre-aggregated per product before any join. The result,
    a few rows per day, is materialized eagerly so that this aggregation runs with bounded task sizes.
    """
    with bounded_tasks(quotes.sparkSession, quotes.count()):
        return materialize_and_clean_up(
            quotes.sparkSession, lambda: _outcomes(quotes, products, weights)
        )


def _outcomes(quotes: DataFrame, products: DataFrame, weights: DataFrame) -> DataFrame:
    counts = quotes.groupBy(
        "dt", "product_id", "category_id", is_valid_quote().alias("is_valid")
    ).agg(quote_count())

    def flag_products(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select("product_id").distinct().withColumn(flag_col, F.lit(True))

    product_lookup = materialize_lookup(
        products.groupBy("product_id")
        .agg(
            F.lit(True).alias("is_listed"),
            F.collect_set("category_id").alias("listed_under"),
        )
        .join(flag_products(weights, "has_weight"), "product_id", "left")
        .join(
            flag_products(base_prices(daily_prices(quotes)), "in_basket"),
            "product_id",
            "left",
        )
    )
    outcome = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.isnull("is_listed"), "unknown_product")
        .when(F.isnull("has_weight"), "no_weight")
        .when(F.isnull("in_basket"), "not_in_basket")
        .otherwise("used")
    )
    is_category_mismatch = F.array_contains(
        "listed_under", F.col("category_id")
    ).eqNullSafe(False)
    return (
        counts.join(product_lookup, "product_id", "left")
        .groupBy("dt", outcome.alias("outcome"))
        .agg(
            F.sum("quote_count").alias("quote_count"),
            F.count_distinct("product_id").alias("product_count"),
            sum_where(is_category_mismatch, F.col("quote_count")).alias(
                "misfiled_count"
            ),
        )
    )


def weight_sums(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Check per category that product weights sum to one, child weights sum to its weight, and its parent is valid."""
    finite_weight = F.when(is_finite(F.col("weight")), F.col("weight"))
    product_totals = products.groupBy("category_id").agg(
        F.count("*").alias("product_rows"), F.sum(finite_weight).alias("product_weight")
    )
    child_totals = categories.groupBy(F.col("parent").alias("category_id")).agg(
        F.count("*").alias("child_count"), F.sum(finite_weight).alias("child_weight")
    )
    parents = categories.select(
        F.col("category_id").alias("parent"), F.lit(True).alias("parent_is_listed")
    )

    def is_within_tolerance(total_col: str, expected: Column) -> Column:
        return F.abs(F.col(total_col) - expected) <= WEIGHT_TOLERANCE

    parent_status = (
        F.when(F.isnull("parent"), "root")
        .when(F.isnull("parent_is_listed"), "unknown")
        .when(
            top_category_id(F.col("parent")) != top_category_id(F.col("category_id")),
            "other_branch",
        )
        .otherwise("ok")
    )
    return (
        categories.join(product_totals, "category_id", "left")
        .join(child_totals, "category_id", "left")
        .join(parents, "parent", "left")
        .select(
            "category_id",
            F.coalesce("product_rows", F.lit(0)).alias("product_rows"),
            "product_weight",
            F.coalesce("child_count", F.lit(0)).alias("child_count"),
            "child_weight",
            is_within_tolerance("product_weight", F.lit(1.0)).alias("products_ok"),
            is_within_tolerance("child_weight", finite_weight).alias("children_ok"),
            parent_status.alias("parent_status"),
        )
    )
