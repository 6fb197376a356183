"""Approximate profiling of the full quote feed with mergeable sketches. Scans once and shuffles only sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import month_start
from basketline.functions.quotes import platform_or_unknown
from basketline.operators.cleaning import valid_quotes
from basketline.operators.pricing import quote_count

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_price_quantiles(quotes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p05, p50 and p95 prices per month and quoted category, within ``1 / accuracy`` relative rank error."""
    return (
        valid_quotes(quotes)
        .filter(F.col("category_id").isNotNull())
        .groupBy(month_start(F.col("dt")).alias("month_start"), "category_id")
        .agg(
            quote_count(),
            F.approx_percentile("price", list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )


def estimate_distinct_coverage(
    quotes: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct product and shop counts per platform and month, with subtotals and a grand total.

    The totals merge the HyperLogLog sketches of the finest grain. At 15 bits the standard error is 0.6%.
    """
    distinct_keys = {
        "product_count": F.col("product_id"),
        "shop_count": F.when(F.isnotnull("shop_id"), F.xxhash64("shop_id")),
    }
    sketches = (
        valid_quotes(quotes)
        .groupBy(month_start(F.col("dt")).alias("month_start"), platform_or_unknown())
        .agg(
            quote_count(),
            *(
                F.hll_sketch_agg(key, precision_bits).alias(name)
                for name, key in distinct_keys.items()
            ),
        )
    )
    level = F.lit(["platform_month", "month", "platform", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        sketches.cube("month_start", "platform")
        .agg(
            level.alias("level"),
            F.sum("quote_count").alias("quote_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
        .select("level", "month_start", "platform", "quote_count", *distinct_keys)
    )


def find_heavy_hitters(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the products and shops that account for at least ``min_share`` of a platform's quotes.

    The frequent-items sketch overcounts by less than a tenth of that share, so every qualifying item
    is reported, along with at most a few just below the threshold.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)

    def estimate_top_k(id_col: str) -> Column:
        top_items = F.call_function(
            "approx_top_k", F.col(id_col), F.lit(k), F.lit(max_items_tracked)
        )
        return top_items.cast("array<struct<source_id: string, quote_count: bigint>>")

    top_k_by_kind = F.create_map(
        F.lit("product"),
        estimate_top_k("product_id"),
        F.lit("shop"),
        estimate_top_k("shop_id"),
    )
    return (
        quotes.filter(F.col("platform").isNotNull())
        .groupBy("platform")
        .agg(top_k_by_kind.alias("kinds"), F.count("*").alias("platform_quotes"))
        .select("platform", F.explode("kinds").alias("kind", "top"), "platform_quotes")
        .select("platform", "kind", F.inline("top"), "platform_quotes")
        .filter(
            F.col("source_id").isNotNull()
            & (F.col("quote_count") >= F.col("platform_quotes") * min_share * 0.8)
        )
    )
