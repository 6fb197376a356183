"""Price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.numbers import round_half_even
from basketline.functions.quotes import JUMP_FACTOR, jump_direction
from basketline.operators.cleaning import listed_categories, valid_quotes
from basketline.operators.groups import Groups

ELASTICITY_DECIMALS = 8


def category_elasticities(
    quotes: DataFrame, products: DataFrame, max_factor: float = JUMP_FACTOR
) -> DataFrame:
    """Estimate price elasticity per category by regressing log volume on log price.

    Product-shop fixed effects control for differences between shops and products. Prices that differ
    from the product's median by more than a factor of ``max_factor`` are excluded as data errors.
    """
    offers = valid_quotes(quotes).select(
        "product_id", "shop_id", "price", "sales_volume"
    )
    price = F.col("price")
    observations = (
        Groups.of(offers, "product_id")
        .with_median("median_price", price, lower=True)
        .rows.filter(
            F.col("shop_id").isNotNull()
            & (F.col("sales_volume") > 0)
            & jump_direction(price, F.col("median_price"), max_factor).isNull()
        )
    )
    log_price = F.log(price)
    log_volume = F.log("sales_volume")
    price_varies = F.min(price) < F.max(price)
    shop_stats = observations.groupBy("product_id", "shop_id").agg(
        F.count("*").alias("observations"),
        F.when(price_varies, F.regr_sxy(log_volume, log_price)).alias("covariation"),
        F.when(price_varies, F.regr_sxx(log_volume, log_price)).alias("variation"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("observations", "covariation", "variation")
    ]
    slope = F.try_divide(F.sum("covariation"), F.sum("variation"))
    return (
        shop_stats.groupBy("product_id")
        .agg(*sum_exprs)
        .join(listed_categories(products), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("observations").alias("observation_count"),
            F.count("*").alias("product_count"),
            round_half_even(slope, ELASTICITY_DECIMALS).alias("elasticity"),
        )
    )
