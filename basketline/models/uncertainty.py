"""Bootstrap estimates of the overall index's sampling uncertainty due to basket composition."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.numbers import percent_of
from basketline.operators.basket import join_basket
from basketline.operators.outer_sums import outer_sums, product_histories

# Replicate 0 is the original basket, with every product included once.
_FULL_SAMPLE = 0

# The Poisson(1) CDF, scaled to the range of a 64-bit hash.
_POISSON_STEPS = [
    (cdf - 0.5) * 2.0**64
    for cdf in accumulate(math.exp(-1) / math.factorial(k) for k in range(16))
]


def _poisson_weight(replicate: Column, seed: int) -> Column:
    hash_value = F.xxhash64(F.lit(seed), replicate, "product_id")
    weight = F.when(replicate == _FULL_SAMPLE, 1.0)
    for count, threshold in enumerate(_POISSON_STEPS):
        weight = weight.when(hash_value < threshold, float(count))
    return weight.otherwise(float(len(_POISSON_STEPS)))


def bootstrap_index(
    prices: DataFrame, weights: DataFrame, num_replicates: int = 400, seed: int = 0
) -> DataFrame:
    """Compute the daily index with its standard error and 95% confidence interval from ``num_replicates`` resamples.

    Uses the Poisson bootstrap: each product gets a Poisson(1) weight in each replicate, which
    approximates sampling with replacement. The weight is derived from a hash, so tasks need
    no coordination and prices are not duplicated per replicate.
    """
    histories = product_histories(
        join_basket(prices.repartition("product_id"), weights),
        F.col("dt"),
        weight=F.col("weight"),
        weighted_relative=F.col("weight") * (F.col("price") / F.col("base_price")),
        one=F.lit(1.0),
    )
    replicate_weights = F.transform(
        F.sequence(F.lit(_FULL_SAMPLE), F.lit(num_replicates)),
        lambda replicate: F.struct(
            replicate.alias("at"), _poisson_weight(replicate, seed).alias("times")
        ),
    )
    terms = {name: (name, "times") for name in ("weighted_relative", "weight", "one")}
    sums = outer_sums(
        histories.withColumn("redraws", replicate_weights), "history", "redraws", terms
    )

    index = percent_of(F.col("weighted_relative"), F.col("weight"))
    replicate_index = F.when(F.col("right_at") != _FULL_SAMPLE, index)
    bounds = F.percentile(replicate_index, [0.025, 0.975])
    return sums.groupBy(F.date_from_unix_date("left_at").alias("dt")).agg(
        F.max(F.when(F.col("right_at") == _FULL_SAMPLE, index)).alias("index_value"),
        F.stddev(replicate_index).alias("std_error"),
        F.when(F.count(replicate_index) >= 2, bounds[0]).alias("low"),
        F.when(F.count(replicate_index) >= 2, bounds[1]).alias("high"),
    )
