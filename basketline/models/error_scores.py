"""Price error detection trained on manually reviewed quotes.

An erroneous price deviates strongly from the product's typical price. So does a genuine flash sale,
but only downwards and with above-normal sales volume. A logistic regression combines these features.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.aggregates import small_group_median
from basketline.functions.numbers import round_half_even
from basketline.models.training import repartition_deterministically
from basketline.operators.cleaning import valid_quotes
from basketline.operators.groups import Groups
from basketline.scratch import materialize

Coefficients = dict[str, float]

# Fallback until reviews cover both classes: a price three times too high or too low scores about 0.5.
DEFAULT_COEFFICIENTS: Coefficients = {"intercept": -3.0, "rise": 2.75, "drop": 2.75}

# Weight, in days, given to the product's all-time median when smoothing a monthly median.
_HISTORY_DAYS = 4


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, capped so that extreme outliers do not dominate the fit."""
    deviation = F.col("deviation")
    price_drop = F.least(F.greatest(-deviation, F.lit(0.0)), F.lit(math.log(10)))
    return {
        "rise": F.least(F.greatest(deviation, F.lit(0.0)), F.lit(math.log(10))),
        "moderate_rise": F.least(F.greatest(deviation, F.lit(0.0)), F.lit(math.log(2))),
        "drop": price_drop,
        "moderate_drop": F.least(price_drop, F.lit(math.log(4))),
        "drop_that_sells": F.least(price_drop, F.lit(1.0)) * F.col("sales_lift"),
    }


def with_deviations(quotes: DataFrame) -> DataFrame:
    """Return each valid quote's log price ``deviation`` and log ``sales_lift`` against its product's baseline."""
    log_quotes = valid_quotes(quotes).select(
        "quote_id",
        "product_id",
        "dt",
        F.trunc("dt", "month").alias("month"),
        F.log("price").alias("log_price"),
        F.log1p(F.when(F.col("sales_volume") >= 0, F.col("sales_volume"))).alias(
            "log_volume"
        ),
    )
    measures = ("log_price", "log_volume")
    daily = log_quotes.groupBy("product_id", "month", "dt").agg(
        *(F.avg(name).alias(name) for name in measures)
    )
    monthly = (
        daily.repartition("product_id")
        .groupBy("product_id", "month")
        .agg(
            F.count("*").alias("day_count"),
            *(small_group_median(F.col(name)).alias(name) for name in measures),
        )
    )
    baselines = monthly.select(
        "product_id",
        "month",
        *(_smoothed_median(name).alias(f"usual_{name}") for name in measures),
    )
    # Round away floating-point noise from distributed sums so that scores are exactly reproducible.
    return (
        Groups.of(log_quotes, "product_id", "month")
        .with_lookup(materialize(baselines))
        .rows.select(
            "quote_id",
            round_half_even(F.col("log_price") - F.col("usual_log_price"), 6).alias(
                "deviation"
            ),
            F.coalesce(
                round_half_even(F.col("log_volume") - F.col("usual_log_volume"), 6),
                F.lit(0.0),
            ).alias("sales_lift"),
        )
    )


def _smoothed_median(measure: str) -> Column:
    """Shrink the monthly median towards the product's all-time median, more strongly for months with fewer days."""
    day_count = F.col("day_count")
    overall_median = F.percentile(measure, 0.5, day_count).over(
        Window.partitionBy("product_id")
    )
    return (F.col(measure) * day_count + overall_median * _HISTORY_DAYS) / (
        day_count + _HISTORY_DAYS
    )


def fit_error_model(examples: DataFrame) -> Coefficients | None:
    """Fit coefficients to :func:`with_deviations` rows labelled ``is_error``; return None unless both classes occur."""
    features = _feature_columns()
    examples = materialize(
        examples.select(
            "quote_id", "is_error", F.array(*features.values()).alias("signs")
        )
    )
    example_count, error_count = examples.agg(
        F.count("*"), F.count_if("is_error")
    ).first()
    if error_count in (0, example_count):
        return None
    training = repartition_deterministically(
        examples, example_count, "quote_id"
    ).select(
        array_to_vector(F.col("signs")).alias("features"),
        F.col("is_error").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / example_count, maxIter=50, tol=1e-4).fit(
        training
    )
    coefficients = {
        "intercept": model.intercept,
        **dict(zip(features, model.coefficients.toArray())),
    }
    return {name: round(float(value), 4) for name, value in coefficients.items()}


def error_score(coefficients: Coefficients) -> Column:
    """Return the predicted probability of a price error for rows from :func:`with_deviations`."""
    terms = (
        feature * coefficients[name]
        for name, feature in _feature_columns().items()
        if name in coefficients
    )
    return (1 / (1 + F.exp(-sum(terms, F.lit(coefficients["intercept"]))))).alias(
        "score"
    )
