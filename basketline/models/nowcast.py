"""Nowcasts of official monthly inflation figures from online prices, ahead of their release."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.aggregates import geometric_mean
from basketline.functions.dates import month_start
from basketline.functions.numbers import TOLERANCE
from basketline.functions.quotes import top_category_id
from basketline.operators.cleaning import valid_quotes
from basketline.operators.groups import Groups
from basketline.scratch import materialize

MIN_TRAINING_ROWS = 10


def online_inflation(quotes: DataFrame) -> DataFrame:
    """Compute ``online_mom`` per top-level category and month from median product prices (previous month = 100)."""
    keys = ("category_id", "product_id", "month_start")
    quote_prices = (
        valid_quotes(quotes)
        .filter(F.col("category_id").isNotNull())
        .withColumns(
            {
                "category_id": top_category_id(F.col("category_id")),
                "month_start": month_start(F.col("dt")),
            }
        )
        .select(*keys, "price")
    )
    medians = (
        Groups.of(quote_prices, *keys)
        .with_median("median", F.col("price"))
        .rows.groupBy(*keys)
        .agg(F.max("median").alias("median"))
    )
    product_window = Window.partitionBy("category_id", "product_id").orderBy(
        "month_start"
    )
    is_consecutive = F.add_months(
        F.lag("month_start").over(product_window), 1
    ) == F.col("month_start")
    return (
        medians.withColumn(
            "ratio",
            F.when(
                is_consecutive, F.col("median") / F.lag("median").over(product_window)
            ),
        )
        .filter(F.col("ratio").isNotNull())
        .groupBy("category_id", "month_start")
        .agg((geometric_mean(F.col("ratio")) * 100).alias("online_mom"))
    )


def nowcast(
    quotes: DataFrame, official: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Predict each month's official figure by linear regression on earlier months, pooled across categories.

    Training data is point-in-time: each month uses only the latest revisions released by its last day.
    """
    online = materialize(online_inflation(quotes))
    x, y = F.col("online_mom"), F.col("mom_index")
    can_fit = (F.count("*") >= min_rows) & (F.max(x) - F.min(x) >= TOLERANCE)
    regressions = (
        _official_figures_as_of(official, online)
        .join(
            online.withColumnRenamed("month_start", "ref_month"),
            ["category_id", "ref_month"],
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("training_rows"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.when(can_fit, F.regr_slope(y, x)).alias("slope"),
        )
    )
    return online.join(regressions, "month_start", "left").select(
        *online.columns,
        F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
        (F.col("mean_y") + F.col("slope") * (x - F.col("mean_x"))).alias(
            "predicted_mom"
        ),
    )


def nowcast_errors(predictions: DataFrame, official: DataFrame) -> DataFrame:
    """Compute the mean absolute error of :func:`nowcast` per category against the final official figures.

    Also report the errors of two baselines: the unadjusted online figure and a no-change forecast.
    """
    final_figures = (
        official.filter(F.col("mom_index").isNotNull())
        .groupBy("category_id", F.col("ref_month").alias("month_start"))
        .agg(F.max_by("mom_index", "released_on").alias("final_mom"))
    )
    estimates = {
        "nowcast_error": F.col("predicted_mom"),
        "online_error": F.col("online_mom"),
        "no_change_error": 100,
    }
    errors = (
        F.avg(F.abs(estimate - F.col("final_mom"))).alias(name)
        for name, estimate in estimates.items()
    )
    return (
        predictions.filter(F.col("predicted_mom").isNotNull())
        .join(final_figures, ["category_id", "month_start"])
        .groupBy("category_id")
        .agg(F.count("*").alias("month_count"), *errors)
    )


def _official_figures_as_of(official: DataFrame, online: DataFrame) -> DataFrame:
    """Expand each released figure to one row per later ``month_start`` where it was the latest revision at month end."""
    release_month = month_start(F.col("released_on"))
    revision_month = F.lead(release_month).over(
        Window.partitionBy("category_id", "ref_month").orderBy("released_on")
    )
    validity_ranges = official.filter(F.col("mom_index").isNotNull()).withColumns(
        {
            "first": F.greatest(
                release_month, F.add_months(month_start(F.col("ref_month")), 1)
            ),
            "last": F.least(
                F.add_months(revision_month, -1),
                online.agg(F.max("month_start")).scalar(),
            ),
        }
    )
    months = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    return validity_ranges.filter(F.col("first") <= F.col("last")).select(
        "category_id", "ref_month", "mom_index", F.explode(months).alias("month_start")
    )
