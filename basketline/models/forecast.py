"""Short-range forecasts of category indices.

Prices are sticky, so an index behaves like a level with occasional shifts, plus spikes from
flash sales and erroneous quotes. The forecast estimates that level as a rolling median.
The window size is selected per category by backtesting on its own history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.aggregates import median_of_array
from basketline.functions.numbers import round_half_even
from basketline.operators.calendar import day_range_window, explode_date_range, last_day
from basketline.operators.fixed_weight import listed_category_index
from basketline.scratch import materialize

HORIZON_DAYS = 14
MIN_HISTORY = 28
MEMORIES = (1, 3, 5)


def forecast_levels(
    history: DataFrame,
    horizon: int = HORIZON_DAYS,
    min_history: int = MIN_HISTORY,
    window_sizes: Sequence[int] = MEMORIES,
) -> DataFrame:
    """Return one ``forecast`` for the next ``horizon`` days per category with at least ``min_history`` values."""
    category_window = Window.partitionBy("category_id").orderBy(F.unix_date("dt"))
    values = F.collect_list("index_value")
    windowed_history = history.filter(F.col("index_value").isNotNull()).withColumns(
        {
            "latest": F.reverse(
                values.over(category_window.rowsBetween(1 - max(window_sizes), 0))
            ),
            "coming": values.over(day_range_window("category_id", 1, horizon)),
        }
    )
    candidates = []
    for window_size in window_sizes:
        level = median_of_array(F.slice("latest", 1, window_size))
        mae = round_half_even(F.avg(F.abs(level - median_of_array(F.col("coming")))), 6)
        candidates.append(
            F.struct(
                mae.alias("error"),
                F.lit(window_size).alias("memory"),
                F.max_by(level, "dt").alias("level"),
            )
        )
    return (
        windowed_history.groupBy("category_id")
        .agg(
            F.array_min(F.array(*candidates))["level"].alias("forecast"),
            F.count("*").alias("value_count"),
        )
        .filter(F.col("value_count") >= min_history)
        .drop("value_count")
    )


def backtest_forecast(
    prices: DataFrame, weights: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each category's last ``horizon`` days from its earlier history and join the ``actual`` index."""
    index = materialize(listed_category_index(prices, weights).drop("sample_count"))
    test_end = last_day(prices)
    test_start = F.date_sub(test_end, horizon - 1)
    forecasts = explode_date_range(
        forecast_levels(index.filter(F.col("dt") < test_start), horizon),
        test_start,
        test_end,
    )
    return forecasts.join(
        index.withColumnRenamed("index_value", "actual"), ["category_id", "dt"], "left"
    )
