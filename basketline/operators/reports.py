"""Reporting views over computed index tables: series, rankings, monthly metrics and the publication quality gate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.aggregates import median_of_array
from basketline.functions.dates import month_start
from basketline.functions.numbers import TOLERANCE, percent_of, round_half_even
from basketline.operators.calendar import date_window, day_range_window, last_day
from basketline.operators.fixed_weight import (
    ALL_CATEGORIES,
    CATEGORY_LEVEL,
    OVERALL_LEVEL,
)
from basketline.operators.volume_weighted import FORMULAS, LEVELS

SUMMARY_DECIMALS = 2

# A larger day-over-day change in the overall index suggests bad data.
MAX_DAILY_MOVE = 0.5

# Floating-point error in a ratio of two indices stays far below this.
_RATIO_TOLERANCE = 1e-12


def filter_index_level(index: DataFrame, level: str, latest: bool = False) -> DataFrame:
    """Filter to one ``level`` and, if ``latest`` is set, to the latest date across all levels."""
    level_rows = index.filter(F.col("index_level") == level)
    return level_rows.filter(F.col("dt") == last_day(index)) if latest else level_rows


def get_total_series(index: DataFrame) -> DataFrame:
    """Return ``dt`` and ``index_value`` for the overall index."""
    return filter_index_level(index, OVERALL_LEVEL).select("dt", "index_value")


def get_category_series(index: DataFrame) -> DataFrame:
    """Return ``dt``, ``category_name`` and ``index_value`` for the top-level categories."""
    return filter_index_level(index, CATEGORY_LEVEL).select(
        "dt", "category_name", "index_value"
    )


def build_chart_points(
    total_series: DataFrame, category_series: DataFrame
) -> DataFrame:
    """Union the series of the ``total`` and ``category`` charts and number each series' points by date."""
    all_series = total_series.withColumns(
        {"chart": F.lit("total"), "series": F.lit(ALL_CATEGORIES)}
    ).unionByName(
        category_series.withColumn("chart", F.lit("category")).withColumnRenamed(
            "category_name", "series"
        )
    )
    point_no = F.row_number().over(Window.partitionBy("chart", "series").orderBy("dt"))
    return all_series.select(
        "chart", "series", point_no.alias("point_no"), "dt", "index_value"
    )


def _rounded_index_value() -> Column:
    return round_half_even(F.col("index_value"), SUMMARY_DECIMALS).alias("index_value")


def get_head_and_tail(series: DataFrame, num_days: int = 5) -> DataFrame:
    """Return the first and last ``num_days`` rows of a daily series, numbered by date within each section."""
    day_no = F.row_number().over(date_window())
    day_count = F.count("*").over(
        date_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = series.withColumns(
        {
            "head": day_no,
            "tail": day_no - F.greatest(day_count - num_days, F.lit(0)).cast("int"),
        }
    )
    return (
        numbered.unpivot(["dt", "index_value"], ["head", "tail"], "section", "place")
        .filter(F.col("place").between(1, num_days))
        .select("section", "place", "dt", _rounded_index_value())
        .orderBy("section", "place")
    )


def get_latest_ranking(index: DataFrame) -> DataFrame:
    """Apply :func:`rank_categories` to the latest date across all levels."""
    return rank_categories(filter_index_level(index, CATEGORY_LEVEL, latest=True))


def rank_categories(index: DataFrame) -> DataFrame:
    """Rank top-level categories per day by descending index value, breaking near-ties by name."""
    rank_window = Window.partitionBy("dt").orderBy(
        round_half_even(F.col("index_value"), 9).desc_nulls_last(), "category_name"
    )
    ranked = filter_index_level(index, CATEGORY_LEVEL).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.select("place", "category_name", "dt", _rounded_index_value())


def compute_monthly_metrics(index: DataFrame) -> DataFrame:
    """Compute each series' monthly mean and its month-over-month and year-over-year indices (prior period = 100)."""
    series_keys = ("index_level", "category_name")
    monthly_means = (
        index.filter(F.col("index_value").isNotNull())
        .groupBy(*series_keys, month_start(F.col("dt")).alias("month_start"))
        .agg(F.count("*").alias("day_count"), F.avg("index_value").alias("mean_index"))
    )
    month_window = Window.partitionBy(*series_keys).orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def compare_to_prior(months_back: int) -> Column:
        prior_mean = F.max("mean_index").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return percent_of(F.col("mean_index"), prior_mean)

    return monthly_means.withColumns(
        {"mom_index": compare_to_prior(1), "yoy_index": compare_to_prior(12)}
    ).drop("index_level")


def find_turning_points(
    index: DataFrame,
    smoothing_days: int = 7,
    span_days: int = 30,
    min_periods: int = 15,
) -> DataFrame:
    """Find peaks and troughs in each category's index after smoothing it with a moving median.

    A peak is greater than every value in the preceding ``span_days`` and no less than any in the following
    ``span_days``, so a plateau is reported on its first day. Each side needs at least ``min_periods`` values.
    """
    window_values = F.collect_list("index_value").over(
        day_range_window("category_id", -smoothing_days, smoothing_days)
    )
    smoothed = (
        index.filter(F.col("index_value").isNotNull())
        .withColumn("nearby", window_values)
        .select("category_id", "dt", median_of_array(F.col("nearby")).alias("smoothed"))
    )
    value = F.col("smoothed")
    lookback = day_range_window("category_id", -span_days, -1)
    lookahead = day_range_window("category_id", 1, span_days)

    def is_peak(col: Column) -> Column:
        return (col - F.max(col).over(lookback) >= TOLERANCE) & (
            F.max(col).over(lookahead) - col < TOLERANCE
        )

    has_min_periods = (
        F.least(F.count(value).over(lookback), F.count(value).over(lookahead))
        >= min_periods
    )
    kind = F.when(has_min_periods & is_peak(value), "peak").when(
        has_min_periods & is_peak(-value), "trough"
    )
    return smoothed.select("category_id", "dt", kind.alias("kind"), value).filter(
        F.col("kind").isNotNull()
    )


def gate(
    series: DataFrame,
    value_col: str = "index_value",
    max_change: float = MAX_DAILY_MOVE,
) -> DataFrame:
    """Flag days as ``blocked`` when the relative change in ``value_col`` exceeds ``max_change``.

    Also adds ``previous_dt`` and ``day_ratio``. Each day is compared with the previous row, regardless
    of date gaps or whether that row is blocked.
    """
    ratio = F.try_divide(value_col, F.lag(value_col).over(date_window()))
    is_blocked = F.coalesce(
        F.abs(F.col("day_ratio") - 1) > max_change + _RATIO_TOLERANCE, F.lit(False)
    )
    with_ratio = series.withColumns(
        {"previous_dt": F.lag("dt").over(date_window()), "day_ratio": ratio}
    )
    return with_ratio.withColumn("blocked", is_blocked)


def trend(
    results: DataFrame,
    level: str = "overall",
    formulas: Sequence[str] = ("laspeyres", "fisher"),
    category_id: int | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Return ``dt``, ``index_type`` and ``index_value`` for one series of the three-level result table."""
    if level not in LEVELS or not set(formulas) <= set(FORMULAS):
        raise ValueError(f"choose a level from {LEVELS} and formulas from {FORMULAS}")
    if (category_id is not None, product_id is not None) != (
        level == "category",
        level == "sku",
    ):
        raise ValueError(
            "the category level takes a category_id, the sku level a product_id, overall neither"
        )
    return results.filter(
        (F.col("index_level") == level)
        & F.col("index_type").isin(*formulas)
        & F.col("category_id").eqNullSafe(category_id)
        & F.col("product_id").eqNullSafe(product_id)
    ).select("dt", "index_type", "index_value")
