"""Date range and date window helpers.

A table with one row per day stays small regardless of the underlying data volume. Only such
tables are broadcast without a size check or ordered in an unpartitioned window.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def broadcast_calendar(calendar_df: DataFrame) -> DataFrame:
    """Broadcast a table with a fixed number of narrow rows per day or month; even a century is only 36,525 days."""
    return F.broadcast(calendar_df)


def date_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date, for tables with one row per day."""
    return Window.orderBy("dt")


def product_history_window() -> WindowSpec:
    """Return a window over daily prices, partitioned by product and ordered by date."""
    return Window.partitionBy("product_id").orderBy("dt")


def day_range_window(
    partition_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a range window per ``partition_col``, bounded by calendar-day offsets from the current row."""
    return (
        Window.partitionBy(partition_col)
        .orderBy(F.unix_date("dt"))
        .rangeBetween(start_offset, end_offset)
    )


def first_day(df: DataFrame) -> Column:
    """Return the earliest ``dt`` as a scalar subquery that Spark pushes down into scans."""
    return df.agg(F.min("dt")).scalar()


def last_day(df: DataFrame) -> Column:
    """Return the latest ``dt`` as a scalar subquery."""
    return df.agg(F.max("dt")).scalar()


def date_bounds(df: DataFrame) -> DataFrame:
    """Return a single row with ``first_dt`` and ``last_dt``."""
    return df.agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))


def distinct_days(df: DataFrame, column: str = "dt") -> list[date]:
    """Collect the distinct dates in ``column`` as a sorted list."""
    return sorted(
        day for (day,) in df.select(F.col(column).cast("date")).distinct().collect()
    )


def priced_days(prices: DataFrame) -> DataFrame:
    """Return each distinct ``dt`` with the preceding one (``previous_day``) and the earliest (``first_day``)."""
    days = prices.select("dt").distinct()
    return days.withColumns(
        {
            "previous_day": F.lag("dt").over(date_window()),
            "first_day": F.first("dt").over(date_window()),
        }
    )


def explode_date_range(
    df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Explode each row into one row per calendar day ``dt`` from ``start_date`` to ``end_date``, inclusive."""
    date_ranges = df.withColumn(
        "_days", F.when(start_date <= end_date, F.sequence(start_date, end_date))
    )
    return date_ranges.withColumn("dt", F.explode("_days")).drop("_days")
