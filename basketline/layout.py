"""Sorting and partitioning helpers that reduce the shuffle size of daily data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK_COLUMN = "_week"


def sort_with_week_key(df: DataFrame, date_col: Column, *key_cols: str) -> DataFrame:
    """Sort within partitions by ``key_cols`` and ``date_col``, and add :data:`WEEK_COLUMN` as a shuffle key.

    A product's rows change little from day to day. Shuffling by day scatters them across partitions,
    while shuffling by week keeps them adjacent, so their repeated values compress well.
    """
    week = F.floor(F.unix_date(date_col) / 7)
    # Spark optimizes away a sort before a shuffle unless there is a generator (explode) between them.
    return df.sortWithinPartitions(*key_cols, date_col).withColumn(
        WEEK_COLUMN, F.explode(F.array(week))
    )


def repartition_by_week(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols`` and week, so grouping by these columns or a superset needs no further shuffle."""
    return sort_with_week_key(df, F.col("dt"), *key_cols).repartition(
        *key_cols, WEEK_COLUMN
    )
