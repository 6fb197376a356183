"""Skew-resistant aggregations and joins that avoid processing a whole group in one task.

An aggregate is specified as a function and its argument, such as ``(F.sum, "size")``. The function
must give the same result when reapplied to partial aggregates: ``F.sum``, ``F.min`` or ``F.max``.
These operations scan their input twice, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from basketline.operators.groups import materialize_lookup, broadcast_if_small
from basketline.scratch import materialize, materialize_and_clean_up
from basketline.session import session_settings

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

# In a salted join, each key gets one salt bucket per this many rows.
ROWS_PER_SALT_BUCKET = 256

_LARGE_TABLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with zstd compression and immediately clean up its shuffle files."""
    with session_settings(df.sparkSession, _LARGE_TABLE_SETTINGS):
        return materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` as :func:`settle` does, and clean up intermediate tables and shuffle files."""
    with session_settings(spark, _LARGE_TABLE_SETTINGS):
        return materialize_and_clean_up(spark, build)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append ``df`` to a persistent Parquet table, using the same settings as :func:`settle`."""
    with session_settings(df.sparkSession, _LARGE_TABLE_SETTINGS):
        df.write.parquet(path, mode="append")


def salt(df: DataFrame, salt_by: Column | str) -> Column:
    """Return a salt that distributes ``df`` evenly over the shuffle partitions and is stable across retries."""
    return F.pmod(F.xxhash64(salt_by), _shuffle_partitions(df))


def skew_join(
    df: DataFrame, wide_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join the narrow ``df`` with ``wide_df``, which has one large row per ``key``, salting hot keys.

    Spark detects skew from a join's input size, not its output size, so it would process a hot key in a
    single task. Rows with a hot key, including null, are salted by ``salt_by``, and the wide row is
    replicated to each salt bucket. All other wide rows are shuffled once, as in a regular join.
    """
    num_buckets = F.least(
        F.ceil(F.count("*") / ROWS_PER_SALT_BUCKET), _shuffle_partitions(df)
    ).alias("_lanes")
    hot_keys = materialize_lookup(
        df.groupBy(F.xxhash64(key).alias("_key"))
        .agg(num_buckets)
        .filter(F.col("_lanes") > 1)
    )

    def add_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        with_bucket_counts = (
            side.withColumn("_key", F.xxhash64(key))
            .join(hot_keys, "_key", "left")
            .fillna(1, "_lanes")
        )
        return with_bucket_counts.withColumn("_lane", salt_expr).drop("_key", "_lanes")

    row_salt = F.pmod(F.xxhash64(salt_by), "_lanes")
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_lanes") - 1))
    return (
        add_salt(df, row_salt)
        .join(add_salt(wide_df, all_salts), [key, "_lane"], "left")
        .drop("_lane")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once."""
    return settle(df.groupBy(key).count().filter(F.col("count") > 1).select(key))


def find_duplicate_rows(df: DataFrame, key: str, wide_rows: bool = False) -> DataFrame:
    """Return rows with a duplicate hash ``key``. With ``wide_rows``, broadcast a small key set to avoid shuffling rows."""
    duplicate_keys = find_duplicate_keys(df, key)
    return settle(
        df.join(
            (
                broadcast_if_small(duplicate_keys, duplicate_keys.count())
                if wide_rows
                else duplicate_keys
            ),
            key,
            "left_semi",
        )
    )


def with_totals(
    df: DataFrame, keys: Sequence[str], salt_by: Column | str, **aggs: AggregateSpec
) -> DataFrame:
    """Add the group-level aggregates ``aggs`` to each row. Wrap nullable keys in a struct.

    Groups are salted by ``salt_by``, so the final aggregation sees only one partial result per salt.
    """
    salted = df.withColumn("_salt", salt(df, salt_by))
    partial_totals = salted.groupBy(*keys, "_salt").agg(*_aggregates(aggs))
    group_totals = partial_totals.withColumns(
        _window_aggregates(aggs, Window.partitionBy(*keys))
    )
    return salted.join(group_totals, [*keys, "_salt"]).drop("_salt")


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggs: AggregateSpec
) -> DataFrame:
    """Add running aggregates ``aggs`` over the preceding rows of each group; null for the first row.

    With no ``keys`` the table is one group, and null keys are grouped like any other value. Rows are
    range-partitioned, and each partition is seeded with one row that aggregates the earlier partitions.
    """
    # Materialize to fix the partitioning, since Spark resamples the range bounds every time it plans them.
    partitioned = settle(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*_aggregates(aggs))
        .withColumns(
            {**_window_aggregates(aggs, preceding_partitions), "_own": F.lit(False)}
        )
        .dropna("all", subset=list(aggs))
    )
    agg_inputs = {
        name: F.col(value) if isinstance(value, str) else value
        for name, (_, value) in aggs.items()
    }
    partition_window = Window.partitionBy(*keys, "_slice").orderBy("_own", *order_by)
    return (
        partitioned.withColumns({**agg_inputs, "_own": F.lit(True)})
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            _window_aggregates(
                aggs, partition_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        .filter("_own")
        .drop("_own", "_slice")
    )


def _shuffle_partitions(df: DataFrame) -> Column:
    return F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _aggregates(aggs: dict[str, AggregateSpec]) -> list[Column]:
    return [agg_func(value).alias(name) for name, (agg_func, value) in aggs.items()]


def _window_aggregates(
    aggs: dict[str, AggregateSpec], window: WindowSpec
) -> dict[str, Column]:
    return {name: agg_func(name).over(window) for name, (agg_func, _) in aggs.items()}
