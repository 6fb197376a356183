"""Exact window calculations that handle data skew.

A window processes each group in one task, which fails when one product or category holds a large
share of the rows. :class:`Groups` first counts rows per key. Ordinary groups use a regular window;
hot groups stay distributed across the cluster and get the same values from partial aggregates.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketline.scratch import materialize

HOT_GROUP_SETTING = "spark.basketline.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Maximum row count for a broadcast, assuming a few narrow columns.
BROADCAST_ROWS = 1_000_000

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the threshold; otherwise let Spark choose the join strategy."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize and count a lookup table, and broadcast it if small to avoid shuffling the larger side of a join."""
    df = materialize(df)
    return broadcast_if_small(df, df.count())


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys`` and split into ordinary and hot groups by size. Null is a valid key."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_keys: DataFrame | None = None
    hot_count: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, *keys: str, limit: int = DEFAULT_HOT_GROUP_ROWS
    ) -> "Groups":
        """Eagerly detect hot groups: those with more rows than :data:`HOT_GROUP_SETTING`, or ``limit`` if unset.

        ``df`` is read more than once, so materialize it first if it is expensive to compute.
        """
        limit = int(df.sparkSession.conf.get(HOT_GROUP_SETTING, str(limit)))
        hot_keys = materialize(
            df.groupBy(*keys).count().filter(F.col("count") > limit).drop("count")
        )
        hot_count = hot_keys.count()
        if hot_count == 0:
            return cls(keys, df)
        ordinary = _null_safe_join(df, hot_keys, keys, hot_count, "left_anti")
        return cls(
            keys,
            ordinary,
            _null_safe_join(df, hot_keys, keys, hot_count, "left_semi"),
            hot_keys,
            hot_count,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def with_totals(self, **aggregates: Column) -> "Groups":
        """Add each group's ``aggregates`` to all of its rows."""
        ordinary = self.ordinary.withColumns(
            {name: expr.over(self._window) for name, expr in aggregates.items()}
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        totals = self.hot.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return replace(self, ordinary=ordinary, hot=self._hot_with(totals))

    def with_lookup(self, lookup: DataFrame) -> "Groups":
        """Left-join a table that has at most one row per key, without shuffling the hot groups."""
        ordinary = _null_safe_join(self.ordinary, lookup, self.keys, None, "left")
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        hot_lookup = _null_safe_join(
            lookup, self.hot_keys, self.keys, self.hot_count, "left_semi"
        )
        return replace(self, ordinary=ordinary, hot=self._hot_with(hot_lookup))

    def with_median(self, name: str, value: Column, lower: bool = False) -> "Groups":
        """Add the group's median of ``value``. For even counts, average the middle two, or take the smaller if ``lower``."""
        median = F.expr(
            f"percentile_{'disc' if lower else 'cont'}(0.5) WITHIN GROUP (ORDER BY _value)"
        )
        ordinary = (
            self.ordinary.withColumn("_value", value)
            .withColumn(name, median.over(self._window))
            .drop("_value")
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        medians = self._exact_hot_medians(name, value, median)
        return replace(
            self, ordinary=ordinary, hot=self._hot_with(materialize(medians))
        )

    def with_running_total(
        self, name: str, value: Column, order: Sequence[Column | str]
    ) -> "Groups":
        """Add the cumulative sum of ``value`` within each group, including the current row."""

        def cumulative_sum(window: WindowSpec) -> Column:
            return F.sum(value).over(
                window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
            )

        ordinary = self.ordinary.withColumn(name, cumulative_sum(self._window))
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        preceding_partitions = self._window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        partitioned = self._sliced(
            order, F.sum(value), F.sum("_summary").over(preceding_partitions)
        )
        total = cumulative_sum(self._slice_window) + F.coalesce("_carried", F.lit(0))
        return replace(
            self,
            ordinary=ordinary,
            hot=partitioned.withColumn(name, total).drop("_slice", "_carried"),
        )

    def with_rank(self, name: str, order: Sequence[Column | str]) -> "Groups":
        """Add a 1-based row number within each group. ``order`` should have no ties."""
        return self.with_running_total(name, F.lit(1), order)

    def with_previous(
        self, name: str, columns: Sequence[str], order: Sequence[str]
    ) -> "Groups":
        """Add a struct of the preceding row's ``columns``; null on the group's first row."""
        value = F.struct(*columns)
        ordinary = self.ordinary.withColumn(
            name, F.lag(value).over(self._window.orderBy(*order))
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        last_value = F.max_by(value, F.struct(*order))
        partitioned = self._sliced(
            order, last_value, F.lag("_summary").over(self._window.orderBy("_slice"))
        )
        previous_value = F.coalesce(
            F.lag(value).over(self._slice_window.orderBy(*order)), "_carried"
        )
        return replace(
            self,
            ordinary=ordinary,
            hot=partitioned.withColumn(name, previous_value).drop("_slice", "_carried"),
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice")

    def _hot_with(self, lookup: DataFrame) -> DataFrame:
        return _null_safe_join(self.hot, lookup, self.keys, self.hot_count, "left")

    def _exact_hot_medians(self, name: str, value: Column, median: Column) -> DataFrame:
        """Compute the exact ``median`` after clamping ``value`` to a narrow band around the approximate median.

        Clamping preserves the median but collapses all values outside the band, so the exact
        aggregate, which tracks distinct values, holds only about 0.1% of them. The band is four times
        as wide as the sketch's error bound requires, and is still verified to contain the median.
        """
        margin = 4 / SKETCH_ACCURACY
        band = F.approx_percentile(value, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY)
        low, high = F.col("_band")[0], F.col("_band")[1]
        contains_median = 2 * F.greatest(
            F.count_if(value < low), F.count_if(value > high)
        ) < F.count("*")
        return (
            self._hot_with(self.hot.groupBy(*self.keys).agg(band.alias("_band")))
            .filter(value.isNotNull())
            .withColumn("_value", F.greatest(low, F.least(high, value)))
            .groupBy(*self.keys)
            .agg(
                F.when(contains_median, median)
                .otherwise(F.raise_error("a sketch missed the median"))
                .alias(name)
            )
        )

    def _sliced(
        self, order: Sequence[Column | str], summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        """Range-partition the hot groups and add ``carry_expr``, computed from preceding partitions' summaries.

        The partitions are materialized because Spark resamples the range bounds each time it plans them.
        """
        num_partitions = int(
            self.hot.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = self.hot.repartitionByRange(num_partitions, *self.keys, *order)
        with_partition_id = materialize(
            partitioned.withColumn("_slice", F.spark_partition_id())
        )
        keys = (*self.keys, "_slice")
        carry_values = (
            with_partition_id.groupBy(*keys)
            .agg(summary_expr.alias("_summary"))
            .select(*keys, carry_expr.alias("_carried"))
        )
        return _null_safe_join(
            with_partition_id,
            carry_values,
            keys,
            self.hot_count + num_partitions,
            "left",
        )


def _null_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_row_count: int | None,
    how: str,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, broadcasting ``lookup`` if it is known to be small."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.withColumnsRenamed(aliases)
    if lookup_row_count is not None:
        lookup = broadcast_if_small(lookup, lookup_row_count)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup, join_conditions, how).drop(*aliases.values())
