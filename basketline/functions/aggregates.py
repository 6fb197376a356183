"""Aggregate expressions. Each uses a fixed-size buffer, so Spark can partially aggregate before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def geometric_mean(value: Column) -> Column:
    return F.exp(F.avg(F.log(value)))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of rows with a non-null value and weight, or null if their weights sum to zero."""
    return F.try_divide(F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight)))


def first_non_null(value: Column, order_by: Column) -> Column:
    """Return the first non-null value ordered by ``order_by``, regardless of partitioning."""
    return F.min_by(value, F.when(value.isNotNull(), order_by))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning zero if there are none."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def small_group_median(value: Column) -> Column:
    """Return the exact median of a group bounded by the number of dates, such as one product's daily rows.

    For groups that grow with data volume, use :class:`basketline.operators.groups.Groups`.
    """
    return median_of_array(F.collect_list(value))


def median_of_array(values: Column) -> Column:
    """Return the median of an array, averaging the middle two values for even lengths, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
