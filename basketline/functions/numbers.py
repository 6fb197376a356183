"""Numeric helpers for rounding and comparing prices."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_DECIMALS = 4
TICKS_PER_UNIT = 10.0**PRICE_DECIMALS

# Computed values that differ by less than this are treated as equal.
TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, then scale back."""
    scale = 10.0**decimals
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(value * scale) / scale + 0.0


def to_ticks(price: Column) -> Column:
    """Convert a rounded price to a whole number of ticks (units of its last decimal place).

    Doubles represent integers, halves and quarters exactly, so medians of ticks and of their
    differences compare like decimals, without the overhead or overflow risk of a decimal type.
    """
    return F.rint(price * TICKS_PER_UNIT)


def from_ticks(ticks: Column) -> Column:
    return ticks / TICKS_PER_UNIT


def percent_of(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100
