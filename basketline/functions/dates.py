"""Date helpers that are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_day(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null for invalid input."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_compact_day(text: Column) -> Column:
    """Parse a date in ``YYYYMMDD`` format, returning null for invalid input."""
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(F.length(text) == 8, parse_iso_day(iso_text))


def month_key(date_col: Column) -> Column:
    """Return the month as a ``YYYYMM`` integer, used as the partition key of stored tables."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def in_date_range(date_col: Column, start: date | None, end: date | None) -> Column:
    """Check whether ``date_col`` is between ``start`` and ``end`` inclusive. ``None`` leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= date_col >= start
    if end is not None:
        condition &= date_col <= end
    return condition


def in_dates(date_col: Column, dates: Collection[date]) -> Column:
    """Check whether ``date_col`` is in ``dates``. Mostly contiguous dates use a range filter to allow scan pruning."""
    date_set = set(dates)
    if not date_set or 2 * len(date_set) <= (max(date_set) - min(date_set)).days:
        return date_col.isin(sorted(date_set))
    excluded_dates = [
        day for day in date_range(min(date_set), max(date_set)) if day not in date_set
    ]
    return date_col.between(min(date_set), max(date_set)) & ~date_col.isin(
        excluded_dates
    )


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end`` inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
