"""Amendments to delivered quotes: source corrections and manual review decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.quotes import JUMP_FACTOR
from basketline.operators.screening import is_upward_jump, with_previous_price
from basketline.operators.sieve import bloom_filter_join

_CORRECTED_COLUMNS = ("dt", "product_id", "price")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each quote, breaking ties by the highest id."""
    latest = F.max(
        F.struct("issued_at", "correction_id", "withdrawn", *_CORRECTED_COLUMNS)
    )
    return (
        corrections.groupBy("quote_id")
        .agg(latest.alias("latest"))
        .select("quote_id", "latest.*")
    )


def apply_corrections(quotes: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest correction to each quote.

    Withdrawn quotes are dropped. Other corrections are upserted: they overwrite date, product and
    price, or insert the quote with all other columns null if it was never delivered.
    """
    correction = F.struct("withdrawn", *_CORRECTED_COLUMNS).alias("fix")
    has_correction = F.col("fix").isNotNull()
    values = {
        name: F.when(has_correction, F.col("fix")[name]).otherwise(F.col(name))
        for name in _CORRECTED_COLUMNS
    }
    updates = latest_corrections(corrections).select("quote_id", correction)
    active = bloom_filter_join(quotes, updates, ["quote_id"], "full").filter(
        ~has_correction | ~F.col("fix.withdrawn")
    )
    return active.withColumns(values).drop("fix")


def latest_review_decisions(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_error`` decision for each quote, breaking ties by the highest id."""
    decided = reviews.filter(F.col("is_error").isNotNull())
    return decided.groupBy("quote_id").agg(
        F.max_by("is_error", F.struct("reviewed_at", "review_id")).alias("is_error")
    )


def drop_stale_reviews(reviews: DataFrame, corrections: DataFrame) -> DataFrame:
    """Drop reviews of quotes that were corrected afterwards, as they no longer apply to the current price."""
    correction_times = corrections.groupBy("quote_id").agg(
        F.max("issued_at").alias("corrected_at")
    )
    is_current = F.col("corrected_at").isNull() | (
        F.col("corrected_at") <= F.col("reviewed_at")
    )
    return (
        reviews.join(correction_times, "quote_id", "left")
        .filter(is_current)
        .drop("corrected_at")
    )


def apply_review_decisions(quotes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Drop quotes reviewed as errors and flag those confirmed as correct with ``is_genuine``."""
    joined = bloom_filter_join(
        quotes, latest_review_decisions(reviews), ["quote_id"], "left"
    )
    is_error = F.col("is_error")
    return (
        joined.filter(~is_error.eqNullSafe(True))
        .withColumn("is_genuine", is_error.isNotNull())
        .drop("is_error")
    )


def any_genuine() -> Column:
    """Return an aggregate that is true if any quote in the group was reviewed as genuine."""
    return F.bool_or("is_genuine").alias("is_genuine")


def flag_jumps_for_review(prices: DataFrame, factor: float = JUMP_FACTOR) -> DataFrame:
    """Flag upward price jumps as ``is_held``, or as ``is_released`` if the price ``is_genuine``."""
    is_jump = is_upward_jump(factor)
    is_genuine = F.col("is_genuine")
    return with_previous_price(prices).withColumns(
        {"is_held": is_jump & ~is_genuine, "is_released": is_jump & is_genuine}
    )


def find_orphan_reviews(reviews: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the reviews whose ``quote_id`` has no match in ``quotes``."""
    matched_ids = quotes.select("quote_id").join(
        reviews.select("quote_id").distinct(), "quote_id", "left_semi"
    )
    return reviews.join(matched_ids, "quote_id", "left_anti")
