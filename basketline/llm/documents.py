"""Helpers for building document keys and joining results from narrow tables back to the full rows."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.operators.sieve import bloom_filter_join
from basketline.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or shared with a different text."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def document_sort_key(order_by: Column | None = None) -> Column:
    """Return a struct that sorts documents by ``order_by`` (``doc_id`` by default), with nulls last."""
    order_by = F.col("doc_id") if order_by is None else order_by
    return F.struct(order_by.isNull().alias("unranked"), order_by.alias("value"))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_annotations(
    df: DataFrame,
    join_key: Column,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join annotations to ``df`` without column name collisions, and add the columns from ``build_columns``.

    ``annotations_df`` must have at most one row per ``key``. ``build_columns`` receives the matching
    annotation as a struct, which is null for unmatched rows.
    """
    key_col = temp_column_name()
    annotation_col = temp_column_name()
    lookup_df = annotations_df.select(
        F.col("key").alias(key_col),
        F.struct(*annotations_df.drop("key").columns).alias(annotation_col),
    )
    joined_df = df.withColumn(key_col, join_key).join(lookup_df, key_col, "left")
    return joined_df.withColumns(build_columns(F.col(annotation_col))).drop(
        key_col, annotation_col
    )


def filter_by_decisions(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter ``docs_df`` using ``decisions_df``, which has a ``key`` and a ``kept`` flag for each input row.

    If only one of several rows with the same key is kept, choose the first when ordered by the other columns as JSON.
    """
    key_col = temp_column_name()
    affected_keys_df = materialize(
        decisions_df.groupBy(F.col("key").alias(key_col))
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
    )
    keyed_df = docs_df.withColumn(key_col, document_key())
    row_struct = F.struct("*").dropFields(key_col)
    deduplicated_df = (
        bloom_filter_join(
            keyed_df,
            affected_keys_df.filter("one_stays").select(key_col),
            [key_col],
            "left_semi",
        )
        .groupBy(key_col)
        .agg(
            F.min_by(row_struct, F.to_json(row_struct.dropFields("text"))).alias("row")
        )
        .select("row.*")
    )
    return (
        bloom_filter_join(
            keyed_df, affected_keys_df.select(key_col), [key_col], "left_anti"
        )
        .drop(key_col)
        .union(deduplicated_df)
    )
