"""Remove character spans from documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.documents import join_annotations, document_key
from basketline.llm.workers import ship_library
from basketline.operators.groups import BROADCAST_ROWS, broadcast_if_small
from basketline.operators.sieve import bloom_filter_join


def with_occurrences(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Inner-join ``texts`` to ``occurrences`` on ``key``, collecting the distinct occurrences in ``places``.

    A small set of occurrences is broadcast to avoid shuffling texts. Otherwise a Bloom filter drops most unmatched
    texts before the shuffle. ``occurrences`` is scanned more than once, so materialize it if it is expensive.
    """
    occurrences_by_key = occurrences.groupBy("key").agg(
        F.collect_set(F.struct(*occurrences.drop("key").columns)).alias("places")
    )
    if occurrences.count() <= BROADCAST_ROWS:
        return texts.join(F.broadcast(occurrences_by_key), "key")
    return bloom_filter_join(texts, occurrences_by_key, ["key"])


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from ``text``, recording them in ``removed`` and their total length in ``removed_chars``.

    Each span has its document's ``key`` and covers the zero-based character range ``[start, end)``
    of the original text. Spans within a document must not overlap. A small set of spans is broadcast
    to avoid shuffling texts. ``spans`` is scanned twice, so materialize it if it is expensive.
    """
    ship_library(docs.sparkSession)
    span = F.struct("start", "end", *spans.drop("key", "start", "end").columns)
    spans_by_doc = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("chars"),
    )
    remove_spans_udf = F.arrow_udf(_cut, "string")

    def build_columns(annotation: Column) -> dict[str, Column]:
        return {
            "text": remove_spans_udf(
                "text", annotation["spans"]["start"], annotation["spans"]["end"]
            ),
            "removed": F.coalesce(annotation["spans"], F.array()),
            "removed_chars": F.coalesce(annotation["chars"], F.lit(0)),
        }

    return join_annotations(
        docs,
        document_key(),
        broadcast_if_small(spans_by_doc, spans.count()),
        build_columns,
    )


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_from_text(
        text: str | None, starts: list[int] | None, ends: list[int] | None
    ) -> str | None:
        if not starts:
            return text
        return "".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )

    return pa.array(
        map(remove_from_text, texts.to_pylist(), starts.to_pylist(), ends.to_pylist()),
        pa.string(),
    )
