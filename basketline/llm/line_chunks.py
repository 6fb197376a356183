"""Deduplicate blocks of lines using content-defined chunking.

Chunk boundaries are chosen by a rolling hash over the last few line hashes. Boundaries inside a
block therefore depend only on its content, so the block is split the same way wherever it appears.
A short block, or the end of a long one, may not contain a complete chunk. A second pass therefore
compares sliding windows of the minimum chunk length, which cover every repeated block.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.llm.documents import document_key, document_sort_key
from basketline.llm.skew import find_duplicate_rows, salt, settle, with_totals
from basketline.llm.spans import with_occurrences, remove_spans
from basketline.llm.words import RollingHash, counts_to_offsets, enumerate_runs, mix64
from basketline.llm.workers import map_texts
from basketline.scratch import materialize_and_clean_up

_WINDOW_FIELDS = "start INT, end INT, first_line INT"


@dataclass(frozen=True)
class Chunker:
    """Splits texts into content-defined chunks of lines.

    After ``min_lines`` lines, on average one line in ``spacing`` ends the chunk, based on a hash of the last
    ``window`` lines. Blank lines are not counted and never trigger a boundary. A short remainder is merged into
    the previous chunk, so chunks cover the whole text. Only texts with fewer than ``min_lines`` lines have none.
    """

    window: int = 2
    min_lines: int = 2
    spacing: int = 3

    def __post_init__(self) -> None:
        if min(self.window, self.min_lines, self.spacing) < 1:
            raise ValueError("window, min_lines and spacing must be positive")

    def chunks(self, texts: pa.Array) -> tuple[list[list[tuple]]]:
        """Return each text's chunks as (start, end, line count, content), with offsets in characters."""
        documents = [text.split("\n") for text in texts.to_pylist()]
        line_counts = np.array([len(lines) for lines in documents])
        hashes = np.array(
            [zlib.crc32(line.encode()) for lines in documents for line in lines],
            np.uint64,
        )
        ends = np.arange(1, len(hashes) + 1)
        window_sizes = np.minimum(enumerate_runs(line_counts)[1] + 1, self.window)
        boundary_flags = (
            RollingHash(mix64(hashes)).of(ends - window_sizes, ends) % self.spacing == 0
        )
        flags_per_doc = np.split(boundary_flags, counts_to_offsets(line_counts)[1:-1])
        return (
            [
                list(self._cut(lines, flags.tolist()))
                for lines, flags in zip(documents, flags_per_doc)
            ],
        )

    def windows(self, texts: pa.Array) -> tuple[pa.Array]:
        """Return each text's sliding windows of ``min_lines`` non-blank lines.

        Each window has start and end character offsets, the number of preceding non-blank lines, and a digest.
        """
        line_counts, line_spans = [], []
        for text in texts.to_pylist():
            lines = text.split("\n")
            starts = accumulate((len(line) + 1 for line in lines), initial=0)
            doc_spans = [
                (
                    start,
                    min(start + len(line) + 1, len(text)),
                    zlib.crc32(line.encode()),
                )
                for start, line in zip(starts, lines)
                if line.strip()
            ]
            line_counts.append(len(doc_spans))
            line_spans += doc_spans
        starts, ends, hashes = np.array(line_spans, np.uint64).reshape(-1, 3).T
        window_counts = np.maximum(np.array(line_counts) - self.min_lines + 1, 0)
        doc_index, first_line = enumerate_runs(window_counts)
        first_index = counts_to_offsets(line_counts)[doc_index] + first_line
        fields = [
            *(
                field.astype(np.int32)
                for field in (
                    starts[first_index],
                    ends[first_index + self.min_lines - 1],
                    first_line,
                )
            ),
            RollingHash(mix64(hashes))
            .of(first_index, first_index + self.min_lines)
            .view(np.int64),
        ]
        windows = pa.StructArray.from_arrays(
            fields, ["start", "end", "first_line", "digest"]
        )
        return (pa.ListArray.from_arrays(counts_to_offsets(window_counts), windows),)

    def _cut(
        self, lines: list[str], boundary_flags: list[bool]
    ) -> Iterator[tuple[int, int, int, str]]:
        """Yield one text's chunks. Offsets include the trailing newline; content omits it, as the last may lack one."""
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        if len(non_blank_indices) < self.min_lines:
            return
        first_line = start = line_count = 0
        for index in non_blank_indices[: -self.min_lines]:
            line_count += 1
            if line_count >= self.min_lines and boundary_flags[index]:
                content = "\n".join(lines[first_line : index + 1])
                end = start + len(content) + 1
                yield start, end, line_count, content
                first_line, start, line_count = index + 1, end, 0
        remainder = "\n".join(lines[first_line:])
        yield start, start + len(
            remainder
        ), line_count + self.min_lines, remainder.removesuffix("\n")


def remove_repeated_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), keep_first: bool = True
) -> DataFrame:
    """Return all rows of ``docs`` with the blocks found by :func:`find_repeated_blocks` removed from ``text``.

    ``removed`` lists their offsets in the original text and ``removed_chars`` is their total length; both
    overwrite input columns of the same name. Texts without such blocks are returned unchanged, including
    null, empty and very long texts. Empty input gives an empty result.
    """
    return remove_spans(docs, find_repeated_blocks(docs, chunker, keep_first))


def find_repeated_blocks(
    docs: DataFrame, chunker: Chunker = Chunker(), keep_first: bool = True
) -> DataFrame:
    """Find byte-identical blocks of at least ``min_lines`` non-blank lines, excluding the first if ``keep_first``.

    The schema and document ordering match :func:`find_repeated_chunks`. Overlapping duplicate chunks
    and windows are merged into one block, which takes the ``first_doc_id`` of its earliest span.
    """

    def build() -> DataFrame:
        windows = _find_duplicate_windows(docs, chunker, keep_first)
        chunks = find_repeated_chunks(docs, chunker, keep_first).drop("lines")
        return _merge_overlapping_spans(
            windows.unionByName(chunks, allowMissingColumns=True)
        )

    return materialize_and_clean_up(docs.sparkSession, build)


def find_repeated_chunks(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    keep_first: bool = True,
    digest: Column | None = None,
) -> DataFrame:
    """Find byte-identical chunks across the corpus, excluding the first occurrence if ``keep_first``.

    Each row has the document ``key``, ``start`` and ``end`` character offsets, the number of ``lines``, and
    ``first_doc_id``, the smallest id of a document containing the chunk (nulls last, ties broken by key).
    Rows with the same id and text count as one document, not as duplicates of each other.

    Only ``digest``, a hash of ``content``, is counted across all chunks. It selects candidates for
    a byte comparison, so hash collisions cannot cause false positives.
    """

    def build() -> DataFrame:
        texts = docs.select(
            document_key().alias("key"), document_sort_key().alias("rank"), "text"
        )
        # Not materialized: chunking the texts twice is cheaper than storing another copy of them.
        chunks = (
            map_texts(
                texts,
                chunker.chunks,
                "chunks ARRAY<STRUCT<start INT, end INT, lines INT, content STRING>>",
            )
            .select("key", "rank", F.inline("chunks"))
            .withColumn("digest", F.xxhash64("content") if digest is None else digest)
        )
        position = F.struct("rank", "key", "start")
        candidates = find_duplicate_rows(chunks, "digest", wide_rows=True)
        occurrences = with_totals(
            candidates,
            ["digest", "content"],
            position,
            first=(F.min, position),
            last=(F.max, position),
        )
        is_duplicate = F.col("first") != (position if keep_first else F.col("last"))
        first_doc_id = F.col("first.key.doc_id").alias("first_doc_id")
        return (
            occurrences.filter(is_duplicate)
            .select("key", "start", "end", "lines", first_doc_id)
            .distinct()
        )

    return materialize_and_clean_up(docs.sparkSession, build)


def _find_duplicate_windows(
    docs: DataFrame, chunker: Chunker, keep_first: bool
) -> DataFrame:
    """Find the windows to remove. Because windows overlap, content is read and compared only for repeated digests."""
    texts = docs.select(
        document_key().alias("key"), document_sort_key().alias("rank"), "text"
    )
    hashed = map_texts(
        texts.drop("rank"),
        chunker.windows,
        f"windows ARRAY<STRUCT<{_WINDOW_FIELDS}, digest BIGINT>>",
    )
    candidates = find_duplicate_rows(
        settle(hashed).select("key", F.inline("windows")), "digest"
    ).drop("digest")
    schema = f"windows ARRAY<STRUCT<{_WINDOW_FIELDS}, content STRING>>"
    contents = settle(
        map_texts(
            with_occurrences(texts, candidates), _with_content, schema, using=["places"]
        )
    )
    position = F.struct("rank", "key", "start", "end", "first_line")
    occurrences = _with_first_and_last_occurrence(
        contents.select("key", "rank", F.inline("windows")).select(
            position.alias("place"), "content"
        )
    )
    # In a run of identical lines, a duplicate window can overlap the retained one, so trim it to start after that.
    retained = F.when(
        F.lit(keep_first) & (F.col("key") == F.col("first.key")), F.col("first")
    )
    duplicates = occurrences.filter(
        F.col("first") != (position if keep_first else F.col("last"))
    ).select(
        "key",
        F.greatest("start", retained["end"]).alias("start"),
        "end",
        F.greatest("first_line", retained["first_line"] + chunker.min_lines).alias(
            "first_line"
        ),
        (F.col("first_line") + chunker.min_lines).alias("end_line"),
        F.col("first.key.doc_id").alias("first_doc_id"),
    )
    return settle(duplicates)


def _with_content(texts: pa.Array, windows: pa.Array) -> tuple[list[list[dict]]]:
    """Add ``content`` to each text's windows. As with chunks, it excludes the trailing newline."""

    def add_content(text: str, doc_windows: list[dict]) -> list[dict]:
        return [
            {
                **window,
                "content": text[window["start"] : window["end"]].removesuffix("\n"),
            }
            for window in doc_windows
        ]

    return (list(map(add_content, texts.to_pylist(), windows.to_pylist())),)


def _with_first_and_last_occurrence(windows: DataFrame) -> DataFrame:
    """Flatten ``place`` and add the ``first`` and ``last`` occurrence of the same ``content``.

    Aggregates in two stages: by content and salt, then over each salted group's first row (its ``leader``).
    The result is joined back without the content column.
    """
    salted_window = Window.partitionBy("content", salt(windows, "place"))
    content_window = Window.partitionBy("content")
    salted = windows.withColumns(
        {
            "leader": F.min("place").over(salted_window),
            "last": F.max("place").over(salted_window),
        }
    )
    leaders = salted.filter(F.col("place") == F.col("leader")).select(
        "leader",
        F.min("leader").over(content_window).alias("first"),
        F.max("last").over(content_window).alias("last"),
    )
    return (
        salted.select("place", "leader")
        .join(leaders.distinct(), "leader")
        .select("place.*", "first", "last")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans per document. Line counts come from the window spans, which cover all non-blank lines."""
    span_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") >= prev_max_end)
        .withColumn("block", F.count_if("opens").over(span_window))
        .groupBy("key", "block")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("end_line") - F.min("first_line")).alias("lines"),
            F.min(F.struct("start", "end", "first_doc_id"))["first_doc_id"].alias(
                "first_doc_id"
            ),
        )
        .drop("block")
    )
