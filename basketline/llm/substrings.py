"""Substring deduplication based on line or paragraph hashes.

Units (lines or paragraphs) are normalised, hashed and grouped by digest across the corpus, and only
the first occurrence is kept. Line hashes miss passages embedded in the middle of a line, so
overlapping word windows, selected by winnowing, are hashed as additional units. The matched windows
at each end of a duplicate span are then shifted one word at a time to find its exact boundaries.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.llm.documents import document_key, document_sort_key
from basketline.llm.skew import find_duplicate_keys, settle, materialize_with_cleanup
from basketline.llm.spans import with_occurrences, remove_spans
from basketline.llm.words import (
    FIRST_MULTIPLIER,
    RollingHash,
    Words,
    as_bytes,
    enumerate_runs,
)
from basketline.llm.workers import map_texts
from basketline.operators.groups import Groups, materialize_lookup
from basketline.operators.sieve import bloom_filter_join

# Regex delimiters that end a unit.
LINE_SEPARATOR = rb"\n"
PARAGRAPH_SEPARATOR = rb"\n\s*\n"

_UNIT_FIELDS = (
    "digest BIGINT, digest_tail INT, start INT, end INT, first_word INT, end_word INT"
)

# Skew threshold: a unit with more occurrences than this is never shuffled into a single task.
_COMMON_UNIT_ROWS = 1000

# Spark sorts much faster on a leading numeric column than on a struct.
_DOCUMENT_KEY_COLUMNS = ("key_hash", "key")


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Hashing granularity and length thresholds for substring deduplication.

    Adjacent duplicate units are removed if they total at least ``min_words`` words; 0 removes them all.
    Duplicates of at least ``passage_words`` words are detected in full, wherever they start. Shorter ones
    within a line are detected only if they contain a selected window. ``None`` hashes whole units only.
    If a duplicate overlaps its kept occurrence, only the words after the overlap count towards ``min_words``.
    """

    unit: bytes = LINE_SEPARATOR
    min_words: int = 40
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if (
            self.passage_words is not None
            and not 0 < self.min_words <= self.passage_words
        ):
            raise ValueError("min_words must lie between 1 and passage_words")

    @property
    def reach(self) -> int:
        """The maximum number of words a duplicate can extend beyond its outermost selected window."""
        return 0 if self.passage_words is None else self.passage_words - self.min_words

    def units(self, texts: pa.Array) -> tuple[pa.Array]:
        """Return a list of units per text, each with a 96-bit digest and its character and word ranges."""
        return _extract_units(
            texts,
            lambda words, hasher: np.hstack(
                [self._whole_units(words), self._windows(words, hasher)]
            ),
        )

    def shifted_windows(
        self, texts: pa.Array, occurrences: pa.Array
    ) -> tuple[pa.Array]:
        """Like :meth:`units`, for every window starting within ``reach`` of a ``first_word`` in the text's ``occurrences``."""
        text_idx, _ = enumerate_runs(pc.list_value_length(occurrences).to_numpy())
        shifted_starts = (
            occurrences.flatten().field("first_word").to_numpy()
            + np.arange(-self.reach, self.reach + 1)[:, None]
        )

        def select_ranges(words: Words, _: RollingHash) -> np.ndarray:
            starts = words.bounds[text_idx] + np.clip(
                shifted_starts, 0, words.counts[text_idx] - self.min_words
            )
            return _window_ranges(words, np.unique(starts), self.min_words)

        return _extract_units(texts, select_ranges)

    def _whole_units(self, words: Words) -> np.ndarray:
        """Return the byte and word ranges of non-blank lines or paragraphs, including trailing line breaks."""
        separator = re.compile(self.unit)
        byte_offsets = []
        for start, next_start in zip(
            words.text_starts.tolist(), words.text_starts[1:].tolist()
        ):
            matches = separator.finditer(words.content, start, next_start - 1)
            byte_offsets += [start, *(match.end() for match in matches), next_start - 1]
        byte_offsets = np.array(byte_offsets)
        word_offsets = np.searchsorted(words.starts, byte_offsets)
        return np.stack(
            [byte_offsets[:-1], byte_offsets[1:], word_offsets[:-1], word_offsets[1:]]
        )[:, np.diff(word_offsets) > 0]

    def _windows(self, words: Words, hasher: RollingHash) -> np.ndarray:
        """Return the byte and word ranges of the minimum-hash window in each run of ``passage_words`` words."""
        if self.passage_words is None or words.counts.max() < self.passage_words:
            return np.empty((4, 0), np.int64)
        size = self.min_words
        all_starts = np.arange(len(words.starts) - size + 1)
        hashes = hasher.of(all_starts, all_starts + size)
        _, passage_starts = words.ngrams(self.passage_words)
        selected = (
            passage_starts
            + sliding_window_view(hashes, self.passage_words - size + 1).argmin(axis=1)[
                passage_starts
            ]
        )
        starts = _prune_periodic_windows(
            selected[np.diff(selected, prepend=-1) != 0], hashes, size
        )
        return _window_ranges(words, starts, size)


def remove_duplicate_substrings(
    docs: DataFrame,
    config: SubstringDedupConfig = SubstringDedupConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_substrings` from ``text``, keeping all rows of ``docs``.

    ``removed`` lists the spans by their offsets in the original text, and ``removed_chars`` is their total
    length; both overwrite input columns of the same name. Texts without duplicates, including null, empty
    and very long ones, are returned unchanged. Empty input produces empty output.
    """
    return remove_spans(docs, find_duplicate_substrings(docs, config, rank))


def find_duplicate_substrings(
    docs: DataFrame,
    config: SubstringDedupConfig = SubstringDedupConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Find spans that also occur earlier in the corpus, ignoring case, whitespace and Unicode composition.

    Each row has the document ``key``, the ``start`` and ``end`` character offsets, the number of ``words``,
    and the ``kept_doc_id`` and ``kept_start`` of the earliest occurrence of the span's first unit.

    Documents are ordered by ``rank``, nulls last, and then by key; by default the smallest id comes
    first. Duplicates within a document are included. Rows with the same id and text are treated as one
    document, not as duplicates of each other.
    """
    spark = docs.sparkSession

    def build_spans() -> DataFrame:
        texts = docs.select(
            document_key().alias("key"), document_sort_key(rank).alias("rank"), "text"
        )
        units = materialize_with_cleanup(
            spark, lambda: _find_duplicate_units(texts, config)
        )
        duplicates = settle(_later_occurrences(units))
        if config.reach:
            duplicates = duplicates.union(
                materialize_with_cleanup(
                    spark,
                    lambda: _find_boundary_duplicates(texts, units, duplicates, config),
                )
            )
        return _merge_units_into_spans(duplicates).filter(
            F.col("words") >= config.min_words
        )

    return materialize_with_cleanup(spark, build_spans)


def _find_duplicate_units(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the units whose digest occurs more than once."""
    units = _hashed_units(texts, config.units)
    return bloom_filter_join(
        units, find_duplicate_keys(units, "digest"), ["digest"], "left_semi"
    )


def _find_boundary_duplicates(
    texts: DataFrame,
    units: DataFrame,
    duplicates: DataFrame,
    config: SubstringDedupConfig,
) -> DataFrame:
    """Find additional duplicate windows around both boundaries of each span in ``duplicates``."""
    # Shift every occurrence, since the kept one is not necessarily the longest match.
    windows = units.filter(F.col("end_word") - F.col("first_word") == config.min_words)
    boundary_windows = windows.join(
        materialize_lookup(_boundary_digests(duplicates, config.reach)),
        "digest",
        "left_semi",
    )
    candidate_docs = with_occurrences(
        texts, settle(boundary_windows.select("key", "first_word"))
    )
    # Most of these windows are duplicates, so prefiltering would cost more than it saves.
    shifted_duplicates = _later_occurrences(
        _hashed_units(candidate_docs, config.shifted_windows, "places")
    )
    # A window inside a known span changes neither its boundaries nor its first unit.
    bounds = F.min("first_word").alias("low"), F.max("end_word").alias("high")
    known_spans = (
        _with_span_id(duplicates)
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "stretch")
        .agg(*bounds)
    )
    is_contained = (F.col("first_word") > F.col("low")) & (
        F.col("end_word") <= F.col("high")
    )
    span_lookup = materialize_lookup(
        known_spans.select(F.col("key").alias("holder"), "low", "high")
    )
    return shifted_duplicates.join(
        span_lookup, (F.col("key") == F.col("holder")) & is_contained, "left_anti"
    )


def _extract_units(
    texts: pa.Array, select_ranges: Callable[[Words, RollingHash], np.ndarray]
) -> tuple[pa.Array]:
    """Build one list of units per text from the byte and word ranges returned by ``select_ranges``."""
    words = Words.of(as_bytes(texts))
    hashes = Words.of(as_bytes(pc.utf8_normalize(pc.utf8_lower(texts), "NFD"))).hashes()
    hasher = RollingHash(hashes)
    ranges = select_ranges(words, hasher)
    byte_ranges, word_ranges = np.split(
        ranges[:, np.argsort(ranges[2], kind="stable")], 2
    )
    list_offsets = np.searchsorted(word_ranges[0], words.bounds)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(list_offsets))

    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.content, np.uint8) & 0xC0 == 0x80
    )
    text_char_starts, char_ranges = (
        pos - np.searchsorted(continuation_offsets, pos)
        for pos in (words.text_starts, byte_ranges)
    )
    fields = [
        hasher.of(*word_ranges).view(np.int64),
        RollingHash(hashes, FIRST_MULTIPLIER).of(*word_ranges).astype(np.int32),
        *(char_ranges - text_char_starts[text_idx]).astype(np.int32),
        *(word_ranges - words.bounds[text_idx]).astype(np.int32),
    ]
    names = [field.split()[0] for field in _UNIT_FIELDS.split(",")]
    return (
        pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(fields, names)
        ),
    )


def _window_ranges(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    return np.stack(
        [words.starts[starts], words.ends[starts + size - 1], starts, starts + size]
    )


def _prune_periodic_windows(
    starts: np.ndarray, hashes: np.ndarray, size: int
) -> np.ndarray:
    """Prune runs of identical windows selected in periodic text, keeping just enough to cover the same words."""
    step = max(size // 2, 1)
    is_repeat = (np.diff(hashes[starts]) == 0) & (np.diff(starts) < step)
    keep_mask = np.ones(len(starts), bool)
    keep_mask[1:-1] = ~(is_repeat[:-1] & is_repeat[1:]) | (
        np.diff(starts // step)[:-1] > 0
    )
    return starts[keep_mask]


def _hashed_units(
    texts: DataFrame, extract_fn: Callable[..., tuple], *extra_columns: str
) -> DataFrame:
    """Return one row per unit produced by ``extract_fn``."""
    hashed = settle(
        map_texts(
            texts,
            extract_fn,
            f"units ARRAY<STRUCT<{_UNIT_FIELDS}>>",
            using=extra_columns,
        )
    )
    return hashed.select("key", "rank", F.inline("units"))


def _later_occurrences(units: DataFrame) -> DataFrame:
    """Return all but the ``kept`` occurrence of each unit, trimming any overlap with it in periodic text."""
    position = F.struct("rank", "key", "first_word", "start", "end", "end_word")
    ranked = (
        Groups.of(units, "digest", "digest_tail", limit=_COMMON_UNIT_ROWS)
        .with_totals(kept=F.min(position))
        .rows
    )
    in_kept_document = F.col("key") == F.col("kept.key")
    return ranked.filter(
        ~in_kept_document | (F.col("first_word") > F.col("kept.first_word"))
    ).select(
        "key",
        "digest",
        F.greatest("start", F.when(in_kept_document, F.col("kept.end"))).alias("start"),
        "end",
        F.greatest(
            "first_word", F.when(in_kept_document, F.col("kept.end_word"))
        ).alias("first_word"),
        "end_word",
        F.col("kept.key.doc_id").alias("kept_doc_id"),
        F.col("kept.start").alias("kept_start"),
    )


def _with_span_id(units: DataFrame) -> DataFrame:
    """Add a span id, ``stretch``, shared by a document's units that overlap or are separated only by whitespace."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy(
        "first_word", "end_word"
    )
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = units.withColumn("key_hash", F.xxhash64("key")).withColumn(
        "opens", F.col("first_word") > prev_max_end
    )
    return flagged.withColumn("stretch", F.count_if("opens").over(doc_window))


def _boundary_digests(units: DataFrame, max_shift: int) -> DataFrame:
    """Return the digests of units that could cross their span's boundary when shifted by ``max_shift`` words."""
    span_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS, "stretch")
    near_start = F.greatest(F.col("first_word") - max_shift, F.lit(0)) < F.min(
        "first_word"
    ).over(span_window)
    near_end = F.col("end_word") + max_shift > F.max("end_word").over(span_window)
    return (
        _with_span_id(units)
        .withColumn("outer", near_start | near_end)
        .filter("outer")
        .select("digest")
        .distinct()
    )


def _merge_units_into_spans(units: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent units into one row per span."""
    first_unit = F.min(F.struct("start", "end", "kept_doc_id", "kept_start"))
    return (
        _with_span_id(units)
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("end_word") - F.min("first_word")).alias("words"),
            first_unit["kept_doc_id"].alias("kept_doc_id"),
            first_unit["kept_start"].alias("kept_start"),
        )
        .drop("key_hash", "stretch")
    )
