"""Tests for deduplicating lines, paragraphs and passages while keeping the first occurrence."""

from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketline.llm.substrings import (
    PARAGRAPH_SEPARATOR,
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from tests.llm.corpus import documents, random_text, records, with_conflicting_columns
from tests.support import assert_rows

PASSAGE = random_text(1, 50)
FIRST_LINE = random_text(2, 20)
SECOND_LINE = random_text(3, 20)
TEXTS = {
    1: f"Home\n{FIRST_LINE}\n{SECOND_LINE}\n{random_text(4, 9)} {PASSAGE} {random_text(5, 30)}",
    2: f"Ünï 😀\n{FIRST_LINE.upper()}\n\n  {SECOND_LINE.replace(' ', '  ')}\nend",
    3: f"{random_text(6, 50_000)} {PASSAGE} {random_text(7, 5)}",
    4: f"Home\n{FIRST_LINE}\n{random_text(8, 60)}",
    5: f"{random_text(9, 45)}\nbetween\n{random_text(9, 45)}",
    6: "la " * 300,
    7: None,
    8: "",
    None: PASSAGE,
}


@pytest.fixture(scope="module")
def cleaned(spark):
    docs = with_conflicting_columns(documents(spark, [*TEXTS.items(), (1, TEXTS[1])]))
    rows = records(remove_duplicate_substrings(docs))
    assert len(rows) == len(TEXTS) + 1 and {row["key"] for row in rows} == {"extra"}
    return {row["doc_id"]: row for row in rows}


def test_preserves_first_occurrences_short_duplicates_and_empty_texts(cleaned):
    for doc_id in (1, 4, 7, 8):
        assert [
            cleaned[doc_id][name] for name in ("text", "removed", "removed_chars")
        ] == [TEXTS[doc_id], [], 0]


def test_removes_adjacent_duplicate_lines_as_one_span_ignoring_case_and_whitespace(
    cleaned,
):
    assert cleaned[2]["text"] == "Ünï 😀\nend"
    span = {
        "start": 6,
        "end": len(TEXTS[2]) - 3,
        "words": 40,
        "kept_doc_id": 1,
        "kept_start": 5,
    }
    assert cleaned[2]["removed"] == [span]


@pytest.mark.parametrize("doc_id", [3, None])
def test_removed_inline_passage_reports_original_offsets(cleaned, doc_id):
    (span,), text = cleaned[doc_id]["removed"], TEXTS[doc_id]
    removed_text = text[span["start"] : span["end"]]
    assert (
        removed_text in PASSAGE
        and len(removed_text.split()) >= 40
        and TEXTS[1][span["kept_start"] :].startswith(removed_text)
    )
    assert cleaned[doc_id]["text"] == text.replace(removed_text, "")


def test_keeps_first_occurrence_within_a_document(cleaned):
    assert cleaned[5]["text"] == f"{random_text(9, 45)}\nbetween\n"
    assert 40 <= len(cleaned[6]["text"].split()) <= 50


def test_fifty_word_duplicates_share_a_digest_at_any_offset():
    for seed in range(200):
        texts = [
            f"{random_text(-doc_id, seed % 17 + doc_id)} {random_text(seed + 10, 50)} {random_text(-doc_id - 2, 9)}"
            for doc_id in (1, 2)
        ]
        (units,) = SubstringDedupConfig().units(pa.array(texts))
        left_digests, right_digests = (
            {unit["digest"] for unit in doc_units} for doc_units in units.to_pylist()
        )
        assert left_digests & right_digests


@pytest.mark.parametrize("period", [1, 2, 7])
def test_periodic_text_is_covered_by_few_windows(period):
    (units,) = SubstringDedupConfig().units(
        pa.array([f"{random_text(1, period)} " * (1400 // period)] * 2)
    )
    for doc_units in units.to_pylist():
        window_starts = [
            unit["first_word"]
            for unit in doc_units
            if unit["end_word"] - unit["first_word"] == 40
        ]
        assert (
            len(window_starts) < 75
            and window_starts[0] <= 10
            and window_starts[-1] >= 1350
        )
        assert all(
            next_start - start <= 40 for start, next_start in pairwise(window_starts)
        )


def test_deduplicates_all_paragraphs_using_custom_rank(spark):
    docs = documents(spark, [(1, "a\nb\n\nc\n\nd"), (2, "d\n \nA b")])
    result = remove_duplicate_substrings(
        docs,
        SubstringDedupConfig(PARAGRAPH_SEPARATOR, min_words=0, passage_words=None),
        rank=-F.col("doc_id"),
    )
    assert_rows(result.select("doc_id", "text"), [(1, "c\n\n"), (2, "d\n \nA b")])


def test_removes_inline_passage_at_exact_boundaries(spark):
    rows, expected = [], []
    for seed in range(30):
        passage = random_text(seed, 50 + 3 * seed)
        original = f"{random_text(100 + seed, seed % 13)} {passage} {random_text(200 + seed, seed % 5)}"
        prefix = f"😀 {random_text(300 + seed, seed % 7)} "
        suffix = f" {random_text(400 + seed, seed % 12)}"
        rows += [(seed, original), (100 + seed, prefix + passage.upper() + suffix)]
        expected += [(seed, original), (100 + seed, prefix + suffix)]
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_removes_full_passage_when_first_occurrence_is_partial(spark):
    rows = []
    for seed in range(20):
        passage = random_text(seed, 70)
        partial_passage = " ".join(passage.split()[2:-2])
        rows += [
            (seed, partial_passage),
            (100 + seed, f"x {passage} x"),
            (200 + seed, f"y {passage} y"),
        ]
    result = remove_duplicate_substrings(documents(spark, rows)).filter(
        F.col("doc_id") >= 200
    )
    assert_rows(result.select("text"), [("y  y",)] * 20)
