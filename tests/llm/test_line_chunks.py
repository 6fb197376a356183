"""Tests for content-defined chunking of lines and removal of byte-identical duplicate chunks."""

import zlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketline.llm.line_chunks import (
    Chunker,
    find_repeated_chunks,
    remove_repeated_chunks,
)
from tests.llm.corpus import documents, random_text, records, with_conflicting_columns
from tests.support import assert_rows


def lines(start_seed: int, count: int) -> str:
    return "\n".join(
        random_text(seed, 4) for seed in range(start_seed, start_seed + count)
    )


def chunk_text(text: str | None) -> list[tuple]:
    return Chunker().chunks(pa.array([text or ""]))[0][0]


BLOCK = lines(0, 40)
# Ordered by precedence: the first document containing a chunk keeps it.
ROWS = [
    (1, f"{lines(100, 3)}\n{BLOCK}"),
    (2, f"😀 {lines(200, 8)}\n{BLOCK}\n{lines(1000, 5000)}"),
    (3, BLOCK.upper()),
    (4, "one line"),
    (5, "one line\n\n\n"),
    (6, None),
    (7, ""),
    (None, f"{lines(100, 3)}\n{BLOCK}"),
]


def test_chunks_are_contiguous_and_have_at_least_two_lines():
    text = f"\n{lines(0, 200)}\n\n{lines(300, 7)}"
    chunks = chunk_text(text)
    assert [start for start, *_ in chunks] == [0, *(end for _, end, *_ in chunks[:-1])]
    assert all(
        count >= 2 and text[start:end].removesuffix("\n") == content
        for start, end, count, content in chunks
    )


def test_chunk_boundaries_are_shift_resistant():
    unshifted = {chunk[3] for chunk in chunk_text(lines(0, 200))}
    for shift in range(1, 10):
        assert (
            len(
                unshifted
                - {
                    chunk[3]
                    for chunk in chunk_text(f"{lines(500, shift)}\n{lines(0, 200)}")
                }
            )
            <= 3
        )


def test_removal_matches_sequential_reference_implementation(spark):
    seen, expected = set(), []
    for doc_id, text in ROWS:
        duplicate_spans = [
            (start, end)
            for start, end, _, content in chunk_text(text)
            if content in seen or seen.add(content)
        ]
        start = 0
        for pair in pairwise((text or "").split("\n")):
            if all(pair) and (pair in seen or seen.add(pair)):
                duplicate_spans.append(
                    (start, min(start + len("\n".join(pair)) + 1, len(text)))
                )
            start += len(pair[0]) + 1
        removed_offsets = {
            offset for start, end in duplicate_spans for offset in range(start, end)
        }
        remaining_text = text and "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        expected.append((doc_id, remaining_text, len(removed_offsets), "extra"))
    assert [
        (doc_id, num_removed > len(BLOCK) / 2)
        for doc_id, _, num_removed, _ in expected
        if num_removed
    ] == [(2, True), (None, True)]
    result_df = remove_repeated_chunks(
        with_conflicting_columns(documents(spark, [*ROWS, ROWS[0]]))
    )
    assert_rows(
        result_df.select("doc_id", "text", "removed_chars", "key"),
        [*expected, expected[0]],
    )


def test_digest_collisions_do_not_flag_distinct_chunks(spark):
    counts = Counter(chunk[3] for _, text in ROWS for chunk in chunk_text(text))
    expected = [
        (doc_id, chunk[0])
        for doc_id, text in ROWS
        for chunk in chunk_text(text)
        if counts[chunk[3]] > 1
    ]
    duplicates_df = find_repeated_chunks(
        documents(spark, ROWS), keep_first=False, digest=F.length("content") % 2
    )
    assert_rows(duplicates_df.select("key.doc_id", "start"), expected)


def test_short_duplicate_blocks_are_fully_removed_regardless_of_context(spark):
    rows, expected = [], {}
    for size in range(2, 7):
        for copy_index in range(16):
            doc_id = 100 * size + copy_index
            prefix = (
                f"😀 {lines(10 * doc_id, copy_index % 4)}{doc_id}\n"
                if copy_index % 4
                else ""
            )
            suffix = lines(10 * doc_id + 5, copy_index // 4)
            block = lines(10 * size, size) + ("\n" if suffix else "")
            rows.append((doc_id, prefix + block + suffix))
            span = {
                "start": len(prefix),
                "end": len(prefix + block),
                "lines": size,
                "first_doc_id": 100 * size,
            }
            expected[doc_id] = (prefix + suffix, [span]) if copy_index else (block, [])
    result = records(remove_repeated_chunks(documents(spark, rows)))
    assert {row["doc_id"]: (row["text"], row["removed"]) for row in result} == expected


def test_distinct_line_windows_with_colliding_digests_are_kept(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    rows = [(1, "a\nplumless"), (2, "a\nbuckeroo"), (3, "a\n\nplumless")]
    assert_rows(
        remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text"), rows
    )


@pytest.mark.parametrize(
    ("keep_first", "rest"), [(True, "top\nla\nla\nend"), (False, "top\nend")]
)
def test_keeps_at_most_first_block_of_consecutive_identical_lines(
    spark, keep_first, rest
):
    docs = documents(spark, [(1, "top\n" + "la\n" * 7 + "end")])
    assert_rows(
        remove_repeated_chunks(docs, keep_first=keep_first).select("text"), [(rest,)]
    )


@pytest.mark.parametrize("ending", ["", "\n", "\n \n\n"])
def test_chunks_cover_entire_text(ending):
    for num_lines in range(2, 40):
        text = lines(0, num_lines) + ending
        chunks = chunk_text(text)
        assert "".join(text[start:end] for start, end, *_ in chunks) == text
        assert (
            sum(chunk[2] for chunk in chunks) == num_lines
            and min(chunk[2] for chunk in chunks) >= 2
        )


def test_removes_all_text_from_later_duplicate_documents(spark):
    texts = [
        lines(100 * seed, 2 + seed // 3) + ("", "\n", "\n \n\n")[seed % 3]
        for seed in range(60)
    ]
    result_df = remove_repeated_chunks(documents(spark, enumerate(texts * 2)))
    assert_rows(
        result_df.select("doc_id", "text"), list(enumerate(texts + [""] * len(texts)))
    )
