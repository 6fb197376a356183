"""Tests for exact deduplication across micro-batches and restarts, including digest collisions."""

import hashlib

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from basketline.llm.exact import ExactDeduplicator, drop_exact_duplicates
from basketline.sources.tables import Table
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_rows

LONG_TEXT = random_text(1, 100_000)


def deliver(spark, inbox, rows) -> None:
    documents(spark, rows).coalesce(1).write.parquet(str(inbox), mode="append")


def test_state_is_recovered_after_restart_and_failed_batch(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "in,box"
    store = tmp_path / "store"
    deliver(spark, inbox, [(5, "Été"), (2, None), (1, LONG_TEXT)])
    first_run = ExactDeduplicator(spark, inbox, store).start()
    first_run.awaitTermination()
    (state,) = first_run.lastProgress.stateOperators
    assert state.numRowsTotal == 3 and any(
        name.startswith("rocksdb") for name in state.customMetrics
    )

    def fail_append(*_):
        raise InterruptedError

    deliver(
        spark,
        inbox,
        [
            (3, "ÉTé"),
            (9, "ÉTé"),
            (9, "ÉTé"),
            (4, "été"),
            (None, ""),
            (6, LONG_TEXT + " "),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append_batch", fail_append)
        ExactDeduplicator(spark, inbox, store).start().awaitTermination()
    deduplicator = ExactDeduplicator(spark, inbox, store)
    deduplicator.start().awaitTermination()

    expected = [
        *(
            (doc_id, 9, 4, is_kept, "Été")
            for doc_id, is_kept in ((3, False), (5, False), (9, False), (9, True))
        ),
        (4, 4, 1, True, "été"),
        (2, 2, 2, True, ""),
        (None, 2, 2, False, ""),
        (1, 1, 1, True, LONG_TEXT),
        (6, 6, 1, True, LONG_TEXT + " "),
    ]
    assert_rows(
        deduplicator.decisions(),
        [(*row, hashlib.sha256(text.encode()).digest()) for *row, text in expected],
    )


def test_digest_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    for rows in ([(1, "aa"), (2, "bb"), (3, "AA")], [(4, "Bb"), (5, "cc"), (0, "aA")]):
        deliver(spark, tmp_path / "inbox", rows)
        deduplicator = ExactDeduplicator(
            spark,
            tmp_path / "inbox",
            tmp_path / "store",
            digest=lambda text: F.unhex(F.hex(F.length(text))),
        )
        deduplicator.start().awaitTermination()
    decisions_df = deduplicator.decisions().select("doc_id", "keep_id", "group_size")
    assert_rows(
        decisions_df, [(0, 3, 3), (1, 3, 3), (3, 3, 3), (2, 4, 2), (4, 4, 2), (5, 5, 1)]
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "A", "wiki"),
        (2, "A", "news"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (3, ""),
        (4, None),
    ]
    deduped_df = drop_exact_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        deduped_df,
        with_conflicting_columns(
            documents(spark, [(2, "A", "news"), (1, "b"), (None, "c"), (4, None)])
        ),
    )
