"""Tests for matching captures against blocklist entries active at fetch time. All hosts and lists are synthetic."""

from datetime import datetime

import pytest

from basketline.llm.url_lists import (
    drop_blocked,
    with_blocklist_status,
    validity_intervals,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df

ENTRY_COLUMNS = "list_name STRING, pattern STRING, action STRING, listed_at TIMESTAMP_NTZ, expires_at TIMESTAMP_NTZ"


def march_timestamp(day: int | None) -> datetime | None:
    return day and datetime(2025, 3, day)


ENTRIES = [
    *[("spam", "Shop.Example.", "block", 5, None)] * 2,
    ("spam", "shop.example", "remove", 10, None),
    ("spam", "shop.example", "remove", 20, None),
    ("spam", "shop.example", "block", 20, 25),
    ("spam", "https://shop.example/help/", "allow", 7, None),
    (None, "shop.example/help", "block", 22, 23),
    ("spam", "wiki.example/page?id=3", "block", 1, None),
    ("spam", "2.7", "block", 1, None),
    ("spam", "192.0.2.8", "block", 1, None),
    ("spam", "wiki.example", "block", None, None),
    ("spam", "wiki.example", None, 1, None),
    ("spam", "wiki.example", "block", 9, 8),
    ("spam", None, "block", 1, None),
]
# (URL, fetch day, blocked, number of matching active entries, deciding pattern)
EXPECTED_DECISIONS = [
    ("http://shop.example/a", 4, False, 0, None),
    *[("http://shop.example/a", 5, True, 1, "shop.example")] * 2,
    ("HTTPS://me@WWW.shop.example.:8080//a#top", 9, True, 1, "shop.example"),
    ("http://shop.example/" + "deep/" * 20_000, 9, True, 1, "shop.example"),
    ("http://shop.example/a", 10, False, 0, None),
    ("http://shop.example/a", 20, True, 1, "shop.example"),
    ("http://shop.example/a", 25, False, 0, None),
    ("http://shop.example/help/faq", 8, False, 2, "shop.example/help"),
    ("http://shop.example/helpers", 8, True, 1, "shop.example"),
    ("http://shop.example/help?q=1", 22, True, 3, "shop.example/help"),
    ("http://workshop.example/shop.example", 8, False, 0, None),
    ("http://wiki.example/page?id=3", 9, True, 1, "wiki.example/page/?id=3"),
    ("http://wiki.example/page?id=4", 9, False, 0, None),
    ("http://192.0.2.7/", 9, False, 0, None),
    ("http://192.0.2.8/", 9, True, 1, "192.0.2.8"),
    ("http://shop.example/a", None, False, 0, None),
    ("", 8, False, 0, None),
    (None, 8, False, 0, None),
]


@pytest.fixture
def entries(spark):
    return make_df(
        spark,
        ENTRY_COLUMNS,
        [
            (*entry, march_timestamp(listed_day), march_timestamp(expiry_day))
            for *entry, listed_day, expiry_day in ENTRIES
        ],
    )


@pytest.fixture
def captures(spark):
    rows = [(url, march_timestamp(day)) for url, day, *_ in EXPECTED_DECISIONS]
    return with_conflicting_columns(
        make_df(spark, "url STRING, fetched_at TIMESTAMP_NTZ", rows)
    )


def test_validity_ends_when_entry_expires_or_is_superseded(entries):
    intervals = validity_intervals(entries).filter(
        "pattern IN ('shop.example', 'wiki.example')"
    )
    assert_rows(
        intervals.select("valid_from", "valid_to"),
        [
            (march_timestamp(5), march_timestamp(10)),
            (march_timestamp(20), march_timestamp(25)),
        ],
    )


def test_blocklist_status_matches_expected_decisions(captures, entries):
    actual = with_blocklist_status(captures, with_conflicting_columns(entries))
    expected = [
        (url, march_timestamp(day), *decision, "extra")
        for url, day, *decision in EXPECTED_DECISIONS
    ]
    assert_rows(
        actual.select(
            "url", "fetched_at", "blocked", "active_entries", "pattern", "key"
        ),
        expected,
    )


def test_empty_blocklist_keeps_all_rows(spark, captures):
    assert_rows(drop_blocked(captures, make_df(spark, ENTRY_COLUMNS, [])), captures)
