"""Tests for byte-exact WARC round trips through the content-addressed archive. All pages and records are synthetic."""

import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketline.llm.archive import ContentArchive
from basketline.llm.skew import ROWS_PER_SALT_BUCKET
from basketline.llm.warc import page_records, read_warc_files, write_warc_files
from basketline.session import session_settings
from tests.llm.corpus import records, with_conflicting_columns
from tests.support import assert_rows, make_df

RECORD_COLUMNS = "record_id BIGINT, record BINARY"
IMAGE = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"


def record(block: bytes, *fields: bytes) -> bytes:
    return b"\r\n".join(
        [
            b"WARC/1.0",
            *fields,
            b"content-length:  %d" % len(block),
            b"",
            block,
            b"",
            b"",
        ]
    )


def response(payload: bytes, *fields: bytes) -> bytes:
    return record(
        b"HTTP/1.1 200 OK\r\nServer: \xff\r\n\r\n" + payload,
        b"Content-Type: application/http",
        *fields,
    )


@pytest.fixture
def archive(spark, tmp_path):
    return ContentArchive(spark, tmp_path / "archive")


def test_warc_files_round_trip_with_deduplicated_payloads(spark, archive, tmp_path):
    plain_warc = (
        record(b"made by hand", b"WARC-Type: warcinfo")
        + response(IMAGE, "X-Odd:\t é ".encode())
        + record(b"")
    )
    gzip_records = [
        response(IMAGE),
        record(IMAGE, b"WARC-Type: resource"),
        response(b"x" * 3_000_000),
    ]
    (tmp_path / "a.warc").write_bytes(plain_warc)
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    records_df = read_warc_files(spark, tmp_path).withColumn(
        "record_id", F.struct("file_name", "offset")
    )
    archive.add(records_df.filter("file_name = 'a.warc'"))
    archive.add(records_df)

    assert_rows(
        archive.payloads().select(F.length("payload")),
        [(0,), (12,), (len(IMAGE),), (3_000_000,)],
    )
    assert (
        write_warc_files(
            archive.records().select("record_id.*", "record"), tmp_path / "out"
        )
        == 2
    )
    assert (tmp_path / "out/a.warc").read_bytes() == plain_warc
    assert gzip.decompress((tmp_path / "out/b.warc.gz").read_bytes()) == b"".join(
        gzip_records
    )


def test_duplicate_pages_of_at_least_100_bytes_become_revisits_of_smallest_id(
    spark, archive
):
    large, small = "é" * 50, "x" * 99
    rows = [
        (7, "u\r\nX: y", large),
        *[(3, None, large)] * 2,
        (None, "u", large),
        (4, "u", small),
        (5, "u", small),
    ]
    pages_df = make_df(
        spark, "page_id BIGINT, url STRING, html STRING", [*rows, (6, "u", None)]
    )
    fetched_at = F.lit(datetime(2025, 11, 2, 6, 30, tzinfo=UTC))
    archive.add(page_records(with_conflicting_columns(pages_df), fetched_at=fetched_at))

    actual = []
    for row in records(archive.records()):
        header, block = row["record"].removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (
            int(fields["Content-Length"]) == len(block)
            and fields["WARC-Date"] == "2025-11-02T06:30:00Z"
        )
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(row['payload']).hexdigest()}"
        )
        assert "X" not in fields and ("WARC-Refers-To" in fields) == (
            fields["WARC-Type"] == "revisit"
        )
        body_length = len(block.split(b"\r\n\r\n", 1)[1])
        actual.append(
            (
                row["record_id"],
                fields.get("WARC-Refers-To"),
                body_length,
                len(row["payload"]),
            )
        )
    revisits = [(page_id, "<urn:basketline:page:3>", 0, 100) for page_id in (7, None)]
    assert_rows(
        actual,
        [
            *revisits,
            *[(3, None, 100, 100)] * 2,
            (4, None, 99, 99),
            (5, None, 99, 99),
            (6, None, 0, 0),
        ],
    )


def test_preserves_malformed_records_and_detects_corrupt_payloads(spark, archive):
    rows = [
        (1, None),
        (2, b""),
        (None, b"no record"),
        (3, b"\r\n\r\n"),
        (4, response(IMAGE)[:-9]),
    ]
    archive.add(with_conflicting_columns(make_df(spark, RECORD_COLUMNS, rows)))
    assert_rows(archive.records().select("record_id", "record"), rows)

    # Deliberately corrupt the stored payloads.
    corrupt_rows = [(row["digest"], b"damaged") for row in records(archive.payloads())]
    make_df(spark, "digest STRING, payload BINARY", corrupt_rows).write.parquet(
        archive.payloads_path, mode="overwrite"
    )
    with pytest.raises(PySparkException, match="damaged or lost payload"):
        archive.records().collect()


def test_records_with_skewed_payload_are_rebuilt_across_partitions(spark, archive):
    num_copies = 8 * ROWS_PER_SALT_BUCKET
    unresolved_revisit = response(b"", b"WARC-Type: revisit")
    unique_rows = [(record_id, response(b"%d" % record_id)) for record_id in range(50)]
    rows = [*[(1, response(IMAGE)), (2, unresolved_revisit)] * num_copies, *unique_rows]
    archive.add(make_df(spark, RECORD_COLUMNS, rows))

    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, {**shuffle_join_settings, "spark.sql.shuffle.partitions": "31"}
    ):
        rebuilt = records(archive.records().withColumn("task", F.spark_partition_id()))
    assert Counter((row["record_id"], row["record"]) for row in rebuilt) == Counter(
        rows
    )
    for payload in (IMAGE, None):
        assert (
            max(
                Counter(
                    row["task"] for row in rebuilt if row["payload"] == payload
                ).values()
            )
            < num_copies / 2
        )


def test_rejects_digest_mismatches_and_collisions(spark, archive, monkeypatch):
    with pytest.raises(PySparkException, match="declared digest"):
        archive.add(
            make_df(
                spark,
                RECORD_COLUMNS,
                [(1, response(b"a", b"WARC-Payload-Digest: sha256:" + b"0" * 64))],
            )
        )
    monkeypatch.setattr(
        archive, "digest", lambda payload: F.length(payload).cast("string")
    )
    with pytest.raises(PySparkException, match="different payloads share"):
        archive.add(
            make_df(spark, RECORD_COLUMNS, [(1, response(b"a")), (2, response(b"b"))])
        )


def test_truncated_warc_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(response(IMAGE) + response(IMAGE)[:-20])
    with pytest.raises(
        PySparkException, match=f"no whole WARC record at byte {len(response(IMAGE))}"
    ):
        read_warc_files(spark, tmp_path).collect()
