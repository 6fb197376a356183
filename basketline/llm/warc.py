"""Utilities for building and parsing WARC records, and for reading and writing WARC files."""

import gzip
import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.llm.workers import ship_library
from basketline.operators.groups import materialize_lookup
from basketline.sources.objects import arrow_uri

# Terminates both header blocks and records.
BLANK_LINE = "\r\n\r\n"

# The WARC 1.1 profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_URN = "urn:basketline:page:"
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)[ \t]*\r$")
_BATCH_BYTES = 16 * 2**20


def page_records(
    pages: DataFrame, min_revisit_bytes: int = 100, fetched_at: Column | None = None
) -> DataFrame:
    """Build one WARC ``record`` per row of ``page_id``, ``url`` and ``html``, with the page id as ``record_id``.

    The payload is the full HTML in UTF-8, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, those with the smallest id become response records and the rest revisit records;
    null ids sort last. A null URL is written as ``about:blank``, and a null timestamp as the Unix epoch.
    """
    fetch_time = F.lit(None) if fetched_at is None else fetched_at
    captures = pages.select(
        "page_id",
        "url",
        F.coalesce(fetch_time.cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias(
            "fetched_at"
        ),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = materialize_lookup(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fetched_at_utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros("fetched_at"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _page_uri(F.col("page_id")),
            "WARC-Date": F.concat(
                F.replace(fetched_at_utc.cast("string"), F.lit(" "), F.lit("T")),
                F.lit("Z"),
            ),
            "WARC-Target-URI": F.coalesce(
                _escape_newlines(F.col("url")), F.lit("about:blank")
            ),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _page_uri(F.col("original"))),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + F.length(body),
        },
    )
    record = F.concat(warc_header, http_header, body, F.lit(BLANK_LINE.encode())).alias(
        "record"
    )
    return captures.join(originals, "digest", "left").select(
        F.col("page_id").alias("record_id"), record
    )


def page_id_of(record_uri: Column) -> Column:
    """The id of the page that a ``WARC-Record-ID`` or ``WARC-Refers-To`` of :func:`page_records` names."""
    return F.regexp_extract(record_uri, f"<{_PAGE_URN}(.*)>", 1).try_cast("bigint")


def warc_fields(record: Column) -> Column:
    """Return a record's WARC header as a string."""
    return F.substring_index(record.cast("string"), BLANK_LINE, 1)


def field_value(fields: Column, name: str) -> Column:
    """Return the value of field ``name`` from the output of :func:`warc_fields`, or null if it is absent."""
    return F.nullif(
        F.trim(F.regexp_extract(fields, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)),
        F.lit(""),
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split each ``record`` into ``header``, ``payload`` and ``trailer``, which concatenate to the original bytes.

    The header includes the HTTP header, if any. A record without a blank line is treated entirely as header.
    """
    size = F.length("record")
    text = F.col("record").cast("string")
    is_http = F.startswith(
        F.lower(field_value(F.col("fields"), "Content-Type")), F.lit("application/http")
    )
    headers = F.when(is_http, F.substring_index(text, BLANK_LINE, 2)).otherwise(
        F.col("fields")
    )
    trailer_size = F.when(
        F.endswith("record", F.lit(BLANK_LINE.encode())), len(BLANK_LINE)
    ).otherwise(0)
    return (
        records.select(
            "record_id", "record", warc_fields(F.col("record")).alias("fields")
        )
        .withColumn("begin", F.least(F.octet_length(headers) + len(BLANK_LINE), size))
        .withColumn("end", F.greatest("begin", size - trailer_size))
        .select(
            "record_id",
            F.substring("record", 1, F.col("begin")).alias("header"),
            F.substring(
                "record", F.col("begin") + 1, F.col("end") - F.col("begin")
            ).alias("payload"),
            F.substring("record", F.col("end") + 1, len(BLANK_LINE)).alias("trailer"),
        )
    )


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's WARC files into rows of ``file_name``, uncompressed ``offset`` and ``record`` bytes.

    Reads files matching ``*.warc`` or ``*.warc.gz``. Each is streamed by one task, so it need not fit
    in memory. A truncated or invalid WARC file fails the job.
    """
    ship_library(spark)
    uri = arrow_uri(spark, input_dir)
    files = spark.read.load(
        str(input_dir), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = arrow_fs.FileSystem.from_uri(uri)
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with filesystem.open_input_stream(f"{base_path}/{name}") as stream:
                records = _iter_records(io.BufferedReader(stream), name)
                for _, chunk in groupby(
                    records, lambda record: record["offset"] // _BATCH_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(list(chunk))

    return files.select("_metadata.file_name").mapInArrow(
        read_partition, "file_name STRING, offset BIGINT, record BINARY"
    )


def write_warc_files(records: DataFrame, output_dir: str) -> int:
    """Write each ``record`` to its ``file_name``, ordered by ``offset``, and return the number of files.

    In a ``.gz`` file each record is a separate gzip member. Rows with a null record or file name are
    skipped. Files are moved from a temporary path once complete, so failed and retried tasks are safe.
    """
    ship_library(records.sparkSession)
    uri = arrow_uri(records.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = arrow_fs.FileSystem.from_uri(uri)
        filesystem.create_dir(base_path)
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, file_rows in groupby(rows, lambda row: row["file_name"]):
            if name != posixpath.basename(name):
                raise ValueError(f"{name} is a path, not a file name")
            temp_path = f"{base_path}/.draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                for row in file_rows:
                    stream.write(
                        gzip.compress(row["record"], 6, mtime=0)
                        if name.endswith(".gz")
                        else row["record"]
                    )
            filesystem.move(temp_path, f"{base_path}/{name}")
            yield pa.record_batch({"files": [1]})

    sorted_records = (
        records.select("file_name", "offset", "record")
        .dropna(subset=["file_name", "record"])
        .repartition("file_name")
        .sortWithinPartitions("file_name", "offset", "record")
    )
    return (
        sorted_records.mapInArrow(write_partition, "files BIGINT")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def _iter_records(stream: BinaryIO, file_name: str) -> Iterator[dict]:
    offset = 0
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(BLANK_LINE.encode())
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        remainder = (
            stream.read(int(length_match[1]) + len(BLANK_LINE)) if length_match else b""
        )
        if not length_match or remainder[int(length_match[1]) :] != BLANK_LINE.encode():
            raise ValueError(f"{file_name} has no whole WARC record at byte {offset}")
        yield {"file_name": file_name, "offset": offset, "record": header + remainder}
        offset += len(header) + len(remainder)


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block to bytes, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE)
    ).cast("binary")


def _page_uri(page_id: Column) -> Column:
    return F.concat_ws("", F.lit(f"<{_PAGE_URN}"), page_id.cast("string"), F.lit(">"))


def _escape_newlines(url: Column) -> Column:
    return F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
