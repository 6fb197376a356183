"""Test the file ingestion jobs against a pure Python reference implementation."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketline.plans import validation
from basketline.queries.dataset import Dataset
from basketline.queries.files import (
    load_warehouse_local,
    local_refresh,
    rejected_source_lines,
    validate_source_files,
)
from basketline.queries.streams import stream_file_ingest
from basketline.sources.files import FileTable, is_undecodable
from tests import plain_reader as plain
from tests.messy import FILES
from tests.support import assert_rows, day, make_df, sample_dir


@pytest.fixture(params=["messy", "sf0.01"])
def data_dir(request, messy_dir):
    return messy_dir if request.param == "messy" else sample_dir(request.param)


def expected_prices(files):
    groups = defaultdict(list)
    for _, dt, line in plain.iter_daily_lines(files):
        if line.reason(check_dates=False) is None:
            groups[dt, line.values["product_id"]].append(line.values)

    def get_first_value(rows, column):
        return next((row[column] for row in rows if column in row), None)

    return [
        (
            *key,
            get_first_value(rows, "category_id"),
            get_first_value(rows, "name"),
            round(statistics.geometric_mean(row["price"] for row in rows), 4),
        )
        for key, rows in groups.items()
    ]


def test_validation_report_matches_reference(spark, data_dir):
    def build_report_row(path, content):
        lines = plain.read_lines(content, plain.QUOTE_PARSERS)
        error_flags = {
            "bad_name": not plain.extract_date_digits(path),
            "bad_date": not plain.file_day(path),
            "empty": not content,
            "bad_header": lines is None,
            "no_rows": not lines,
            "truncated": not content.endswith(b"\n"),
        }
        status = next(
            (name for name, has_error in error_flags.items() if has_error), "ok"
        )
        counted_lines = lines if status in ("ok", "truncated") else []
        error_counts = sum(bool(line.defect) for line in counted_lines), sum(
            bool(line.unreadable) for line in counted_lines
        )
        return path, plain.file_day(path), status, len(counted_lines), *error_counts

    files = plain.read_delivered_files(data_dir)
    assert_rows(
        validate_source_files(spark, data_dir),
        [
            build_report_row(path, files[path])
            for path in files
            if "/daily_price/" in path
        ],
    )


def test_rejected_lines_match_reference(spark, data_dir):
    lines = plain.iter_daily_lines(plain.read_delivered_files(data_dir))
    expected = [
        (path, line.number, dt, reason, line.text)
        for path, dt, line in lines
        if (reason := line.reason(check_dates=True))
    ]
    assert_rows(rejected_source_lines(spark, data_dir), expected)


def test_each_line_is_stored_exactly_once_after_rerun(spark, warehouse, messy_dir):
    for _ in range(2):
        rejected_df = validation.validate_lines(
            warehouse, Dataset(spark, messy_dir).files()
        )
    stored_df = rejected_df.unionByName(
        warehouse.read(validation.ACCEPTED_LINES), allowMissingColumns=True
    )
    assert_rows(
        stored_df.select("file_path", "line_no"),
        [(path, line.number) for path, _, line in plain.iter_daily_lines(FILES)],
    )


def test_loaded_prices_match_reference(spark, data_dir):
    assert_rows(
        load_warehouse_local(spark, data_dir),
        expected_prices(plain.read_delivered_files(data_dir)),
    )


def matched_entries(files, base_day=None):
    """Return (date, product, top-level category if listed, price relative, weight) per priced basket entry and day."""
    categories = plain.read_dimension_rows(
        files, "categories.csv", plain.CATEGORY_PARSERS
    )
    top_level_ids = {
        row.get("category_id") for row in categories if row.get("hierarchy") == 1
    }
    entries = defaultdict(list)
    for row in plain.read_dimension_rows(files, "products.csv", plain.PRODUCT_PARSERS):
        if {"product_id", "category_id", "price", "weight"} <= set(row):
            top_level_id = row["category_id"] // 10**6 * 10**6
            matching_categories = (
                candidate
                for candidate in categories
                if candidate["category_id"] == row["category_id"]
                and "weight" in candidate
            )
            listed_top_level_id = (
                top_level_id if top_level_id in top_level_ids else None
            )
            entries[row["product_id"]] += [
                (listed_top_level_id, row["weight"] * category["weight"])
                for category in matching_categories
            ]
    prices = expected_prices(files)
    base_day = base_day or min(dt for dt, *_ in prices)
    base_prices = {
        product_id: price
        for dt, product_id, _, _, price in prices
        if dt == base_day and price > 0
    }
    return [
        (dt, product_id, top_level_id, 100 * price / base_prices[product_id], weight)
        for dt, product_id, _, _, price in prices
        if dt >= base_day and product_id in base_prices
        for top_level_id, weight in entries[product_id]
    ]


def test_index_from_files_matches_reference(spark, data_dir):
    entries_by_day = defaultdict(list)
    for dt, _, _, *entry in matched_entries(plain.read_delivered_files(data_dir)):
        entries_by_day[dt].append(entry)
    expected = [
        (dt, statistics.fmean(*zip(*entries)), len(entries))
        for dt, entries in entries_by_day.items()
    ]
    assert_rows(local_refresh(spark, data_dir), expected)


def test_streaming_ingest_matches_reference(spark, data_dir):
    files = plain.read_delivered_files(data_dir)
    products_by_day = defaultdict(list)
    for _, dt, line in plain.iter_daily_lines(files):
        if line.reason(check_dates=False) is None:
            products_by_day[dt].append(line.values["product_id"])
    file_counts = Counter(filter(None, map(plain.file_day, files)))
    expected = [
        (dt, count, len(products_by_day[dt]), len(set(products_by_day[dt])))
        for dt, count in file_counts.items()
    ]
    assert_rows(stream_file_ingest(spark, data_dir), expected)


def test_undecodable_byte_pairs_match_python_gbk_codec(spark):
    byte_pairs = [
        code.to_bytes(2) for code in range(0x8000, 0x10000) if code % 256 not in b"\r\n"
    ]
    files = FileTable(
        make_df(
            spark,
            "file_path STRING, file_bytes BINARY",
            [("f", b"\n".join([b"header", *byte_pairs]))],
        )
    )
    actual_df = files.lines(files.open(F.lit(True))).select(
        "position", is_undecodable(F.col("line_text"))
    )
    expected = [
        "\N{REPLACEMENT CHARACTER}" in pair.decode("gbk", "replace")
        for pair in byte_pairs
    ]
    assert_rows(actual_df, enumerate(expected, 2))
