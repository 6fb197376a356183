"""Test that CLI commands run their jobs, share consistent warehouse state, and return the correct exit codes."""

import json
from datetime import datetime

import pytest

from basketline.cli import EXIT_BAD_INPUT, EXIT_QUALITY_GATE_FAILED, main
from basketline.operators.reports import get_total_series
from basketline.plans.daily_files import FILE_INDEX, RAW_DAILY_FILES
from basketline.sources.warehouse import DAILY_PRICES, PRICE_INDEX
from tests.support import (
    assert_rows,
    day,
    count_exported_rows_by_day,
    assign_quote_ids,
    make_quote,
    write_files,
    write_tables,
)
from tests.three_days import FEED_FILES, PUBLISHED_INDEX_CSV, QUOTE_HEADER


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main(
        ["--warehouse", str(tmp_path / "warehouse"), *map(str, args)]
    )


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path / "tables",
        price_quotes=assign_quote_ids([make_quote(1, 1, 10.0), make_quote(2, 1, 20.0)]),
        products=[(1, 1000000, "米", 1.0, 1.0, 0)],
        categories=[(1000000, "粮", 1, 1.0, None, None)],
    )


def test_commands_run_end_to_end_from_files_to_publication(run, tmp_path, capsys):
    feed_dir = write_files(tmp_path / "feed", FEED_FILES)
    assert run("publish", tmp_path / "output", tmp_path) == EXIT_BAD_INPUT
    for command in (
        ["create-tables"],
        ["validate", feed_dir],
        ["archive", feed_dir, tmp_path / "archive"],
        ["trial", feed_dir, "--limit", 1],
        ["load", tmp_path / "archive", "--layout", "archive", "--strict"],
        ["compute"],
        ["gate"],
        ["export", tmp_path / "output"],
        ["publish", tmp_path / "output", tmp_path],
        ["refresh", feed_dir, "--no-load", "--no-compute", "--publish-to", tmp_path],
        ["stream-files", feed_dir],
    ):
        assert run(*command) == 0, command
    assert (tmp_path / "result/price_index_daily.csv").read_text(
        "utf-8-sig"
    ) == PUBLISHED_INDEX_CSV
    assert "105.71" in capsys.readouterr().out


def test_daily_reports_quality_gate_failure_for_latest_day(run, tables):
    assert run("daily", tables, "--end", day(1)) == 0
    assert run("daily", tables, "--start", day(2)) == EXIT_QUALITY_GATE_FAILED


def test_daily_files_loads_new_day_and_late_file_incrementally(
    run, warehouse, tmp_path
):
    feeds_dir = write_files(
        tmp_path / "feeds", {f"a/{path}": text for path, text in FEED_FILES.items()}
    )
    report_dir = tmp_path / "report"

    def read_overall_index() -> list[float]:
        rows = (
            warehouse.read(FILE_INDEX.groups)
            .filter("index_level = 'overall'")
            .orderBy("dt")
            .collect()
        )
        return [round(row.index_value, 4) for row in rows]

    assert run("daily-files", feeds_dir, "--end", day(2), "--base-date", day(1)) == 0
    assert (
        run("daily-files", feeds_dir, "--start", day(3), "--report-to", report_dir) == 0
    )
    assert read_overall_index() == [
        100,
        106.25,
        105.7143,
    ] and count_exported_rows_by_day(report_dir) == {day(1): 7, day(2): 7, day(3): 6}
    partitioned_tables = DAILY_PRICES, FILE_INDEX.products
    original_files = {
        spec: set(warehouse.read(spec, end=day(2)).inputFiles())
        for spec in partitioned_tables
    }

    late_csv = f"{QUOTE_HEADER}1,,,300,\n"
    write_files(
        tmp_path / "feeds", {"b/daily_price/daily_prices_20250519.csv": late_csv}
    )
    assert (
        run("daily-files", feeds_dir, "--report-to", report_dir)
        == EXIT_QUALITY_GATE_FAILED
    )
    assert read_overall_index() == [
        100,
        106.25,
        311.4286,
    ] and count_exported_rows_by_day(report_dir) == {day(1): 7, day(2): 7}
    assert all(
        files < set(warehouse.read(spec).inputFiles())
        for spec, files in original_files.items()
    )
    assert_rows(
        warehouse.read(RAW_DAILY_FILES)
        .filter("file_path LIKE 'b/%'")
        .select("file_bytes"),
        [(late_csv.encode(),)],
    )
    expected_metrics = [
        (day(1), 1, 10, 6, None),
        (day(2), 1, 6, 6, 0.0625),
        (day(3), 2, 6, 5, 218 / 0.7 / 106.25 - 1),
    ]
    assert_rows(warehouse.read(FILE_INDEX.metrics), expected_metrics)

    write_files(
        tmp_path / "feeds",
        {"a/products.csv": FEED_FILES["products.csv"].replace("0.75", "0.00")},
    )
    assert (
        run("daily-files", feeds_dir, "--start", day(3), "--report-to", report_dir) == 0
    )
    assert (
        read_overall_index() == [100, 104, 95]
        and len(count_exported_rows_by_day(report_dir)) == 3
    )


def test_subsequent_jobs_preserve_corrections(run, warehouse, tmp_path):
    tables = write_tables(
        tmp_path / "tables",
        price_quotes=assign_quote_ids([make_quote(1, 1, 10.0), make_quote(2, 1, 20.0)]),
        products=[(1, 1000000, "米", 1.0, 1.0, 0)],
        categories=[(1000000, "粮", 1, 1.0, None, None)],
        quote_corrections=[(1, 2, False, day(2), 1, 30.0, datetime(2025, 6, 1))],
    )
    assert run("land", tables) == 0
    for commands in (
        [["corrections", tables, "--compute"]],
        [["compute"]],
        [["rebuild", day(2), day(2)]],
        [["quarantine", tables], ["compute"]],
    ):
        assert [run(*command) for command in commands] == [0] * len(commands)
        assert_rows(
            get_total_series(warehouse.read(PRICE_INDEX)),
            [(day(1), 100), (day(2), 300)],
        )


def test_jobs_on_typed_tables(run, tables, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    for command in (
        *(
            [job, tables]
            for job in (
                "land",
                "clean",
                "quarantine",
                "quality",
                "corrections",
                "reviews",
                "history",
                "results",
            )
        ),
        ["rebuild", day(1), day(2), "--rule", "volume"],
        [
            "trend",
            tmp_path / "trend.json",
            "--level",
            "sku",
            "--product-id",
            1,
            "--formulas",
            "fisher",
            "--start",
            day(2),
        ],
        ["corrections", tables, "--compute"],
        ["place-products", tables, "--train"],
        ["score-quotes", tables, "--train"],
        ["score-quotes", tables],
        ["stream", "repeats", tmp_path / "inbox"],
        ["stream-corrections", tmp_path / "inbox", tmp_path / "inbox"],
        ["query", "sku_index", tables, "--output", tmp_path / "sku_index"],
        ["queries"],
    ):
        assert run(*command) == 0, command
    assert json.loads((tmp_path / "trend.json").read_text()) == {
        "dt": str(day(2)),
        "index_type": "fisher",
        "index_value": 200,
    }
    assert (
        tmp_path / "sku_index/_SUCCESS"
    ).exists() and "price_spells" in capsys.readouterr().out
