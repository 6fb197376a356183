"""Test the refresh pipeline, from archiving a three-day GBK feed to publishing reports."""

import math
from pathlib import Path

import pytest
from basketline.operators.reports import get_total_series
from basketline.plans.archive import archive_files
from basketline.queries.fixed_weight import PRICE_INDEX_DAILY_SQL
from basketline.queries.reports import publish_results
from basketline.sources.files import read_whole_files
from tests.support import assert_rows, day, make_df, run_sql, write_files
from tests.three_days import FEED_FILES

ROW_COUNTS = {
    "dim_category": 7,
    "dim_product": 6,
    "fact_sku_daily_price": 15,
    "price_index_daily": 9,
}


@pytest.fixture
def feed(tmp_path) -> str:
    return write_files(tmp_path / "feed", FEED_FILES)


def read_file_contents(root: Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(root)): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }


class TestArchive:
    def test_rerun_copies_only_missing_or_changed_files(self, spark, feed, tmp_path):
        archive_dir = tmp_path / "raw archive"
        write_files(Path(feed), {"daily_price/daily_prices_20250520.csv": ""})

        def run_archive(**options) -> tuple[int, int]:
            report = archive_files(
                read_whole_files(spark, feed), archive_dir, **options
            )
            return report.copied, report.skipped

        assert run_archive(limit=1) == (3, 0)
        write_files(
            archive_dir,
            {"feed/raw/products.csv": "cut off", "feed/raw/leftover": "stays"},
        )
        assert run_archive() == (4, 2)
        assert run_archive() == (0, 6)
        archived_files = read_file_contents(archive_dir / "feed/raw")
        assert archived_files.pop("leftover") == b"stays"
        assert {Path(key).name: content for key, content in archived_files.items()} == {
            Path(path).name: content
            for path, content in read_file_contents(Path(feed)).items()
        }
        assert (
            f"daily_price/dt={day(1):%Y%m%d}/daily_prices_{day(1):%Y%m%d}.csv"
            in archived_files
        )

    def test_archives_many_files_and_logs_unexpected_files_and_missing_dimensions(
        self, spark, tmp_path, caplog
    ):
        paths = [
            "f/notes.txt",
            "f/products.csv",
            *(f"f/daily_price/daily_prices_{i:08}.csv" for i in range(1100)),
        ]
        files_df = make_df(
            spark,
            "file_path STRING, file_bytes BINARY",
            [(path, path.encode()) for path in paths],
        )
        assert (
            archive_files(files_df, tmp_path).copied
            == len(read_file_contents(tmp_path))
            == 1101
        )
        assert "f/notes.txt" in caplog.text and "such as categories.csv" in caplog.text


class TestPublication:

    @pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
    def test_manifest_lists_row_counts_and_date_ranges(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        levels = {
            "total_index_trend": "'总指数'",
            "category_index_trend": "'类目指数'",
            "price_index_daily": "index_level",
        }
        sql = " UNION ALL ".join(
            f"SELECT 'result/{name}.csv', count(*), min(dt), max(dt) "
            f"FROM ({PRICE_INDEX_DAILY_SQL}) WHERE index_level = {level}"
            for name, level in levels.items()
        )
        assert_rows(
            publish_results(spark, data_dir)
            .filter("size_bytes > 0")
            .drop("size_bytes"),
            run_sql(data_dir, sql),
        )
