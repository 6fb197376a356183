"""Tests that annual chain-linking needs only one lookup per daily row."""

from datetime import date

from basketline.operators.rebasing import chain_from_own_base
from tests.support import assert_rows, make_df, get_physical_plan


def test_daily_rows_are_chained_without_sorting(spark):
    jan_2024, jan_2025, jan_2026 = (date(year, 1, 1) for year in (2024, 2025, 2026))
    links = [
        (None, jan_2025, jan_2024, 200.0),
        (None, jan_2026, jan_2025, 150.0),
        (1, jan_2025, jan_2024, None),
    ]
    links += [(1, jan_2026, jan_2025, 50.0), (2, jan_2025, jan_2024, 300.0)]
    daily_rows = [(product, jan_2026, jan_2026, 100.0) for product in (None, 1, 2)]
    schema = "product_id BIGINT, dt DATE, base_date DATE, level DOUBLE, is_link BOOLEAN"
    index_levels = make_df(
        spark, schema, [(*row, row in links) for row in links + daily_rows]
    )
    chained = chain_from_own_base(index_levels, ["level"], ["product_id"])
    expected = [(None, 300.0, jan_2024), (1, 50.0, jan_2025), (2, 100.0, jan_2026)]
    assert_rows(
        chained.select("product_id", "chained_level", "level_chained_from"), expected
    )
    assert "Sort" not in get_physical_plan(chained)
