"""Tests that quarantine checks need only prices and categories."""

from basketline.plans.quality import quarantine
from basketline.sources.warehouse import DAILY_PRICES
from tests.support import assert_rows, day, make_quote, make_quotes_df


def test_names_are_written_to_both_tables_but_pruned_from_quality_checks(
    spark, warehouse, writes
):
    quotes = make_quotes_df(
        spark,
        [make_quote(1, 1, 10.0, name="usual"), make_quote(2, 1, 50.0, name="dear")],
    )
    assert_rows(
        quarantine(warehouse, quotes).select("dt", "name", "is_jump"),
        [(day(2), "dear", True)],
    )
    assert_rows(warehouse.read(DAILY_PRICES).select("dt", "name"), [(day(1), "usual")])
    assert ["name#" in write.plan for write in writes if "Window" in write.plan] == [
        False
    ]
