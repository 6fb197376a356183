"""Test that each query with a DuckDB reference statement returns the same rows as that statement."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from basketline.operators.groups import HOT_GROUP_SETTING
from basketline.queries.catalogue import all_queries
from basketline.queries.fixed_weight import PRICE_INDEX_DAILY_SQL
from tests.support import assert_matches_sql, get_physical_plan, sample_dir

QUERIES = all_queries()
SQL_BY_QUERY = {
    "compute_price_index": PRICE_INDEX_DAILY_SQL,
    "stream_daily_increment": PRICE_INDEX_DAILY_SQL,
    **{
        name: statement
        for name, query in QUERIES.items()
        if (
            statement := getattr(
                sys.modules[query.__module__], f"{name.upper()}_SQL", None
            )
        )
    },
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(session, data_dir, name):
    actual_df = QUERIES[name](session, data_dir)
    plan = get_physical_plan(actual_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(actual_df, data_dir, SQL_BY_QUERY[name])


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_dir):
    """Run the selected comparisons in a thread pool, since each is too small to use all cores."""
    hot_group_session = spark.newSession()
    hot_group_session.conf.set(HOT_GROUP_SETTING, "3")
    inputs = {
        "odd_rows": (hot_group_session, messy_dir),
        "sample": (spark, sample_dir("sf0.001")),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            compare, *inputs[case["tables"]], case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
@pytest.mark.parametrize("tables", ["odd_rows", "sample"])
def test_query_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()
