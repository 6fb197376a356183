"""Test that hot (skewed) groups match standard window function results without a window over the whole group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketline.operators import groups
from basketline.operators.groups import HOT_GROUP_SETTING, Groups
from basketline.scratch import materialize
from basketline.session import session_settings
from tests.support import assert_rows, get_physical_plan


def group():
    return Window.partitionBy("key")


def sorted_group():
    return group().orderBy("value", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with many small groups and three hot groups far too large for a sketch to be exact.

    One hot group has an odd row count, one has a null key, and one consists mostly of a single value.
    """
    row_id = F.col("id")
    noise = F.pmod(F.xxhash64("id"), F.lit(1_000_000)).cast("double")
    key = (
        F.when(row_id < 60_001, 1)
        .when(row_id < 90_001, None)
        .when(row_id < 100_001, 2)
        .otherwise(3 + row_id % 700)
    )
    value = F.when((key == 2) & (row_id % 5 > 0), 7.0).when(row_id % 1000 != 999, noise)
    return materialize(
        spark.range(102_000, numPartitions=7).select(
            "id", key.alias("key"), value.alias("value")
        )
    )


@pytest.fixture(scope="module")
def grouped(spark, rows):
    with session_settings(spark, {HOT_GROUP_SETTING: "1000"}):
        return Groups.of(rows, "key")


def test_detects_hot_groups_without_dropping_rows(rows, grouped):
    assert (grouped.hot_count, grouped.hot.count(), grouped.ordinary.count()) == (
        3,
        100_001,
        1_999,
    )
    assert Groups.of(rows, "key").hot is None


@pytest.mark.parametrize("lower", [False, True])
def test_medians_are_exact(rows, grouped, lower):
    median = (
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)")
        if lower
        else F.median("value")
    )
    result = grouped.with_median("median", F.col("value"), lower=lower)
    assert_rows(
        result.rows.groupBy("key", "median").count(),
        rows.groupBy("key").agg(median, F.count("*")),
        within=0,
    )
    assert "Window" not in get_physical_plan(result.hot)


def test_running_totals_and_ranks(rows, grouped):
    result = grouped.with_running_total(
        "total", F.col("id"), ["value", "id"]
    ).with_rank("rank", [F.desc("id")])
    assert_rows(
        result.rows,
        rows.select(
            "*",
            F.sum("id").over(sorted_group()),
            F.rank().over(group().orderBy(F.desc("id"))),
        ),
    )


def test_with_previous_matches_lag_across_slice_boundaries(rows, grouped):
    actual_df = grouped.with_previous("previous", ["id"], ["value", "id"]).rows
    assert_rows(
        actual_df.select("id", F.col("previous.id").alias("before")),
        rows.select("id", F.lag("id").over(sorted_group())),
    )


def test_totals_and_lookups(rows, grouped):
    lookup_df = (
        rows.groupBy("key")
        .agg(F.max("id").alias("last"))
        .filter(~F.col("key").eqNullSafe(2))
    )
    expected_df = rows.select(
        "*",
        F.count("*").over(group()),
        F.when(~F.col("key").eqNullSafe(2), F.max("id").over(group())),
    )
    assert_rows(
        grouped.with_totals(size=F.count("*")).with_lookup(lookup_df).rows, expected_df
    )


def test_skips_broadcast_when_hot_group_count_exceeds_limit(spark, rows, monkeypatch):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 2)
    with session_settings(
        spark, {HOT_GROUP_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        actual_df = (
            Groups.of(rows, "key")
            .with_median("median", F.col("value"))
            .rows.select("key", "median")
            .distinct()
        )
        assert "Broadcast" not in get_physical_plan(actual_df)
        assert_rows(actual_df, rows.groupBy("key").agg(F.median("value")))
