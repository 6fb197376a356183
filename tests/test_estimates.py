"""Test sketch error bounds against exact results, and the statistical properties of sampling and bootstrapping."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketline.models.uncertainty import bootstrap_index
from basketline.operators import sketches
from basketline.operators.basket import sample_basket
from basketline.operators.outer_sums import outer_sums
from basketline.queries.audits import (
    approx_distinct_coverage,
    approx_heavy_sources,
    approx_price_quantiles,
)
from basketline.queries.baskets import resample_basket
from basketline.queries.dataset import Dataset
from basketline.queries.estimates import index_standard_error
from basketline.queries.shared_sql import SHARED_CTES
from tests.support import assert_rows, day, collect_sorted_rows, run_sql, sample_dir


@pytest.fixture(params=["messy", "sf0.1"])
def data_dir(request, messy_dir):
    return messy_dir if request.param == "messy" else sample_dir(request.param)


def rows_by_key(rows, key_length: int) -> dict:
    return {row[:key_length]: row[key_length:] for row in collect_sorted_rows(rows)}


def compute_exact_results(data_dir: str, sql: str, key_length: int) -> dict:
    return rows_by_key(run_sql(data_dir, f"{SHARED_CTES} {sql}"), key_length)


def test_approx_price_quantiles_are_within_rank_error(spark, data_dir):
    sql = "SELECT date_trunc('month', dt)::DATE, category_id, list(price ORDER BY price) FROM valid"
    exact = compute_exact_results(
        data_dir, f"{sql} WHERE category_id IS NOT NULL GROUP BY 1, 2", 2
    )
    actual = rows_by_key(approx_price_quantiles(spark, data_dir), 2)
    assert actual.keys() == exact.keys()
    for key, (count, *estimates) in actual.items():
        (prices,) = exact[key]
        assert count == len(prices) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            lower_rank = bisect_left(prices, estimate)
            upper_rank = bisect_right(prices, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.002) * count + 1
                and upper_rank >= (quantile - 0.002) * count - 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT ['platform_month', 'month', 'platform', 'total'][grouping(month_start, source) + 1], month_start, source,
            count(*), count(DISTINCT product_id), count(DISTINCT shop_id)
        FROM (SELECT *, date_trunc('month', dt)::DATE AS month_start, coalesce(platform, 'unknown') AS source
            FROM valid)
        GROUP BY CUBE (month_start, source)"""
    exact = compute_exact_results(data_dir, sql, 3)
    actual = rows_by_key(approx_distinct_coverage(spark, data_dir), 3)
    assert actual.keys() == exact.keys()
    for key, (count, *estimates) in actual.items():
        assert count == exact[key][0] and estimates == pytest.approx(
            exact[key][1:], rel=0.03
        )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    sql = """
        SELECT platform, kind, source_id, count(*), sum(count(*)) OVER (PARTITION BY platform, kind)::BIGINT
        FROM (SELECT platform, unnest(['product', 'shop']) AS kind, unnest([product_id::TEXT, shop_id]) AS source_id
            FROM price_quotes WHERE platform IS NOT NULL)
        GROUP BY 1, 2, 3 QUALIFY source_id IS NOT NULL"""
    exact = compute_exact_results(data_dir, sql, 3)
    actual = rows_by_key(approx_heavy_sources(spark, data_dir), 3)
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert total == exact[key][1] and exact[key][0] >= 0.005 * total
        assert abs(estimate - exact[key][0]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    product_id = (
        F.when(row_id % 100 == 0, -1)
        .when(row_id % 250 == 1, -2)
        .when(row_id % 3 > 0, row_id)
    )
    quotes_df = spark.range(400_000).select(
        F.lit("p").alias("platform"),
        product_id.alias("product_id"),
        F.lit(None).cast("string").alias("shop_id"),
    )
    (heavy_hitter,) = sketches.find_heavy_hitters(quotes_df).collect()
    assert heavy_hitter.source_id == "-1" and heavy_hitter.quote_count == pytest.approx(
        4000, abs=400
    )


def test_basket_sample_is_stratified_uniform_and_deterministic(spark, data_dir):
    sql = """
        SELECT category_id, list(product_id ORDER BY product_id) FROM listed
        WHERE product_id IN (SELECT product_id FROM valid WHERE dt >= (SELECT max(dt) FROM valid) - 30) GROUP BY 1"""
    eligible = {
        category: products
        for (category,), (products,) in compute_exact_results(data_dir, sql, 1).items()
    }
    sampled_rows = collect_sorted_rows(resample_basket(spark, data_dir))
    stratum_sizes = {
        category: (len(products), math.ceil(len(products) / 10))
        for category, products in eligible.items()
    }
    expected_strata = [
        (category, size, size / sample_size)
        for category, (size, sample_size) in stratum_sizes.items()
        for _ in range(sample_size)
    ]
    assert_rows([row[1:] for row in set(sampled_rows)], expected_strata)
    relative_ranks = [
        (eligible[category].index(product) + 0.5) / size
        for product, category, size, _ in sampled_rows
    ]
    assert len(relative_ranks) < 200 or 0.42 < np.mean(relative_ranks) < 0.58

    data = Dataset(spark, data_dir)
    assert_rows(
        sample_basket(data.prices(), data.table("products").repartition(5)),
        sampled_rows,
    )
    assert (
        collect_sorted_rows(
            sample_basket(data.prices(), data.table("products"), seed=1)
        )
        != sampled_rows
    )


def test_bootstrap_standard_errors_match_linearised_estimates(spark):
    sql = """,
        shares AS (
            SELECT dt, index_value, 100 * price / p0 - index_value AS gap,
                sum(w) / sum(sum(w)) OVER (PARTITION BY dt) AS share
            FROM matched JOIN overall USING (dt) GROUP BY dt, product_id, price, p0, index_value)
        SELECT dt, min(index_value), sqrt(sum((share * gap) ** 2)), sum(share ** 2) FROM shares GROUP BY dt"""
    expected = compute_exact_results(sample_dir("sf0.01"), sql, 1)
    actual = rows_by_key(index_standard_error(spark, sample_dir("sf0.01")), 1)
    assert {dt: row[0] for dt, row in actual.items()} == pytest.approx(
        {dt: row[0] for dt, row in expected.items()}
    )
    assert all(
        low - 1e-9 <= value <= high + 1e-9 for value, _, low, high in actual.values()
    )
    low_concentration_errors = {
        dt: error
        for dt, (_, error, concentration) in expected.items()
        if concentration <= 0.05
    }
    within_tolerance = [
        abs(actual[dt][1] - error) <= 0.2 * error + 1e-6
        for dt, error in low_concentration_errors.items()
    ]
    assert len(within_tolerance) > 300 and np.mean(within_tolerance) >= 0.95


def test_bootstrap_is_deterministic(spark, messy_dir):
    data = Dataset(spark, messy_dir)
    assert_rows(
        index_standard_error(spark, messy_dir),
        bootstrap_index(data.prices().repartition(5), data.weights()),
    )


def test_outer_sums_match_numpy_across_multiple_blocks(spark):
    row_id = F.col("id")
    entries = ((row_id % 3, row_id), (F.lit(7), F.lit(1)))
    vector = F.array(
        *(
            F.struct(index.cast("int").alias("at"), value.cast("double").alias("x"))
            for index, value in entries
        )
    )
    matrix = np.zeros((9000, 8))
    matrix[np.arange(9000), np.arange(9000) % 3], matrix[:, 7] = np.arange(9000), 1
    sums_df = outer_sums(
        spark.range(9000, numPartitions=2).select(vector.alias("v")),
        "v",
        "v",
        {"total": ("x", "x")},
    )
    assert_rows(
        sums_df,
        [
            (*indices, total)
            for indices, total in np.ndenumerate(matrix.T @ matrix)
            if total
        ],
    )
