"""Test ML models for held-out accuracy, absence of data leakage, and reproducibility."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketline.models.clusters import FEATURES, cluster_profiles
from basketline.models.forecast import backtest_forecast
from basketline.plans import learning
from basketline.queries import estimates
from basketline.queries.dataset import Dataset
from basketline.queries.shared_sql import INDEX_EXPR, SHARED_CTES
from tests.support import (
    assert_rows,
    day,
    make_df,
    make_prices_df,
    make_quote,
    make_quotes_df,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)


def test_name_model_meets_held_out_accuracy_threshold(spark):
    for sample_name, min_accuracy in (("sf0.01", 0.75), ("sf0.1", 0.85)):
        test_pdf = (
            estimates.category_from_name(spark, sample_dir(sample_name))
            .where("split = 'test'")
            .toPandas()
        )
        assert (test_pdf.predicted_id == test_pdf.label_id).mean() >= min_accuracy


def test_saved_name_model_predicts_only_training_labels(spark, warehouse, messy_dir):
    product_rows = [
        (1, 1010001, "东北大米"),
        (2, 2010001, "彩色铅笔"),
        (5, 3010001, "香米"),
        (6, None, "铅笔"),
        (7, 9, "?"),
        (8, 9, None),
    ]
    products_df = make_df(
        spark, "products", [(*row, None, None, None) for row in product_rows]
    )
    categories_df = Dataset(spark, messy_dir).dim_category()
    predictions = collect_sorted_rows(
        learning.train_name_model(warehouse, products_df, categories_df).drop("name")
    )
    assert predictions[:4] == [
        (1, "train", 1000000, 1000000),
        (2, "train", 2000000, 2000000),
        (5, "test", 3000000, 1000000),
        (6, "unlabelled", None, 2000000),
    ]
    assert len(predictions) == 5 and predictions[4][3] in (1000000, 2000000)
    assert_rows(
        learning.place_products(warehouse, products_df, categories_df).drop("name"),
        predictions,
    )
    untrained_predictions_df = learning.train_name_model(
        warehouse, products_df.where("product_id = 5"), categories_df
    )
    assert untrained_predictions_df.first().predicted_id is None


def test_error_model_meets_held_out_auc_threshold(spark):
    test_pdf = (
        estimates.quote_error_scores(spark, sample_dir("sf0.1"))
        .where("split = 'test'")
        .toPandas()
    )
    error_scores, valid_scores = (
        test_pdf.score[test_pdf.is_error == label].to_numpy() for label in (True, False)
    )
    roc_auc = (np.sign(error_scores[:, None] - valid_scores).mean() + 1) / 2
    assert roc_auc >= 0.92


def test_error_scores_ignore_test_labels_and_are_deterministic(
    spark, warehouse, messy_dir, hot_groups
):
    data = Dataset(spark, messy_dir)
    scores = estimates.quote_error_scores(spark, messy_dir).toArrow()
    labels_sql = f"""{SHARED_CTES}
        SELECT quote_id, if(verdict IS NULL, 'unlabelled', if(quote_id % 5 = 0, 'test', 'train')), verdict
        FROM valid LEFT JOIN (
            SELECT quote_id, arg_max(is_error, (reviewed_at, review_id)) AS verdict FROM quote_reviews GROUP BY 1
        ) USING (quote_id)"""
    assert_rows(scores.drop("score"), run_sql(messy_dir, labels_sql))
    assert all(0 <= score <= 1 for score in scores["score"].to_pylist())

    flipped_reviews_df = data.table("quote_reviews").withColumn(
        "is_error", F.col("is_error") != (F.col("quote_id") % 5 == 0)
    )
    learning.train_error_model(
        warehouse, data.quotes().repartition(3), flipped_reviews_df
    )
    assert_rows(
        learning.score_quotes(warehouse, data.quotes()),
        scores.select(["quote_id", "score"]),
        within=0,
    )


def test_largest_outlier_scores_highest_without_labels(spark, warehouse, caplog):
    quotes_df = make_quotes_df(
        spark,
        [
            make_quote(day_number, 1, price)
            for day_number, price in enumerate([10, 11, 1000, 10, 9], 1)
        ],
    )
    with pytest.raises(LookupError):
        learning.score_quotes(warehouse, quotes_df)
    scores_df = learning.train_error_model(
        warehouse, quotes_df, make_df(spark, "quote_reviews", [])
    )
    assert scores_df.orderBy(F.desc("score")).first().quote_id == 3
    assert (
        "untrained" in caplog.text
        and warehouse.read(learning.ERROR_MODEL).where("is_trained").isEmpty()
    )


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark):
    sql = f"""{SHARED_CTES},
        series AS (SELECT entry_category_id AS category_id, dt, {INDEX_EXPR} AS actual FROM matched GROUP BY 1, 2),
        test_days AS (SELECT dt FROM days ORDER BY dt DESC LIMIT 14),
        naive AS (
            SELECT category_id, arg_max(actual, dt) AS forecast FROM series WHERE dt < (SELECT min(dt) FROM test_days)
            GROUP BY 1 HAVING count(actual) >= 28)
        SELECT category_id, dt, forecast, actual
        FROM (FROM naive, test_days) LEFT JOIN series USING (category_id, dt)"""
    baseline = run_sql(sample_dir("sf0.1"), sql)
    forecasts = estimates.category_index_forecast(spark, sample_dir("sf0.1")).toArrow()
    assert_rows(forecasts.drop("forecast"), baseline.drop("forecast"))
    error, baseline_error = (
        table.to_pandas().eval("abs(forecast - actual)").median()
        for table in (forecasts, baseline)
    )
    assert forecasts["forecast"].null_count == 0 and error <= 1.1 * baseline_error


def test_forecast_is_robust_to_spikes_and_does_not_leak_test_data(spark):
    history = [10, 10, 10, 10, 10, 90] * 5
    prices_df = make_prices_df(spark, {1: [*history, *[500] * 14], 2: history[:27]})
    weights_df = make_df(
        spark,
        "product_id BIGINT, category_id BIGINT, weight DOUBLE",
        [(1, 1, 1.0), (2, 2, 1.0)],
    )
    assert_rows(
        backtest_forecast(prices_df, weights_df),
        [(1, day(day_number), 100, 5000) for day_number in range(31, 45)],
    )


@pytest.mark.parametrize("tables", ["messy", "sf0.01"])
def test_clusters_are_compact_and_deterministic(spark, messy_dir, tables):
    data_dir = messy_dir if tables == "messy" else sample_dir(tables)
    profiles_sql = f"""{SHARED_CTES}
        SELECT product_id, avg((step > 0)::INT), coalesce(median(step) FILTER (step > 0), 0)
        FROM (SELECT *, abs(ln(price / lag(price) OVER (PARTITION BY product_id ORDER BY dt))) AS step
            FROM daily WHERE price > 0)
        GROUP BY 1 HAVING count(*) >= 30"""
    clusters_df = estimates.price_behaviour_clusters(spark, data_dir)
    assert_rows(clusters_df.drop("cluster_no"), run_sql(data_dir, profiles_sql))
    assert_rows(
        cluster_profiles(clusters_df.drop("cluster_no").repartition(5)), clusters_df
    )

    clusters_pdf = clusters_df.toPandas()
    scaled_features = clusters_pdf[list(FEATURES)] / clusters_pdf[list(FEATURES)].std()
    centroids = scaled_features.groupby(clusters_pdf.cluster_no).mean()
    nearest_cluster = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (nearest_cluster == clusters_pdf.cluster_no).mean() >= 0.99
    )


@pytest.mark.parametrize(
    ("shares", "numbers"),
    [([0.1, 0.1], [0, 0]), ([0.9, 0.0, 0.0, 0.2, 0.21], [3, 0, 0, 1, 2])],
)
def test_assigns_one_cluster_per_distinct_profile_for_small_inputs(
    spark, shares, numbers
):
    rows = [(product_id, share, 0.1) for product_id, share in enumerate(shares)]
    clusters_df = cluster_profiles(
        make_df(
            spark, "product_id BIGINT, change_share DOUBLE, change_size DOUBLE", rows
        )
    )
    assert_rows(clusters_df.select("product_id", "cluster_no"), enumerate(numbers))
