"""Tests for the quality classifier, which is trained only on document text and training labels."""

import math

import numpy as np
import pyarrow as pa
import pytest

from basketline.llm.quality import (
    Ftrl,
    HashedNgrams,
    QualityModel,
    drop_low_quality,
    train_quality_model,
    with_quality,
)
from basketline.llm.queries import quality_scores, read_table
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_rows, make_df, get_physical_plan, sample_dir


def good(seed: int) -> str:
    return random_text(seed, 30).replace(" ", " of the ", 3) + "."


# Synthetic low-quality text: excessive punctuation or a single repeated word.
def bad(seed: int) -> str:
    return (
        random_text(seed, 30).replace(" ", "!! ")
        if seed % 4
        else f"{random_text(seed, 1)} " * 30
    )


TRAINING = [
    *((seed, (bad, good)[seed % 2](seed)) for seed in range(120)),
    (1, good(1)),
    (None, "x"),
    (121, None),
]
LABELS = [
    *((seed, seed % 2) for seed in range(130)),
    (1, 1),
    (2, None),
    (4, 7),
    (None, 0),
]


def train(spark, rows, **options):
    labels = make_df(spark, "doc_id BIGINT, label INT", LABELS)
    return train_quality_model(
        with_conflicting_columns(documents(spark, rows)),
        labels,
        shard_examples=40,
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, TRAINING)


def test_ftrl_updates_match_hand_computed_values():
    ftrl = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 2))
    ftrl.learn(state, np.array([0, 1]), np.array([1.0, 0.1]), 1)
    assert ftrl.weights(state).tolist() == pytest.approx([(0.5 - 0.1) / (1.5 + 0.5), 0])
    ftrl.learn(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.2))
    squared_gradient_sum = 0.25 + gradient**2
    assert state[:, 0].tolist() == pytest.approx(
        [
            -0.5 + gradient - (math.sqrt(squared_gradient_sum) - 0.5) * 0.2,
            squared_gradient_sum,
        ]
    )


def test_ngrams_do_not_cross_document_boundaries():
    rows = list(HashedNgrams().of(pa.array(["a b", "", "b b b"])))
    assert [len(features) for features, _ in rows] == [4, 1, 4]
    assert sorted(rows[2][1]) == pytest.approx([1 / 3, 2 / 3, 2 / 3, 1])


def test_unseen_documents_are_scored_on_full_text_without_shuffle(spark, model):
    rows = [
        (1, good(501)),
        (1, good(501)),
        (2, bad(500)),
        (3, bad(502)),
        (None, good(503) + " wow!!" * 200_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered = drop_low_quality(docs, model)
    assert (
        "Exchange" not in get_physical_plan(filtered)
        and get_physical_plan(filtered).count("ArrowEvalPython") == 1
    )
    assert_rows(filtered, docs.where("doc_id = 1"))


def test_empty_texts_get_bias_only_score(spark, model):
    scored = with_quality(
        with_conflicting_columns(documents(spark, [(1, None), (2, ""), (3, " ")])),
        model,
        threshold=0,
    )
    assert_rows(
        scored.select("score", "predicted"),
        [(1 / (1 + math.exp(-model.weights[0])), 1)] * 3,
    )


def test_model_is_independent_of_row_order_and_round_trips(spark, model, tmp_path):
    train(spark, reversed(TRAINING), max_examples=None).save(spark, tmp_path / "model")
    assert np.array_equal(
        QualityModel.load(spark, tmp_path / "model").weights, model.weights
    )


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.1")
    predictions = (
        quality_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    held_out = predictions.toPandas()
    accuracy_by_label = (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    )
    assert (
        len(held_out) > 500
        and len(accuracy_by_label) == 2
        and accuracy_by_label.min() >= 0.97
    )
