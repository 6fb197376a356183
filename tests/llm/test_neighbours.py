"""Tests that the quantised block search returns the same nearest neighbours as brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketline.llm.neighbours import QuantisedBlock, nearest_neighbours, search_block
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows

COLUMNS = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_k_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return results


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_bounds_contain_exact_cosine_similarity(dimensions):
    vectors = np.random.default_rng(1).standard_t(2, (200, dimensions))
    block = QuantisedBlock.of(np.arange(200), vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = block.cosine_bounds(block)
    assert block.codes.dtype == np.int8 and np.median(upper - lower) < 0.3
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()


def test_top_k_heaps_persist_across_tiles():
    vectors = np.random.default_rng(2).normal(size=(9000, 8))
    corpus, queries = (
        QuantisedBlock.of(np.arange(count), vectors[:count]) for count in (9000, 300)
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(vectors, range(300), 3)
    ]
    assert_rows(search_block(queries, corpus, 3), expected)


def test_full_recall_across_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16))
    vectors[::3] = vectors[0]
    # These vectors differ by less than the int8 quantisation step.
    vectors[1::6] = vectors[1] + rng.normal(scale=1e-3, size=(50, 16))
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(enumerate(vectors.tolist()), COLUMNS)
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter(F.col("vec_id") % 5 == 0), vectors_df, k=5, block_rows=40
    )
    assert_rows(
        neighbours_df, brute_force_knn(vectors, range(0, 300, 5), 5), within=1e-14
    )


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_rows = [
        (1, [3e200, 4e200]),
        *[(2, [3e-200, 0.0])] * 2,
        (3, [0.0, -1.0]),
        (3, [5.0, 5.0]),
        (4, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)], COLUMNS
    )
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -0.8),
        (2, 1, 1, 0.6),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -0.8),
    ]
    assert_rows(nearest_neighbours(vectors_df, vectors_df), expected)
