"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from basketline.llm.count_tree import CountTree, count_vectors
from basketline.llm.jaccard import JaccardJoin, drop_near_duplicates
from basketline.llm.shingles import SIZE_CLASSES, ShingleSimilarity
from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

SIMILARITY = ShingleSimilarity(shingle_words=3, percent=90)


def build_corpus() -> list[str | None]:
    """Build a dense cluster, a sparse cluster with near-duplicate pairs, a chain, boilerplate and edge cases."""
    rng = random.Random(1)
    dense_base = random_text(1, 150)
    sparse_base = random_text(2, 150)
    long_text = random_text(3, 30_000)
    sparse_variants = [
        replace_words(sparse_base, *rng.sample(range(150), 2), mark=f"m{i}")
        for i in range(30)
    ]
    texts = [
        *(
            replace_words(dense_base, *rng.sample(range(150), rng.randint(0, 2)))
            for _ in range(60)
        ),
        *sparse_variants,
        *(replace_words(text, rng.randrange(150)) for text in sparse_variants),
        *(
            " ".join(random_text(4, 200).split()[start : start + 100])
            for start in range(0, 60, 4)
        ),
        *(f"{random_text(5, 60)} {random_text(seed, 20)}" for seed in range(10, 40)),
        *(
            random_text(6, 11),
            random_text(6, 12),
            random_text(7, 10),
            random_text(7, 11),
        ),
        *(
            long_text,
            replace_words(long_text, 29_999),
            long_text[: len(long_text) * 4 // 5],
        ),
        *(
            None,
            "",
            " \n",
            "Two words",
            "two\tWORDS ",
            "words two",
            "É",
            "é",
            "la " * 3,
            "la " * 90,
        ),
    ]
    rng.shuffle(texts)
    return texts


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    }


TEXTS = build_corpus()
SHINGLE_SETS = list(map(shingles, TEXTS))
SIMILAR_PAIRS = [
    (left_id, right_id)
    for (left_id, x), (right_id, y) in combinations(enumerate(SHINGLE_SETS), 2)
    if x & y and 100 * len(x & y) >= 90 * len(x | y)
]


@pytest.fixture(scope="module")
def join(spark):
    return JaccardJoin(
        with_conflicting_columns(documents(spark, enumerate(TEXTS))),
        SIMILARITY,
        block_sets=4,
    )


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_cell_overlap_exceeds_spare_cells_at_similarity_threshold(percent):
    similarity = ShingleSimilarity(percent=percent)
    rng = np.random.default_rng(percent)
    for num_shared in [*range(1, 300), 1000, 1023, 1024, 5000]:
        num_differing = num_shared * (100 - percent) // percent
        tokens = rng.integers(0, 2**64, num_shared + num_differing, np.uint64)
        for offset in {0, num_differing // 2}:
            overlap = np.intersect1d(
                similarity.cells(tokens[: num_shared + offset]),
                similarity.cells(tokens[offset:]),
            )
            counts_by_class = Counter((overlap % SIZE_CLASSES).tolist())
            assert any(
                count > similarity.spare_cells(size_class)
                for size_class, count in counts_by_class.items()
            )


def test_count_tree_has_full_recall_and_prunes_most_pairs():
    shingle_sets = SIMILARITY.sets(pa.array([text or "" for text in TEXTS]))
    nonempty_ids = np.flatnonzero([len(tokens) for tokens in shingle_sets])
    matches = CountTree(count_vectors(shingle_sets), nonempty_ids).search(
        nonempty_ids, 90
    )
    candidates = {
        (probe, match_id)
        for probe, match_ids in matches
        for match_id in match_ids
        if probe < match_id
    }
    assert set(SIMILAR_PAIRS) <= candidates and len(candidates) < 1.5 * len(
        SIMILAR_PAIRS
    )


def test_finds_all_edges_between_distinct_shingle_sets(join):
    nodes = dict(join.members.select("key.doc_id", "node").collect())
    expected = {
        (max(nodes[a], nodes[b]), min(nodes[a], nodes[b]))
        for a, b in SIMILAR_PAIRS
        if SHINGLE_SETS[a] != SHINGLE_SETS[b]
    }
    assert_rows(join.links(), expected)


def test_connected_components_span_blocks(join):
    labels = list(range(len(TEXTS)))
    for left_id, right_id in SIMILAR_PAIRS:
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = [min_label if label == max_label else label for label in labels]
    expected = [
        (i, len(SHINGLE_SETS[i]), label, labels.count(label), i == label)
        for i, label in enumerate(labels)
    ]
    assert_rows(join.components().drop("key"), expected)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    expected = [
        (2, replace_words(text, 50), "news"),
        (2, other_text),
        (None, "no id"),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    duplicates = [
        (2, replace_words(text, 50), "wiki"),
        (5, text),
        (None, text.upper().replace("É", "é")),
        (None, "no id"),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicates + expected))
    )
    assert_rows(deduped_df, with_conflicting_columns(documents(spark, expected)))
