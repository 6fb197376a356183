"""Scaling tests for substring deduplication, where shuffled hash units are many times larger than the corpus."""

from basketline.llm.substrings import find_duplicate_substrings
from tests.llm.corpus import documents, random_text
from tests.support import assert_rows


def make_docs_with_shared_passage(spark, num_docs):
    return documents(
        spark,
        [
            (
                doc_id,
                f"{random_text(doc_id, 7 + doc_id)} {random_text(99, 70)} {random_text(50 + doc_id, 9)}",
            )
            for doc_id in range(num_docs)
        ],
    )


def test_units_are_ranked_in_one_shuffle(spark, writes):
    assert_rows(
        find_duplicate_substrings(make_docs_with_shared_passage(spark, 2)).select(
            "key.doc_id", "words"
        ),
        [(1, 70)],
    )
    ranking_plans = [
        write.plan
        for write in writes
        if "min(struct(rank" in write.plan or " AS kept#" in write.plan
    ]
    assert [plan.count("Exchange hashpartitioning") for plan in ranking_plans] == [1, 1]


def test_frequent_passage_is_matched_in_full(spark, hot_groups):
    duplicates = find_duplicate_substrings(
        make_docs_with_shared_passage(spark, 6)
    ).select("key.doc_id", "words", "kept_doc_id")
    assert_rows(duplicates, [(doc_id, 70, 0) for doc_id in range(1, 6)])
