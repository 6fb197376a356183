"""Tests for mixing sources to their target sizes using replication and Pareto sampling."""

import pytest
from pyspark.sql import functions as F

from basketline.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
    with_targets,
)
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_rows, make_df

MIX = MixConfig(cyclic_weights([1, 2, 3]))
# In code point order, the sources are B, a, b, c and null, with weights 1, 2, 3, 1 and 2 and 100,000 words in total.
ROWS = [
    *(
        (doc_id, random_text(doc_id, 10 + 20 * (doc_id % 5)), "B")
        for doc_id in range(1000)
    ),
    (1000, random_text(1000, 30_000), "a"),
    *((doc_id, random_text(doc_id, 100), "a") for doc_id in range(1001, 1197)),
    *[(2000, "one\ttwo\x0bthree\N{NO-BREAK SPACE}still " * 50, "b")] * 2,
    (2001, None, "b"),
    (2002, " ", "c"),
    (None, random_text(1, 100), None),
]
TARGETS = {"B": 98_800 / 3, "a": 98_800 * 2 / 3, "b": 900, "c": 0, "none": 300}


@pytest.fixture(scope="module")
def plan(spark):
    return (
        plan_mix(with_conflicting_columns(documents(spark, ROWS)), MIX)
        .fillna({"source": "none"})
        .toPandas()
    )


def test_each_source_is_within_half_a_document_of_target_size(plan):
    assert len(plan) == len(ROWS) and plan["size"].sum() == 100_000
    for source, source_plan in plan.groupby("source"):
        assert set(source_plan.source_size) == {source_plan["size"].sum()}
        assert source_plan.target.to_numpy() == pytest.approx(TARGETS[source])
        assert (
            abs(source_plan.taken.sum() - TARGETS[source])
            <= source_plan["size"].max() / 2
        )


def test_copy_counts_include_guaranteed_copies_and_respect_cap(plan):
    copies_by_source = plan.groupby("source").copies.agg(set).to_dict()
    assert copies_by_source == {
        "B": {0, 1},
        "a": {1, 2},
        "b": {3},
        "c": {0},
        "none": {3},
    }


def test_mix_matches_plan_regardless_of_partitioning(spark, plan):
    docs = with_conflicting_columns(documents(spark, reversed(ROWS))).repartition(5)
    mixed_df = mix_sources(docs, MIX)
    assert mixed_df.columns == docs.columns
    planned = plan.fillna(-1).groupby("doc_id").copies.sum()
    assert (
        dict(mixed_df.groupBy(F.coalesce("doc_id", F.lit(-1))).count().collect())
        == planned[planned > 0].to_dict()
    )


def test_sample_has_fixed_size_and_follows_weighted_inclusion_probabilities(spark):
    docs = documents(spark, [(doc_id, "two words", "a") for doc_id in range(4000)])
    config = MixConfig(
        named_weights({"a": 1}),
        share=0.5,
        size=F.lit(1),
        preference=F.col("doc_id") % 4 + 1,
    )
    sample_plan = plan_mix(docs, config).toPandas()
    by_preference = sample_plan.groupby(sample_plan.doc_id % 4)
    assert sample_plan.copies.sum() == 2000
    assert by_preference.inclusion.mean().tolist() == pytest.approx(
        [0.2, 0.4, 0.6, 0.8]
    )
    assert by_preference.copies.mean().tolist() == pytest.approx(
        [0.2, 0.4, 0.6, 0.8], abs=0.04
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    rows = [("a", 10, 1.0), ("b", 130, 1.0), ("c", 760, 1.0), ("d", 100, None)]
    sources = make_df(spark, "source STRING, source_size BIGINT, weight DOUBLE", rows)
    assert_rows(
        with_targets(sources, 1.0, 3).select("source", "target"),
        [("a", 30), ("b", 390), ("c", 580), ("d", 0)],
    )
