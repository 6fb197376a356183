"""Tests for word hashing, skew-resistant aggregations and connected components."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketline.llm.components import connected_components
from basketline.llm.skew import with_preceding_totals, with_totals
from basketline.llm.words import PUNCTUATION_SPLIT_TABLE, RollingHash, Words
from basketline.session import session_settings
from tests.support import assert_rows, make_df


def test_words_match_builtin_split_and_hashes_use_all_bytes():
    rng = random.Random(1)
    texts = [
        bytes(rng.choices(b"aaaaab\x00\xa0 \t\x0b", k=rng.randrange(200)))
        for _ in range(300)
    ]
    texts += [
        b"",
        b"x" * 100_000,
        b"x" * 99_999 + b"y",
        b"12345678abcdefgh",
        b"abcdefgh12345678",
    ]
    words = Words.of(texts)
    expected = [word for text in texts for word in text.split()]
    assert [
        words.content[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


def test_punctuation_can_be_split_into_separate_words():
    words = Words.of([b"Buy!! now,later"], PUNCTUATION_SPLIT_TABLE)
    assert [
        words.content[start:end] for start, end in zip(words.starts, words.ends)
    ] == b"Buy !! now , later".split()


def test_rolling_hash_is_position_independent_and_order_sensitive():
    word_hashes = Words.of([b"a b c x a b c b a c"]).hashes()
    first, repeated, reordered = RollingHash(word_hashes).of(
        np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert first == repeated != reordered


def test_totals_match_window_functions_across_partitions(spark):
    key = F.when(F.col("id") % 3 > 0, 0).when(F.col("id") % 2 == 0, F.col("id") % 5)
    df = spark.range(500).select("id", key.alias("key"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_preceding_totals(
            df, ["key"], [F.desc("id")], total=(F.sum, "id"), nearest=(F.min, "id")
        )
    assert_rows(
        result_df,
        df.select(
            "*", F.sum("id").over(preceding_window), F.min("id").over(preceding_window)
        ),
    )
    totals_df = with_totals(
        df.withColumn("group", F.struct("key")), ["group"], "id", total=(F.sum, "id")
    )
    assert_rows(
        totals_df.select("id", "total"),
        df.select("id", F.sum("id").over(Window.partitionBy("key"))),
    )


def test_connected_components_of_shuffled_chain_cycle_and_star(spark):
    chain = random.Random(2).sample(range(40), 40)
    pairs = [
        *zip(chain, chain[1:]),
        (50, 51),
        (51, 52),
        (52, 50),
        (52, 50),
        *((99, leaf) for leaf in range(60, 99)),
    ]
    edges_df = make_df(
        spark, "node BIGINT, parent BIGINT", [(max(pair), min(pair)) for pair in pairs]
    )
    expected = [
        (node, root)
        for root, end in ((0, 40), (50, 53), (60, 100))
        for node in range(root + 1, end)
    ]
    assert_rows(connected_components(edges_df), expected)
