"""Tests that a Bloom filter join returns the same rows as a regular join."""

import pytest

from basketline.operators import sieve
from tests.support import assert_rows, make_df


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti", "left", "full"])
def test_join_handles_null_duplicate_and_narrower_keys_even_with_saturated_filter(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    large_df = make_df(
        spark, "id BIGINT, own INT", [(key, 1) for key in (None, 3, *range(-50, 50))]
    )
    small_df = make_df(
        spark, "id INT, other INT", [(key, 2) for key in (None, 3, *range(-60, 60, 3))]
    )
    assert_rows(
        sieve.bloom_filter_join(large_df, small_df, ["id"], how),
        large_df.join(small_df, "id", how),
    )
