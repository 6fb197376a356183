"""Bloom filter join of a large table to one that matches only a small fraction of its rows.

Shuffling the large table is wasteful, and a broadcast of the smaller one grows with the data. Instead,
only a Bloom filter of bounded size is broadcast, and the rows that pass it are joined exactly.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. With a million keys the false positive rate is about 1%.
SIEVE_WORDS = 2**18

_BITS_PER_KEY = 3


def bloom_filter_join(
    large_df: DataFrame,
    small_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``large_df`` to ``small_df`` on ``join_keys``, shuffling only the ``large_df`` rows that may match.

    ``how`` is ``inner``, ``left_semi``, ``left_anti``, ``left`` or ``full``. ``small_df`` is read twice,
    as is ``large_df`` for the last three join types, which keep unmatched rows.
    """
    keeps_unmatched = {
        "inner": False,
        "left_semi": False,
        "left_anti": True,
        "left": True,
        "full": True,
    }[how]
    word_col, bits_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    # Cast the keys to common types, since equal values only hash equally when their types match.
    common_types = large_df.select(*join_keys).union(small_df.select(*join_keys)).dtypes
    key_hash = F.xxhash64(*(F.col(key).cast(dtype) for key, dtype in common_types))
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    mask = _bloom_bit_mask(key_hash)
    bloom_filter = F.broadcast(
        small_df.groupBy(word_index.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    might_match = (word_index == F.col(word_col)) & (
        mask.bitwiseAND(F.bitwise_not(bits_col)) == 0
    )
    joined = large_df.join(bloom_filter, might_match, "left_semi").join(
        small_df, list(join_keys), how
    )
    if not keeps_unmatched:
        return joined
    return joined.unionByName(
        large_df.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Build a key's bit mask within its word. Each bit position comes from six of the hash's high-order bits."""
    positions = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
