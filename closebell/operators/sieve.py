"""Semi and anti joins that use a Bloom filter to avoid shuffling rows that can't match.

When the key set is too large to broadcast, a plain join shuffles every row. These joins broadcast
a Bloom filter of bounded size instead, and run the exact join only on the rows that pass it.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the Bloom filter. Each key sets a few bits in a single word.
FILTER_WORDS = 2**20
BITS_PER_KEY = 3


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys`` on all columns of ``keys``. Nulls never match."""
    return _apply_bloom_filter(rows, keys, "left_semi").join(
        keys, keys.columns, "left_semi"
    )


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` to ``keys``, returning the complement of :func:`with_keys`.

    Both inputs are read twice, so they should be materialized.
    """
    false_positives = _apply_bloom_filter(rows, keys, "left_semi").join(
        keys, keys.columns, "left_anti"
    )
    return false_positives.unionByName(_apply_bloom_filter(rows, keys, "left_anti"))


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(dtypes[name]) for name in keys.columns)
    )
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)
