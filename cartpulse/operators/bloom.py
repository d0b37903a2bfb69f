"""Bloom filters stored as tables, so they scale to any size and need no broadcast.

A filter is a set of 64-bit words, one per row. Each value sets several bits of a single word
(Putze, Sanders and Singler, 2007), so building takes one aggregation and probing takes one join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.operators.joins import lookup_join

# About 21 bits per value, which gives a false positive rate of 1 in 500.
VALUES_PER_WORD = 3
BITS_PER_VALUE = 6


def _word_index(value_col: str) -> Column:
    return F.pmod(F.xxhash64(value_col), F.col("word_count"))


def _bit_mask(value_col: str) -> Column:
    """Build a value's bit mask, taking each bit position from six bits of a second hash."""
    value_hash = F.xxhash64(value_col, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    positions = [
        F.shiftright(value_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_VALUE)
    ]
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filters(members: DataFrame, key: str, value_col: str) -> DataFrame:
    """Build one filter per `key`, sized by row count, as rows of `word_count`, `word` and `bits`."""
    sizes = members.groupBy(key).agg(
        F.ceil(F.count("*") / VALUES_PER_WORD).alias("word_count")
    )
    with_size = lookup_join(members, sizes, [key], "inner")
    by_word = with_size.groupBy(key, "word_count", _word_index(value_col).alias("word"))
    return by_word.agg(F.bit_or(_bit_mask(value_col)).alias("bits"))


def might_contain(
    probes: DataFrame, filters: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add `might_contain`: false only if the value is definitely absent or the key has no filter."""
    with_size = lookup_join(probes, filters.select(key, "word_count").distinct(), [key])
    with_word = with_size.withColumn(
        "word", F.coalesce(_word_index(value_col), F.xxhash64(value_col))
    )
    joined = lookup_join(with_word, filters.drop("word_count"), [key, "word"])
    mask = _bit_mask(value_col)
    all_bits_set = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.select(*probes.columns, all_bits_set.alias("might_contain"))
