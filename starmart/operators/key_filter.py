"""Bloom filters that test key membership map-side, so that most rows avoid a shuffle.

The filters have a bounded size, no false negatives and a false positive rate of about 1%.
Beyond a few million keys the false positive rate rises, which adds work but never affects results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize

# Maximum filter size in 64-bit words (8 MB).
MAX_WORDS = 2**20
_KEYS_PER_WORD = 4


def might_match(
    others: DataFrame, keys: Sequence[str], count: int | None = None
) -> Column:
    """Return a predicate for whether a row's keys may occur in `others`. Null is treated as a regular key.

    `others` is read twice, or once if its exact row `count` is given.
    """
    return _bloom_might_contain(
        others.select(F.xxhash64(*keys).alias("key_hash")), F.xxhash64(*keys), count
    )


def might_be_duplicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for whether a row's keys may be duplicated in `df`. Only key hashes are shuffled."""
    hash_counts = df.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    return _bloom_might_contain(
        materialize(hash_counts.where("count > 1").drop("count")), F.xxhash64(*keys)
    )


def _bloom_might_contain(
    hashes: DataFrame, key_hash: Column, count: int | None = None
) -> Column:
    if count is None:
        count = hashes.count()
    if not count:
        return F.lit(False)
    num_words = min(MAX_WORDS, 2 ** (count // _KEYS_PER_WORD).bit_length())
    masks = hashes.select(
        _word_index(F.col("key_hash"), num_words).alias("word"),
        _bit_mask(F.col("key_hash")).alias("bits"),
    )
    zero_words = hashes.sparkSession.range(0, num_words, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    words = masks.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = materialize(
        words.selectExpr("sort_array(collect_list(struct(word, bits))).bits AS bitmap")
    ).scalar()
    return (
        F.bitwise_not(F.get(bitmap, _word_index(key_hash, num_words))).bitwiseAND(
            _bit_mask(key_hash)
        )
        == 0
    )


def _word_index(key_hash: Column, num_words: int) -> Column:
    return F.shiftright(key_hash, 32).bitwiseAND(num_words - 1).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    """Build a word mask from three bit positions, each taken from a different part of the hash."""
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
