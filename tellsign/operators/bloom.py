"""Bloom filters made of built-in functions, which let most rows go past a shuffle.

The filters are blocked: a key's bits all lie in one 64-bit word. So a filter is a table of its
non-zero words, and a test is one probe of a broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import holds
from tellsign.sources.scratch import materialize

# Bounds the broadcast, at 32 MB of bits. A larger filter is folded onto this many words, which
# makes more rows suspects but never clears one wrongly.
MAX_FILTER_WORDS = 1 << 22

_MAX_WORDS_PER_KEY = 8
_BITS_PER_KEY = 3


def split_possible_repeats(
    rows: DataFrame, key: str, max_filter_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may occur again, and those whose key certainly does not.

    The first pass counts how often each bit is hit. The second tests for the bits hit twice.
    """
    words = max(rows.count(), 1) * _MAX_WORDS_PER_KEY
    hit_twice = (
        _cells(rows, key, words)
        .groupBy("word", "bit")
        .count()
        .filter(F.col("count") > 1)
    )
    return _split_by_membership(rows, key, hit_twice, min(words, max_filter_words))


def split_possible_members(
    rows: DataFrame,
    key: str,
    members: DataFrame,
    max_filter_words: int = MAX_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among the members', and those whose key certainly is not."""
    words = min(max(members.count(), 1), max_filter_words)
    return _split_by_membership(rows, key, _cells(members, key, words), words)


def _word(number: Column, words: int) -> Column:
    """A number modulo the largest power of two within ``words``."""
    return number.bitwiseAND((1 << (words.bit_length() - 1)) - 1)


def _bit_positions(hashed: Column) -> list[Column]:
    """A key's bits within its word, taken from the high end of its hash."""
    places = [
        F.shiftright(hashed, 58 - 6 * index).bitwiseAND(63)
        for index in range(_BITS_PER_KEY)
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int"))
        for at in places
    ]


def _cells(rows: DataFrame, key: str, words: int) -> DataFrame:
    """The ``word`` and each ``bit`` that a row hits."""
    hashed = F.col("_hash")
    bit = F.explode(F.array_distinct(F.array(*_bit_positions(hashed)))).alias("bit")
    return rows.withColumn("_hash", F.xxhash64(key)).select(
        _word(hashed, words).alias("word"), bit
    )


def _split_by_membership(
    rows: DataFrame, key: str, cells: DataFrame, words: int
) -> tuple[DataFrame, DataFrame]:
    """The rows all of whose bits are among the cells, folded onto so many words, and the rest."""
    by_word = cells.groupBy(_word(F.col("word"), words).alias("_word"))
    table = F.broadcast(materialize(by_word.agg(F.bit_or("bit").alias("_set"))))
    hashed = F.col("_hash")
    probed = rows.withColumn("_hash", F.xxhash64(key)).join(
        table, _word(hashed, words) == F.col("_word"), "left"
    )
    own = reduce(lambda left, right: left.bitwiseOR(right), _bit_positions(hashed))
    suspect = holds(F.col("_set").bitwiseAND(own) == own)
    return probed.filter(suspect).select(rows.columns), probed.filter(~suspect).select(
        rows.columns
    )
