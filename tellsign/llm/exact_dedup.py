"""Exact deduplication with a two-pass Bloom filter to reduce shuffling.

The first pass adds the text hashes to a counting Bloom filter and keeps the bits set at least
twice. The second pass tests every row against those bits. Rows that do not match are guaranteed to
be unique and skip the shuffle; only the duplicate candidates are shuffled and compared by SHA-256.

Texts are compared after collapsing each run of ASCII whitespace to a single space. They are not
trimmed or truncated before hashing, and null is treated as an empty string.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellsign.llm.bloom import MAX_FILTER_WORDS, split_possible_repeats
from tellsign.llm.rows import (
    named,
    one_per,
    shuffle_partitions,
    text_or_empty,
    unpack_rows,
    pack_rows,
)
from tellsign.sources.scratch import materialize

# Matches any whitespace run except a single space, which is already normalized.
_NON_CANONICAL_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the whitespace-normalized text as lowercase hex."""
    return F.sha2(
        F.regexp_replace(text_or_empty(text), _NON_CANONICAL_WHITESPACE, " "), 256
    )


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    The smallest id in each duplicate group is kept, with nulls ordered last. Identical rows are
    each counted and returned, all with the same ``kept`` value. Other columns are ignored, and
    empty input produces empty output.
    """
    # Salt by input partition: unlike an id hash, it also spreads out identical rows and null ids.
    salt = F.pmod(F.spark_partition_id(), F.lit(shuffle_partitions(docs.sparkSession)))
    digests_df = docs.select(
        named(id_col).alias("doc_id"),
        text_digest(text_col).alias("digest"),
        salt.alias("salt"),
    )
    candidates_df, unique_df = split_possible_repeats(
        materialize(digests_df), "digest", max_filter_words
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return singletons_df.unionByName(_with_group_stats(candidates_df)).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Keep one row per distinct text, with all columns unchanged. Only candidates are shuffled.

    The row with the smallest id is kept, with nulls ordered last. Ties on the id, including
    identical rows, are broken arbitrarily. Empty input produces empty output. ``docs`` is scanned
    three times, so persist it first if it is expensive to compute.
    """
    packed_df = pack_rows(docs, id=named(id_col), digest=text_digest(text_col))
    candidates_df, unique_df = split_possible_repeats(
        packed_df, "digest", max_filter_words
    )
    return unpack_rows(
        unique_df.unionByName(one_per(candidates_df, "digest", F.asc_nulls_last("id")))
    )


def _with_group_stats(candidates_df: DataFrame) -> DataFrame:
    """Add the minimum id and row count per digest, using a salted join to limit skew."""
    digest_window = Window.partitionBy("digest")
    stats_df = candidates_df.groupBy("digest", "salt").agg(
        F.min(F.min("doc_id")).over(digest_window).alias("keep_id"),
        F.sum(F.count("*")).over(digest_window).alias("group_size"),
    )
    return candidates_df.join(stats_df, ["digest", "salt"])
