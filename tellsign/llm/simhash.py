"""Near-duplicate detection with SimHash.

Text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words`` words,
or the whole text if it is shorter, is hashed with XXH64. A fingerprint bit is set if it is set in
more than half of those hashes. Null or blank text has fingerprint zero and is matched like any
other. Long texts are not truncated.

Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``,
and each connected component forms a group. Fingerprints are deduplicated before the search.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tellsign.llm.bloom import split_possible_members
from tellsign.llm.pigeonring import PigeonringConfig, find_spanning_edges
from tellsign.llm.rows import (
    IDENTITY,
    row_identity_key,
    named,
    one_per,
    unpack_rows,
    pack_rows,
)
from tellsign.llm.workers import map_texts
from tellsign.operators.graphs import connected_components
from tellsign.operators.joins import lookup_join
from tellsign.operators.tables import record
from tellsign.sources.scratch import materialize

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a signed long."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "long")


def group_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    ring: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    The component id is the smallest id in the row's group, and is null only if all its ids are.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = materialize(
        docs.select(
            named(id_col).alias("rank"), simhash(text_col, shingle_words).alias("bits")
        )
    )
    return lookup_join(
        fingerprints_df, _find_group_representatives(fingerprints_df, ring), ["bits"]
    ).select(
        F.col("rank").alias("doc_id"),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.coalesce("leader", "rank").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    ring: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns unchanged.

    The row with the smallest id is kept, nulls last. Ties on id are broken by a hash of the text,
    and identical rows are deduplicated. Empty input produces empty output. A Bloom filter of the
    rows in multi-row groups avoids shuffling the text of unique documents.
    """
    identity_key = row_identity_key(id_col, text_col)
    rank = record(unnamed=named(id_col).isNull(), own=identity_key).alias("rank")
    fingerprints_df = materialize(
        docs.select(rank, simhash(text_col, shingle_words).alias("bits"))
    )
    grouped_df = lookup_join(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, ring),
        ["bits"],
        "inner",
    )
    is_duplicate = (F.col("rank") != F.col("leader")).alias("outranked")
    members_df = materialize(
        grouped_df.select(F.col("rank.own").alias(IDENTITY), is_duplicate).distinct()
    )
    candidates_df, unique_df = split_possible_members(
        pack_rows(docs, **{IDENTITY: identity_key}), IDENTITY, members_df
    )
    deduplicated_df = one_per(candidates_df, IDENTITY).join(
        members_df.filter("outranked"), IDENTITY, "left_anti"
    )
    return unpack_rows(unique_df.unionByName(deduplicated_df))


def _find_group_representatives(
    fingerprints_df: DataFrame, ring: PigeonringConfig
) -> DataFrame:
    """Map each ``bits`` value in a multi-row group to the group's lowest ``rank``, as ``leader``."""
    min_rank = F.min("rank")
    row_count = F.count("*").alias("copies")
    distinct_df = materialize(
        fingerprints_df.groupBy("bits").agg(min_rank.alias("rank"), row_count)
    )
    components_df = materialize(
        connected_components(find_spanning_edges(distinct_df.select("bits"), ring))
    )
    duplicates_df = materialize(
        lookup_join(
            distinct_df, components_df.withColumnRenamed("node", "bits"), ["bits"]
        )
        .filter((F.col("copies") > 1) | F.col("component").isNotNull())
        .withColumn("component", F.coalesce("component", "bits"))
    )
    representatives_df = materialize(
        duplicates_df.groupBy("component").agg(min_rank.alias("leader"))
    )
    return materialize(
        lookup_join(duplicates_df, representatives_df, ["component"]).select(
            "bits", "leader"
        )
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
