"""Skew-aware joins between events and lookup tables of any size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tellsign.functions.logic import holds
from tellsign.operators.bloom import split_possible_members
from tellsign.operators.slices import compute_group_boundaries, literal_array
from tellsign.operators.tables import union_all
from tellsign.session import get_conf_bytes
from tellsign.sources.scratch import materialize

_SALT = "_salt"
_SALT_BUCKETS = "_ways"
# A stream's hot keys are not known in advance, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 8
# A Bloom filter false positive only costs an extra shuffled row, so a small filter is enough.
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 1 << 21


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes a frame within the session's ``autoBroadcastJoinThreshold``."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a derived table if needed so that :func:`lookup_join` sees its actual size.

    Spark estimates an aggregate to be as large as its input. Without accurate statistics, an entire
    log would be shuffled to join a watchlist of a few addresses.
    """
    return df if fits_broadcast(df) else materialize(df)


class SkewAwareJoiner:
    """Join one DataFrame with possibly skewed keys to lookup tables with few rows per key.

    Tables within the broadcast threshold are broadcast, so ``rows`` is not shuffled. Larger tables
    use a shuffle join in which each hot key is salted across as many tasks as it needs. Hot keys
    are detected once, on the first shuffle join.

    Args:
        keys_from: A DataFrame with the same keys that is cheaper than ``rows`` to scan for hot
            keys. Defaults to ``rows``.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], keys_from: DataFrame | None = None
    ):
        self._rows = rows
        self._keys = list(keys)
        self._keys_from = rows if keys_from is None else keys_from

    def join(self, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join. Null keys never match."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be a {how} join")
        if fits_broadcast(lookup_df):
            joined = self._rows.join(F.broadcast(lookup_df), self._keys, how)
        else:
            joined = self._shuffle_join(lookup_df, how)
        output_cols = self._rows.columns + [
            c for c in joined.columns if c not in self._rows.columns
        ]
        return joined.select(*[f"`{name}`" for name in output_cols])

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """The hash and salt bucket count of each hot key, or None if there are no hot keys.

        There is at most one row per range boundary, so the result is safe to broadcast.
        """
        boundaries = compute_group_boundaries(self._keys_from, self._keys, order=[])
        if not boundaries.count:
            return None
        hashes = F.explode(literal_array(map(str, boundaries.group_hashes), LongType()))
        by_key = (
            self._rows.sparkSession.range(1)
            .select(hashes.alias("_hot"))
            .groupBy("_hot")
        )
        return F.broadcast(by_key.agg((F.count("*") + 1).alias(_SALT_BUCKETS)))

    def _shuffle_join(self, lookup_df: DataFrame, how: str) -> DataFrame:
        if not self._rows.isStreaming and self._hot_keys is None:
            return self._rows.join(lookup_df, self._keys, how)
        num_buckets = (
            F.lit(_STREAM_SALT_BUCKETS)
            if self._rows.isStreaming
            else F.coalesce(_SALT_BUCKETS, F.lit(1))
        )
        # Salt by partition ID: unlike a random number it is stable across task retries, and
        # unlike a row hash it also distributes exact duplicates.
        salted_rows = self._salted(
            self._rows, F.pmod(F.spark_partition_id(), num_buckets)
        )
        replicated_lookup = self._salted(
            lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted_rows.join(replicated_lookup, [*self._keys, _SALT], how).drop(
            _SALT
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._rows.isStreaming:
            return df.withColumn(_SALT, salt)
        with_bucket_counts = df.join(
            self._hot_keys, F.xxhash64(*self._keys) == F.col("_hot"), "left"
        )
        return with_bucket_counts.withColumn(_SALT, salt).drop("_hot", _SALT_BUCKETS)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table using :class:`SkewAwareJoiner`.

    The lookup table should be materialized or passed through :func:`with_size_stats`.
    """
    return SkewAwareJoiner(rows, keys).join(lookup_df, how)


def bloom_lookup_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to a materialized table that few rows match. The join key must not be skewed.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that may have a match are shuffled.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(rows, lookup_df, [key])
    candidates, unmatched = _split_possible_matches(rows, lookup_df, key)
    return union_all([unmatched, candidates.join(lookup_df, key, "left")])


def bloom_filter_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` join, prefiltered as in :func:`bloom_lookup_join`.

    The join key may be skewed.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"a filter cannot be a {how} join")
    if fits_broadcast(lookup_df):
        return lookup_join(rows, lookup_df, [key], how)
    candidates, unmatched = _split_possible_matches(rows, lookup_df, key)
    if how == "left_semi":
        return lookup_join(candidates, lookup_df, [key], how)
    # Materialize the few candidates so that hot key detection does not rescan the full input.
    return union_all(
        [unmatched, lookup_join(materialize(candidates), lookup_df, [key], how)]
    )


def with_membership_flag(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column for whether the row's keys are in ``members``, which must be distinct."""
    flagged = lookup_join(
        rows, members.select(*keys, F.lit(True).alias(output_col)), keys
    )
    return flagged.withColumn(output_col, holds(F.col(output_col)))


def _split_possible_matches(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    num_words = min(lookup_df.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    lookup_keys = lookup_df.select(
        F.col(key).try_cast(rows.schema[key].dataType).alias(key)
    )
    return split_possible_members(rows, key, lookup_keys, num_words)
