"""Fuzzy join of short strings by edit distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.operators.joins import lookup_join
from tellsign.operators.tables import collect_as_literal
from tellsign.sources.scratch import materialize


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Return the left/right pairs whose Levenshtein distance, ``edits``, is at most ``max_edits``.

    Uses the symmetric delete algorithm: two such strings become equal after deleting at most
    ``max_edits`` characters from each. Both sides are exploded into their deletion variants and
    joined on them, and the candidate pairs are then verified. Strings that share a variant differ
    in only a few characters, so their number is bounded by the alphabet, not by the table size.

    Args:
        left: A materialized table with a single column of distinct strings.
        right: The same, with a different column name.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    right_variants = materialize(_hash_deletion_variants(right, left, max_edits))
    candidates = lookup_join(
        _hash_deletion_variants(left, right, max_edits),
        right_variants,
        ["_remainder"],
        "inner",
    )
    distances = candidates.select(
        left_col,
        right_col,
        F.levenshtein(left_col, right_col, max_edits).alias("edits"),
    )
    return distances.filter(F.col("edits") >= 0).distinct()


def _hash_deletion_variants(
    df: DataFrame, other_df: DataFrame, max_deletions: int
) -> DataFrame:
    """Explode strings into hashed deletion variants, skipping any too long to match ``other_df``."""
    text = F.col(df.columns[0])
    max_other_length = collect_as_literal(
        other_df.agg(F.max(F.length(other_df.columns[0])))
    )
    variants = F.array(text)
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, _single_deletion_variants))
        )
    eligible_df = df.filter(F.length(text) <= max_other_length + max_deletions)
    exploded_df = eligible_df.select(text, F.explode(variants).alias("_remainder"))
    return exploded_df.withColumn("_remainder", F.xxhash64("_remainder"))


def _single_deletion_variants(text: Column) -> Column:
    """Return every single-character deletion of ``text``, followed by ``text`` itself."""
    positions = F.sequence(F.lit(0), F.length(text))
    return F.transform(
        positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
    )
