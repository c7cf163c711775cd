"""Sequential pattern mining by prefix growth, for sequences of any length.

Spark ML's PrefixSpan needs each sequence as one array, which is not feasible for unbounded
sessions. Here a sequence stays a set of rows. Extending a pattern within a sequence depends only on
its earliest completion time, so each level keeps one row per sequence and frequent pattern.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.scans import Scan, lowest
from tellsign.operators.tables import union_all
from tellsign.sources.scratch import materialize


def mine_frequent_patterns(
    events: DataFrame, sequence_keys: Sequence[str], min_support: int, max_length: int
) -> DataFrame:
    """Find every pattern of steps that occurs in at least ``min_support`` ``marked`` sequences.

    A sequence contains a pattern if it has those steps at strictly increasing times, with gaps
    allowed. The result has columns ``step_1`` and so on, null beyond a pattern's length, and the
    counts of ``marked`` and ``other`` sequences that contain the pattern.

    Args:
        events: A materialized table with the ``sequence_keys`` columns, a ``step``, an integer
            ``time``, and a sequence-level ``marked`` flag. All must be non-null.
    """
    step_spans = events.groupBy(*sequence_keys, "marked", "step").agg(
        F.min("time").alias("time"), F.max("time").alias("last_time")
    )
    step_spans = materialize(
        _filter_by_min_support(materialize(step_spans), ["step"], min_support)
    )
    step_cols = ["step_1"]
    matches = step_spans.withColumnRenamed("step", step_cols[0]).drop("last_time")
    support_dfs = [_count_support(matches, step_cols)]
    while len(step_cols) < max_length:
        # The join is bounded: regardless of its length, a sequence has one row per frequent
        # pattern on the left and one per frequent step on the right.
        candidates = matches.join(
            step_spans.drop("marked", "time"), list(sequence_keys)
        )
        valid_candidates = candidates.filter(F.col("last_time") > F.col("time")).drop(
            "last_time"
        )
        extended = _filter_by_min_support(
            valid_candidates, [*step_cols, "step"], min_support
        )
        step_cols = [*step_cols, f"step_{len(step_cols) + 1}"]
        if len(step_cols) < max_length:
            extended = materialize(
                _advance(materialize(extended), events, sequence_keys)
            )
        matches = extended.withColumnRenamed("step", step_cols[-1])
        support_dfs.append(_count_support(matches, step_cols))
    return union_all(support_dfs).select(*step_cols, "marked", "other")


def _filter_by_min_support(
    matches: DataFrame, pattern_cols: list[str], min_support: int
) -> DataFrame:
    support_counts = matches.filter("marked").groupBy(pattern_cols).count()
    frequent_patterns = support_counts.filter(F.col("count") >= min_support).drop(
        "count"
    )
    return lookup_join(
        matches, with_size_stats(frequent_patterns), pattern_cols, "left_semi"
    )


def _count_support(matches: DataFrame, pattern_cols: list[str]) -> DataFrame:
    is_marked = F.col("marked")
    return matches.groupBy(pattern_cols).agg(
        F.count_if(is_marked).alias("marked"), F.count_if(~is_marked).alias("other")
    )


def _advance(
    matches: DataFrame, events: DataFrame, sequence_keys: Sequence[str]
) -> DataFrame:
    """Advance each match's ``time`` to the next event of its ``step``, avoiding a range join."""
    keys = [*sequence_keys, "step"]
    timeline = union_all(
        [matches, events.select(*keys, "time", F.col("time").alias("_event"))]
    )
    # Scan in descending time order. A match sorts before events at the same time, to exclude them.
    scan = Scan.of(
        timeline.withColumn("_back", -F.col("time")), keys, ["_back", "_event"]
    )
    with_next_event = scan.add({"_next": lowest("_event")}).rows.filter(
        F.isnull("_event")
    )
    return with_next_event.withColumn("time", F.col("_next")).select(matches.columns)
