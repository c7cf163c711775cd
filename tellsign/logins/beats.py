"""Detect periodic, scripted logins from shared IP addresses.

:mod:`tellsign.logins.rhythms` compares the intervals between consecutive logins, but any unrelated
login splits an interval in two. Behind an office gateway or a tunnel, no interval stays intact.
Pairs of logins one period apart are unaffected, so the period still appears as a peak in the
address's autocorrelation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.times import time_bucket
from tellsign.operators.autocorrelation import (
    correlogram,
    build_occupancy_bitmaps,
    find_peaks,
)
from tellsign.operators.joins import lookup_join
from tellsign.sources.scratch import materialize

# Scores closer than this are treated as tied, since the difference is within the noise.
_SCORE_TOLERANCE = 2.0


@dataclass(frozen=True)
class PeriodSearchConfig:
    """Parameters for periodicity detection.

    Attributes:
        cell: The time bucket size. The shortest detectable period is ``2 * jitter + 2`` buckets;
            faster scripts need smaller buckets.
        longest: The maximum period. Cost grows with the number of buckets it spans.
        jitter: The allowed deviation from the period, in buckets.
        flank: The number of buckets on each side of a peak used to estimate the baseline.
        min_cells: The minimum number of active buckets for a source to be analyzed.
        alarm: The score threshold above which a peak is considered significant.
    """

    cell: timedelta = timedelta(minutes=1)
    longest: timedelta = timedelta(days=1)
    jitter: int = 1
    flank: int = 6
    min_cells: int = 16
    alarm: float = 6.0


def detect_periodic_sources(
    logins: DataFrame,
    config: PeriodSearchConfig = PeriodSearchConfig(),
    keys: Sequence[str] = ("ip_address",),
) -> DataFrame:
    """Return the most likely period and a ``periodic`` flag for each active source with a peak.

    A periodic signal also peaks at every multiple of its period. ``period_seconds`` is therefore
    the shortest lag whose peak exceeds ``config.alarm`` or is within tolerance of the best score.
    ``observed_pairs`` and the baseline ``expected_pairs`` describe that peak, while ``best_score``
    and ``strong_peaks`` cover all peaks. Logins of any status are included and deduplicated per
    time bucket. Rows with a null key or timestamp are excluded.

    Args:
        keys: The columns that identify a source. Add ``user_id`` to find which account is behind
            an address's periodic logins.
    """
    bitmaps = materialize(
        build_occupancy_bitmaps(logins, keys, time_bucket("timestamp", config.cell))
    )
    activity = bitmaps.groupBy(*keys).agg(
        F.sum(F.bit_count("bits")).alias("active_cells")
    )
    active_sources = materialize(
        activity.filter(F.col("active_cells") >= config.min_cells)
    )
    group_cols = [*keys, "active_cells"]
    max_lag = config.longest // config.cell
    lags = correlogram(
        lookup_join(bitmaps, active_sources, keys, "inner"),
        group_cols,
        max_lag + config.jitter + config.flank,
    )
    peaks = find_peaks(lags, group_cols, config.jitter, config.flank).filter(
        F.col("lag") <= max_lag
    )

    score = F.col("score")
    best_score = F.col("best_score")
    is_candidate = (score > config.alarm) | (score > best_score - _SCORE_TOLERANCE)
    first_peak = F.min(F.when(is_candidate, F.struct("lag", "observed", "expected")))
    return (
        peaks.withColumn(
            "best_score", F.max(score).over(Window.partitionBy(*group_cols))
        )
        .groupBy(*group_cols)
        .agg(
            (first_peak["lag"] * int(config.cell.total_seconds())).alias(
                "period_seconds"
            ),
            first_peak["observed"].alias("observed_pairs"),
            first_peak["expected"].alias("expected_pairs"),
            F.max(score).alias("best_score"),
            F.count_if(score > config.alarm).alias("strong_peaks"),
        )
        .withColumn("periodic", F.col("strong_peaks") > 0)
    )
