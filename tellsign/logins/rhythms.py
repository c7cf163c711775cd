"""Detect IPs with periodic logins, a sign of automation even when they rarely fail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.numbers import safe_divide
from tellsign.functions.times import to_micros
from tellsign.operators.ordered import with_lag_columns, with_running_total
from tellsign.operators.tables import filter_not_null, record
from tellsign.sources.scratch import materialize


def estimate_login_periods(
    logins: DataFrame,
    *,
    jitter_percent: int = 10,
    min_instants: int = 16,
    regularity_threshold: float = 0.5,
) -> DataFrame:
    """Estimate the login period and regularity of each IP with enough distinct timestamps.

    Every gap between logins is a candidate period, and a gap matches a candidate if it is within
    ``jitter_percent`` of it. The candidate with the most matches is chosen, with ties going to the
    shortest, so pauses and extra logins only affect the gaps they touch. Logins with the same
    timestamp count once.

    A sweep line avoids pairwise comparisons: each gap contributes to the range of periods that it
    matches, and a running total gives the match count of each candidate.

    Args:
        regularity_threshold: The fraction of matching gaps above which an IP is ``periodic``.
    """
    if not 0 <= jitter_percent <= 90:
        raise ValueError("the jitter must be from 0 to 90 percent")
    gap, gap_count = F.col("gap"), F.col("count")
    min_period = _period_from_gap(gap, 100 + jitter_percent, round_up=True)
    max_period = _period_from_gap(gap, 100 - jitter_percent, round_up=False)
    sweep_events = F.array(
        record(period=min_period, gaps=0, change=gap_count),
        record(period=max_period + 1, gaps=0, change=-gap_count),
        record(period=gap, gaps=gap_count, change=0),
    )
    periods = count_login_gaps(logins).select("ip_address", F.inline(sweep_events))
    match_counts = with_running_total(
        periods, ["ip_address"], ["period", "gaps"], "matches", F.col("change")
    )
    best_fit = F.max(F.struct("matches", -F.col("period"), "period"))
    return (
        match_counts.filter(F.col("gaps") > 0)
        .groupBy("ip_address")
        .agg(
            (F.sum("gaps") + 1).alias("instant_count"),
            (best_fit["period"] / 1e6).alias("period_seconds"),
            best_fit["matches"].alias("matching_gaps"),
            safe_divide(best_fit["matches"], F.sum("gaps")).alias("regularity"),
        )
        .filter(F.col("instant_count") >= min_instants)
        .withColumn("periodic", F.col("regularity") > regularity_threshold)
    )


def count_login_gaps(logins: DataFrame) -> DataFrame:
    """Materialize the ``count`` of each distinct login ``gap`` per IP, in microseconds."""
    valid_logins = filter_not_null(logins, "ip_address", "timestamp")
    login_times = valid_logins.select(
        "ip_address", to_micros("timestamp").alias("at"), "row_id"
    )
    lagged = with_lag_columns(
        login_times, ["ip_address"], ["at", "row_id"], {"before": "at"}
    )
    gaps = lagged.select("ip_address", (F.col("at") - F.col("before")).alias("gap"))
    return materialize(
        gaps.filter(F.col("gap") > 0).groupBy("ip_address", "gap").count()
    )


def _period_from_gap(gap: Column, percent: int, *, round_up: bool) -> Column:
    """Compute the period ``gap * 100 / percent`` using exact integer division."""
    numerator = gap.cast("decimal(19,0)") * 100 + (percent - 1 if round_up else 0)
    return F.call_function("div", numerator, F.lit(percent))
