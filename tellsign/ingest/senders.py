"""Health checks for the hosts that send log feeds. Detection rules depend on reliable input."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.times import date_of, elapsed_hours, elapsed_seconds
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.sessions import cell_spans
from tellsign.operators.tables import filter_not_null, collect_as_literal
from tellsign.sources.scratch import materialize

_SENDER_KEYS = ["feed", "sender"]


def detect_outages(
    receipts: DataFrame, max_silence: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each interval longer than ``max_silence`` with no records received from a sender.

    An ``ongoing`` outage ends at the latest arrival time in ``receipts``. ``backlog_rows`` counts
    records generated during the outage and delivered after it. Zero indicates a gap in the log.
    """
    arrivals = filter_not_null(receipts, *_SENDER_KEYS, "received_at")
    latest_arrival = collect_as_literal(receipts.agg(F.max("received_at")))
    # An outage cannot fit inside one time bucket, so pre-aggregate to one row per sender and bucket.
    buckets = cell_spans(
        arrivals.withColumn("timestamp", F.col("received_at")),
        _SENDER_KEYS,
        max_silence,
    )
    next_arrival = F.lead("started").over(
        Window.partitionBy(*_SENDER_KEYS).orderBy("started")
    )
    gap_start = F.col("silent_from")
    gap_end = F.col("silent_until")
    gaps = buckets.select(
        *_SENDER_KEYS,
        F.col("ended").alias("silent_from"),
        F.coalesce(next_arrival, latest_arrival).alias("silent_until"),
        next_arrival.isNull().alias("ongoing"),
    )
    gaps = materialize(gaps.filter(gap_end > gap_start + F.lit(max_silence)))
    gap_days = gaps.withColumn(
        "day", F.explode(F.sequence(date_of(gap_start), date_of(gap_end)))
    )
    event_time = F.col("event_time")
    backlogs = (
        lookup_join(
            arrivals.withColumn("day", date_of(event_time)),
            with_size_stats(gap_days),
            [*_SENDER_KEYS, "day"],
            "inner",
        )
        .filter(
            (gap_start < event_time)
            & (event_time < gap_end)
            & (F.col("received_at") >= gap_end)
        )
        .groupBy(*_SENDER_KEYS, gap_start)
        .agg(F.count("*").alias("backlog_rows"))
    )
    return gaps.join(backlogs, [*_SENDER_KEYS, "silent_from"], "left").select(
        *gaps.columns,
        elapsed_hours(gap_start, gap_end).alias("silent_hours"),
        F.coalesce("backlog_rows", F.lit(0)).alias("backlog_rows"),
    )


def detect_clock_faults(
    receipts: DataFrame, reset_threshold: timedelta = timedelta(days=365)
) -> DataFrame:
    """Return the arrival dates on which a sender's clock was definitely wrong.

    An event time after the arrival time indicates forward clock skew. One that precedes arrival by
    more than ``reset_threshold`` indicates a clock reset. Either can cause false off-hours export
    or impossible-travel alerts.
    """
    event_time = F.col("event_time")
    received_at = F.col("received_at")
    skew_seconds = F.when(
        event_time > received_at, elapsed_seconds(received_at, event_time)
    )
    return (
        filter_not_null(receipts, *_SENDER_KEYS, "event_time", "received_at")
        .groupBy(*_SENDER_KEYS, date_of(received_at).alias("arrival_date"))
        .agg(
            F.count("*").alias("receipts"),
            F.count(skew_seconds).alias("ahead_rows"),
            F.max(skew_seconds).cast("double").alias("max_ahead_seconds"),
            F.count_if(event_time < received_at - F.lit(reset_threshold)).alias(
                "reset_rows"
            ),
        )
        .filter(F.col("ahead_rows") + F.col("reset_rows") > 0)
    )
