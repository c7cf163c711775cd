"""Profile late and out-of-order records for each feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import holds
from tellsign.functions.times import elapsed_seconds
from tellsign.operators.joins import lookup_join
from tellsign.operators.ordered import with_running_max, with_running_total
from tellsign.operators.tables import record
from tellsign.sources.scratch import materialize

PERMILLES = (500, 900, 990, 999, 1000)


def profile_lateness(
    receipts: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Compute exact delay and lag quantiles for each feed at the given permilles.

    Delay is the time from a record's event time to its arrival. Lag is how far its event time
    trails the maximum event time received before it, which is what a watermark acts on: a watermark
    of ``horizon_seconds`` would drop ``rows_beyond`` records. Receipts with a null timestamp or an
    event time after arrival (clock skew) are counted as skipped. There are only a few, very large
    feeds, so each is split into slices.
    """
    is_measurable = holds(F.col("event_time") <= F.col("received_at"))
    feed_counts = materialize(
        receipts.groupBy("feed").agg(
            F.count_if(is_measurable).alias("measured_rows"),
            F.count_if(~is_measurable).alias("skipped_rows"),
        )
    )
    cumulative_count = F.col("within")
    total_count = F.col("measured_rows")

    def quantile_metrics(permille: int) -> Column:
        reaches_quantile = cumulative_count * 1000 >= total_count * permille
        delay_filter, lag_filter = (
            reaches_quantile & (F.col("measure") == name) for name in ("delay", "lag")
        )
        return record(
            delay_seconds=F.min(F.when(delay_filter, F.col("seconds"))).cast("double"),
            horizon_seconds=F.min(F.when(lag_filter, F.col("seconds"))).cast("double"),
            rows_beyond=F.max(F.when(lag_filter, total_count - cumulative_count)),
        )

    ranked = lookup_join(
        _rank_delays_and_lags(receipts.filter(is_measurable)), feed_counts, ["feed"]
    )
    feed_metrics = ranked.groupBy("feed").agg(
        F.array(*map(quantile_metrics, permilles)).alias("figures")
    )
    return (
        feed_counts.join(feed_metrics, "feed", "left")
        .select("*", F.posexplode(F.lit(list(permilles))).alias("place", "permille"))
        .withColumn("figures", F.get("figures", "place"))
        .select("feed", "permille", "measured_rows", "skipped_rows", "figures.*")
        .fillna({"rows_beyond": 0})
    )


def _rank_delays_and_lags(receipts: DataFrame) -> DataFrame:
    """Return each feed's distinct delays and lags, with cumulative receipt counts in ``within``."""
    timestamps = receipts.select("feed", "received_at", "event_time")
    # Break arrival-time ties by event time, so simultaneous records do not lag behind each other.
    with_max_event_time = with_running_max(
        timestamps,
        ["feed"],
        ["received_at", "event_time"],
        "newest",
        F.col("event_time"),
    )
    measures = F.array(
        record(measure="delay", seconds=elapsed_seconds("event_time", "received_at")),
        record(measure="lag", seconds=elapsed_seconds("event_time", "newest")),
    )
    value_counts = materialize(
        with_max_event_time.select("feed", F.inline(measures))
        .groupBy("feed", "measure", "seconds")
        .count()
    )
    return with_running_total(
        value_counts, ["feed", "measure"], ["seconds"], "within", F.col("count")
    )
