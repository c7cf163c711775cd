"""Backtest which streaming login alerts are lost or gained when state expires after a horizon.

Without expiry, state grows unbounded. A horizon bounds it in two ways, and both can lose alerts.
As a watermark delay, it drops logins that lag the latest event time by more than the horizon. As a
state TTL, it evicts a user's last location and an IP's failure count once idle for that long.

All horizons are evaluated together as separate columns, so the log is shuffled once by user and
once by IP address regardless of the number of horizons.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tellsign.functions.geo import haversine_km, travel_speed_kmh
from tellsign.functions.logic import holds
from tellsign.functions.predicates import is_failure, is_impossible_speed
from tellsign.functions.times import ONE_MICROSECOND, to_micros
from tellsign.ingest.lateness import profile_lateness
from tellsign.logins.detection import is_successful_login
from tellsign.logins.failures import sliding_window, timed_failures
from tellsign.operators.scans import Scan, running_max, total
from tellsign.operators.slices import shared_sample
from tellsign.operators.tables import (
    Transform,
    apply_to_subset,
    filter_not_null,
    record,
    union_all,
)
from tellsign.rules import LoginRules
from tellsign.sources.scratch import materialize, release

BRUTE_FORCE_QUERY = "stream_brute_force_windows"
TRAVEL_QUERY = "stream_impossible_travel"
BREACH_QUERY = "stream_breach_alerts"
WATCHLIST_QUERY = "stream_ip_failure_counts"
ALERT_QUERIES = (BRUTE_FORCE_QUERY, TRAVEL_QUERY, BREACH_QUERY, WATCHLIST_QUERY)

_ALERT_KEY = ("ip_address", "user_id", "window_start", "row_id")
_HORIZON_COLUMNS = ("permille", "horizon_seconds")
_MICROS_PER_HOUR = timedelta(hours=1) // ONE_MICROSECOND
# A horizon in microseconds, or None for state that never expires.
_Micros = int | None
_MetricFn = Callable[[_Micros], Column]


def compute_lag_quantiles(
    receipts: DataFrame, feed: str = "logins"
) -> dict[int, timedelta]:
    """Return a feed's lag quantiles by permille. Collects one row per quantile to the driver."""
    profile = profile_lateness(receipts.filter(F.col("feed") == feed))
    quantiles = filter_not_null(profile, "horizon_seconds").select(*_HORIZON_COLUMNS)
    return {
        permille: timedelta(seconds=seconds)
        for permille, seconds in sorted(quantiles.collect())
    }


def with_lag(
    logins: DataFrame, arrivals: DataFrame, observe: Transform = lambda df: df
) -> DataFrame:
    """Materialize the logins with ``lag``: microseconds behind the latest event time on arrival.

    A login with no timestamp or arrival time, or that arrived before its timestamp, gets a ``lag``
    of zero and does not affect the lag of other logins.

    Args:
        observe: Attaches an observation during materialization, which avoids a later scan.
    """

    def compute_lag(valid_df: DataFrame) -> DataFrame:
        # Order simultaneous arrivals by event time so that none lags behind another.
        scan = Scan.of(valid_df, [], ["received_at", "at"]).add(
            {"newest": running_max("at")}
        )
        return scan.rows.withColumn("lag", F.col("newest") - F.col("at")).drop("newest")

    with_event_time = logins.withColumn("at", to_micros("timestamp"))
    with_arrivals = materialize(with_event_time.join(arrivals, "row_id", "left"))
    lag_df = apply_to_subset(
        with_arrivals, F.col("timestamp") <= F.col("received_at"), compute_lag
    )
    result = materialize(observe(lag_df.fillna({"lag": 0}).drop("received_at")))
    release(with_arrivals)
    return result


class StateExpiryBacktest:
    """Replay the four streaming login alerts over a full log, with and without state expiry.

    Args:
        arrivals: The time at which the collector received each ``row_id``.
        horizons: The horizons to test, keyed by the permille of the feed each should retain.
    """

    def __init__(
        self,
        logins: DataFrame,
        arrivals: DataFrame,
        horizons: Mapping[int, timedelta],
        rules: LoginRules = LoginRules(),
    ):
        self._horizons = {
            permille: horizon // ONE_MICROSECOND
            for permille, horizon in horizons.items()
        }
        self._cases: list[_Micros] = [None, *sorted(set(self._horizons.values()))]
        self._rules = rules
        self._dropped = Observation()
        self._logins = with_lag(
            logins.drop("country", "city", "user_agent"), arrivals, self._count_dropped
        )

    def changes(self) -> DataFrame:
        """Return one row per horizon and alert ``lost`` or ``gained`` relative to no expiry."""
        user_scan, ip_scan = self._scans()
        alerts = union_all(
            [self._windows(), self._travel(user_scan), self._address_alerts(ip_scan)]
        )
        by_horizon = self._by_horizon(
            alerts, "raised", lambda horizon: F.col(f"raised_{horizon}")
        )
        change = F.when(F.col("raised"), "gained").otherwise("lost")
        changed = by_horizon.filter(F.col("raised") != F.col(f"raised_{None}"))
        return changed.select(
            *_HORIZON_COLUMNS, "alert_query", *_ALERT_KEY, change.alias("change")
        )

    def report(self, changes: DataFrame) -> DataFrame:
        """Count dropped logins and lost and gained alerts for each horizon and alert query."""
        dropped_counts = [
            F.lit(n).cast("bigint").alias(name) for name, n in self._dropped.get.items()
        ]
        dropped = changes.sparkSession.range(1, numPartitions=1).select(*dropped_counts)
        grid = self._by_horizon(
            dropped, "dropped_logins", lambda horizon: F.col(f"dropped_{horizon}")
        )
        grid = grid.withColumn("alert_query", F.explode(F.lit(list(ALERT_QUERIES))))
        change_counts = [
            F.count_if(F.col("change") == kind).alias(kind)
            for kind in ("lost", "gained")
        ]
        grouped = union_all([grid, changes]).groupBy(*_HORIZON_COLUMNS, "alert_query")
        return grouped.agg(
            F.max("dropped_logins").alias("dropped_logins"), *change_counts
        )

    def _count_dropped(self, logins: DataFrame) -> DataFrame:
        counts = self._each(
            "dropped", lambda horizon: F.count_if(~_is_within_watermark(horizon))
        )
        return logins.observe(self._dropped, *counts)

    def _scans(self) -> tuple[Scan, Scan]:
        """Build ordered scans of successes per user and events per IP for running aggregates."""

        def build_scan(select_events: Transform, key: str, *order_by: str) -> Scan:
            return Scan.of(
                select_events(self._logins),
                [key],
                order_by,
                drawn=sample.transform(select_events),
            )

        with shared_sample(self._logins.drop("latitude", "longitude", "lag")) as sample:
            user_scan = build_scan(_timestamped_successes, "user_id", "at", "row_id")
            # A success sorts before failures with the same or a null timestamp, so excludes them.
            ip_scan = build_scan(
                _ip_events, "ip_address", "untimed", "at", "failed", "row_id"
            )
        if ip_scan.cuts.count:
            # Materialize skewed keys: hot IP rows are read three more times, hot user rows once.
            hot_key_rows = materialize(
                self._logins.filter(user_scan.cuts.is_cut | ip_scan.cuts.is_cut)
            )
            user_scan = user_scan.divided_from(_timestamped_successes(hot_key_rows))
            ip_scan = ip_scan.divided_from(_ip_events(hot_key_rows))
        return user_scan, ip_scan

    def _windows(self) -> DataFrame:
        def is_raised(horizon: _Micros) -> Column:
            return F.count_if(_is_within_watermark(horizon)) > self._rules.max_failures

        return (
            timed_failures(self._logins)
            .groupBy("ip_address", sliding_window("timestamp"))
            .agg(
                *self._each("raised", is_raised),
                F.lit(BRUTE_FORCE_QUERY).alias("alert_query"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )

    def _travel(self, user_scan: Scan) -> DataFrame:
        def is_raised(horizon: _Micros) -> Column:
            prev = F.col(f"last_{horizon}")
            distance = haversine_km(
                prev.latitude, prev.longitude, "latitude", "longitude"
            )
            speed = travel_speed_kmh(
                distance, (F.col("at") - prev.at) / _MICROS_PER_HOUR
            )
            is_unexpired = ~_is_state_expired(prev.at, horizon)
            return (
                _is_within_watermark(horizon)
                & is_unexpired
                & is_impossible_speed(speed, self._rules)
            )

        login = F.struct("at", "row_id", "latitude", "longitude")
        on_time_logins = {
            f"last_{horizon}": F.when(_is_within_watermark(horizon), login)
            for horizon in self._cases
        }
        prev_logins = {
            name: running_max(value).before() for name, value in on_time_logins.items()
        }
        scan = user_scan.add(prev_logins)
        alert_flags = self._each("raised", is_raised)
        return scan.rows.select(
            "row_id", *alert_flags, F.lit(TRAVEL_QUERY).alias("alert_query")
        )

    def _address_alerts(self, addresses: Scan) -> DataFrame:
        """Compute watchlist and breach alerts, which both depend on an IP's failure count.

        The count is the running total of failures minus those before the most recent state expiry.
        """
        failed = F.col("failed")
        running_aggs = {}
        resets = {}
        for horizon in self._cases:
            is_counted = failed & _is_within_watermark(horizon)
            running_aggs[f"earlier_{horizon}"] = total(is_counted.cast("int")).before()
            running_aggs[f"last_{horizon}"] = running_max(
                F.when(is_counted, F.col("at"))
            ).before()
            is_expired = _is_state_expired(F.col(f"last_{horizon}"), horizon)
            resets[f"forgotten_{horizon}"] = running_max(
                is_expired.cast("int") * F.col(f"earlier_{horizon}")
            )

        def is_raised(horizon: _Micros) -> Column:
            failure_count = (
                F.col(f"earlier_{horizon}")
                - F.col(f"forgotten_{horizon}")
                + failed.cast("int")
            )
            return _is_within_watermark(horizon) & (
                failure_count > self._rules.max_failures
            )

        timeline = addresses.add(running_aggs).add(resets).rows
        # Expiry can only lower a count, so it never raises an alert that the baseline does not.
        alerts = timeline.filter(is_raised(None)).groupBy(
            F.when(failed, WATCHLIST_QUERY)
            .otherwise(BREACH_QUERY)
            .alias("alert_query"),
            "ip_address",
            F.when(~failed, F.col("user_id")).alias("user_id"),
        )
        return alerts.agg(
            *self._each("raised", lambda horizon: F.bool_or(is_raised(horizon)))
        )

    def _each(self, prefix: str, metric_fn: _MetricFn) -> list[Column]:
        return [
            metric_fn(horizon).alias(f"{prefix}_{horizon}") for horizon in self._cases
        ]

    def _by_horizon(self, df: DataFrame, name: str, metric_fn: _MetricFn) -> DataFrame:
        """Explode each row into one row per horizon, with that horizon's metric as ``name``."""
        structs = [
            record(
                permille=permille,
                horizon_seconds=micros / 10**6,
                **{name: metric_fn(micros)},
            )
            for permille, micros in self._horizons.items()
        ]
        # The placeholder gives the array an element type even when there are no horizons.
        placeholder = record(permille=0, horizon_seconds=0.0, **{name: metric_fn(None)})
        return df.select(
            "*", F.inline(F.slice(F.array(placeholder, *structs), 2, len(structs)))
        )


def _timestamped_successes(logins: DataFrame) -> DataFrame:
    return filter_not_null(logins.filter(is_successful_login()), "timestamp")


def _ip_events(logins: DataFrame) -> DataFrame:
    events = logins.filter(
        is_failure() | (is_successful_login() & F.col("at").isNotNull())
    )
    flags = {"untimed": F.isnull("at"), "failed": is_failure()}
    return filter_not_null(events, "ip_address").withColumns(flags)


def _is_within_watermark(horizon: _Micros) -> Column:
    return (
        F.lit(True)
        if horizon is None
        else F.col("at").isNotNull() & (F.col("lag") <= horizon)
    )


def _is_state_expired(last_seen: Column, horizon: _Micros) -> Column:
    return F.lit(False) if horizon is None else holds(F.col("at") - last_seen > horizon)
