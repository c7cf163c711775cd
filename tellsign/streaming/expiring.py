"""Streaming login alerts with bounded state, which expires after a time-to-live (the horizon).

Spark's watermark is the latest login time in earlier batches minus the horizon. Windows that end
before it are evicted, and logins that fall only into those windows are dropped. This is slightly
more lenient than :mod:`tellsign.logins.expiry`, which estimates a horizon's impact in advance.

Travel and breach detection depend on the order of each key's logins, and Spark's per-key state
would put a hot user or IP address into a single task. Those two jobs therefore keep their state in
tables partitioned by week, and never read further back than one horizon behind the watermark.
Compaction drops anything older.
"""

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.functions.logic import holds
from tellsign.functions.predicates import is_failure
from tellsign.functions.times import ONE_MICROSECOND, add_days, from_micros, to_micros
from tellsign.logins.detection import (
    is_successful_login,
    with_travel_metrics,
    with_previous_login,
)
from tellsign.logins.failures import sliding_window, timed_failures
from tellsign.operators.joins import lookup_join
from tellsign.operators.ordered import count_active_intervals
from tellsign.operators.sessions import CELL, cell_spans, merge_spans
from tellsign.operators.tables import filter_not_null, collect_as_literal, union_all
from tellsign.rules import LoginRules
from tellsign.sources.limits import read_limits
from tellsign.sources.scratch import materialize
from tellsign.sources.store import Commit, Table
from tellsign.streaming.job import CHECKPOINT_DIR, AppendingJob, StreamJob, UpsertJob
from tellsign.streaming.logins import (
    TRAVEL_ALERTS,
    BruteForceWindows,
    collect_earliest_failures,
)

GEOLOCATED_LOGINS = Table(
    "located_entries",
    "row_id bigint, user_id string, timestamp timestamp_ntz, latitude double, longitude double",
    timed_by="timestamp",
)
LOGINS_WITH_IP = Table(
    "addressed_entries",
    "row_id bigint, user_id string, ip_address string, timestamp timestamp_ntz",
    timed_by="timestamp",
)
EPISODES = Table(
    "episodes",
    "ip_address string, started timestamp_ntz, ended timestamp_ntz, earliest array<timestamp_ntz>",
    ("ip_address", "started"),
    timed_by="ended",
)
BREACH_LOGINS = Table("breaching_entries", LOGINS_WITH_IP.columns, ("row_id",))

# Merges sessions within each task before the shuffle, so an attacker's IP can't become a hot key.
_MERGE_SESSIONS_LOCALLY_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
# Spark rounds its watermark to this precision.
_WATERMARK_STEP = timedelta(milliseconds=1)


class _ExpiringJob(StreamJob):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        horizon: timedelta,
        rules: LoginRules = LoginRules(),
    ):
        if horizon <= timedelta(0):
            raise ValueError("the horizon must be positive")
        super().__init__(spark, path, rules)
        self.horizon = horizon

    @classmethod
    def reopen(cls, spark: SparkSession, path: str) -> "_ExpiringJob":
        """Restore the job at ``path`` with the horizon and rules recorded in its checkpoint."""
        limits = read_limits(spark, f"{path}/{CHECKPOINT_DIR}")
        horizon = timedelta(seconds=limits.pop("horizon_seconds"))
        return cls(spark, path, horizon, LoginRules(**limits))

    @property
    def limits(self) -> dict[str, float]:
        return asdict(self.rules) | {"horizon_seconds": self.horizon.total_seconds()}

    @property
    def _interval(self) -> str:
        return f"{self.horizon // ONE_MICROSECOND} microseconds"

    def _watermarked(self, logins: DataFrame) -> DataFrame:
        """Add a watermark on ``instant``, the log timestamp read as UTC (watermarks reject NTZ).

        Logins more than a day in the future are dropped, because a single one from a badly skewed
        clock would expire all state and suppress further alerts.
        """
        valid_logins = logins.filter(F.col("timestamp") <= add_days(F.localtimestamp()))
        event_time_df = valid_logins.withColumn(
            "instant", F.timestamp_micros(to_micros("timestamp"))
        )
        return event_time_df.withWatermark("instant", self._interval)

    def _in_time(self, logins: DataFrame) -> DataFrame:
        """Drop logins behind the watermark by deduplicating, as only stateful operators enforce it."""
        return (
            self._watermarked(logins)
            .dropDuplicatesWithinWatermark(["row_id"])
            .drop("instant")
        )


class ExpiringWindows(_ExpiringJob, BruteForceWindows):
    """Brute-force alerts over sliding windows, keeping state only for windows within the horizon."""

    def prepare(self, feed: DataFrame) -> DataFrame:
        bounds = [
            _to_log_timestamp(f"window.{bound}").alias(bound)
            for bound in ("start", "end")
        ]
        return (
            self._watermarked(timed_failures(feed))
            .groupBy("ip_address", sliding_window("instant"))
            .agg(F.count("*").alias("failure_count"))
            .filter(F.col("failure_count") > self.rules.max_failures)
            .withColumn("window", F.struct(*bounds))
        )


class FailureEpisodes(_ExpiringJob, AppendingJob):
    """IP address watchlist whose failure counts reset after one horizon without a failure.

    An episode that exceeds the threshold is appended once it has expired and is therefore final.
    """

    columns = (
        "ip_address string, failure_count bigint, first_failure timestamp_ntz, "
        "last_failure timestamp_ntz"
    )
    timed_by = "last_failure"

    def prepare(self, feed: DataFrame) -> DataFrame:
        self.spark.conf.set(_MERGE_SESSIONS_LOCALLY_CONF, True)
        return (
            self._watermarked(timed_failures(feed))
            .groupBy("ip_address", F.session_window("instant", self._interval))
            .agg(
                F.count("*").alias("failure_count"),
                F.min("timestamp").alias("first_failure"),
                F.max("timestamp").alias("last_failure"),
            )
            .filter(F.col("failure_count") > self.rules.max_failures)
        )

    def addresses(self) -> DataFrame:
        """Return one row per closed episode in which an IP address exceeded the threshold."""
        return self.rows()


class _ExpiringStateJob(_ExpiringJob, UpsertJob):
    """Base class for jobs that keep their state in the tables listed in ``expiring``."""

    expiring: tuple[Table, ...]

    def compact(self) -> list[str]:
        """Run :meth:`TableStore.compact`, dropping expired state that no later batch will read.

        Existing and future alerts are unaffected. Safe to call while the stream is running.
        """
        return self.store.compact(self._needed_since)

    def _needed_since(self, last_commit: Commit) -> dict[Table, Column]:
        """Return each state table's retention cutoff: the earliest time a later batch can read.

        Spark filters late logins by the watermark from the start of the previous batch, so only
        batches before the last one count. An accepted login then looks back one more horizon.
        """
        event_times = union_all(
            last_commit.before(table).select(F.col(table.timed_by).alias("at"))
            for table in self.expiring
        )
        (latest_micros,) = event_times.agg(to_micros(F.max("at"))).first()
        if latest_micros is None:
            return {}
        cutoff_micros = (
            latest_micros - (2 * self.horizon + _WATERMARK_STEP) // ONE_MICROSECOND
        )
        return dict.fromkeys(self.expiring, from_micros(F.lit(cutoff_micros)))

    def _within_reach(
        self, commit: Commit, table: Table, new_logins: DataFrame, key: str
    ) -> DataFrame:
        """Read stored rows for each key in ``new_logins``, from a horizon before its first new login."""
        lookback_start = F.min("timestamp") - F.lit(self.horizon)
        affected_keys = materialize(
            new_logins.groupBy(key).agg(lookback_start.alias("reach"))
        )

        def filter_to_lookback(df: DataFrame) -> DataFrame:
            joined_df = lookup_join(df, affected_keys, [key], "inner")
            return joined_df.filter(F.col(table.timed_by) >= F.col("reach")).drop(
                "reach"
            )

        return commit.before(
            table,
            filter_to_lookback,
            since=collect_as_literal(affected_keys.agg(F.min("reach"))),
        )


class ExpiringTravel(_ExpiringStateJob):
    """Impossible-travel alerts, where a user's last location expires after a horizon with no login.

    A late login that is not behind the watermark can still raise or retract alerts.
    """

    expiring = (GEOLOCATED_LOGINS,)
    tables = (*expiring, TRAVEL_ALERTS)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return self._in_time(
            feed.filter(is_successful_login()).select(*GEOLOCATED_LOGINS.schema.names)
        )

    def update(self, commit: Commit, batch: DataFrame) -> None:
        new_logins = commit.write(GEOLOCATED_LOGINS, batch)
        recent_logins = self._within_reach(
            commit, GEOLOCATED_LOGINS, new_logins, "user_id"
        )
        logins = materialize(
            union_all([new_logins.withColumn("is_new", F.lit(True)), recent_logins])
        )
        login_pairs = with_previous_login(logins, follows_new="is_new").filter(
            "is_new OR follows_new"
        )
        is_within_horizon = F.col("timestamp") <= F.col("prev_timestamp") + F.lit(
            self.horizon
        )
        is_alert = holds(F.col("impossible") & is_within_horizon)
        travel_df = materialize(
            with_travel_metrics(login_pairs, self.rules).filter(
                is_alert | F.isnull("is_new")
            )
        )
        commit.write(
            TRAVEL_ALERTS,
            travel_df.filter(is_alert),
            removed=travel_df.filter(~is_alert),
        )

    def alerts(self) -> DataFrame:
        """Return the logins that imply impossible travel from a location that had not expired."""
        return self.store.read(TRAVEL_ALERTS)


class ExpiringBreaches(_ExpiringStateJob):
    """Breach alerts, where an IP address's failure count resets after a horizon with no failure.

    A failure episode marks its address as suspicious from the failure that exceeds the threshold
    until one horizon after its last failure. A late failure can only extend or merge episodes, so
    it may reveal breaches among stored logins but never retracts one. The horizon must be at least
    one second.
    """

    expiring = (LOGINS_WITH_IP, EPISODES)
    tables = (*expiring, BREACH_LOGINS)

    def prepare(self, feed: DataFrame) -> DataFrame:
        login_attempts = filter_not_null(
            feed.filter(is_successful_login() | is_failure()), "ip_address"
        )
        return self._in_time(
            login_attempts.select(*LOGINS_WITH_IP.schema.names, "login_status")
        )

    def update(self, commit: Commit, batch: DataFrame) -> None:
        batch = materialize(batch)
        failures = batch.filter(is_failure())
        stored_episodes = materialize(
            self._within_reach(commit, EPISODES, batch, "ip_address")
        )
        episodes = materialize(self._episodes(stored_episodes, failures))
        commit.write(
            EPISODES,
            episodes.join(stored_episodes, EPISODES.schema.names, "left_anti"),
            removed=stored_episodes.join(episodes, list(EPISODES.keys), "left_anti"),
        )
        login_dfs = [
            self._within_reach(commit, LOGINS_WITH_IP, failures, "ip_address"),
            commit.write(LOGINS_WITH_IP, batch.filter(is_successful_login())),
        ]
        commit.write(BREACH_LOGINS, self._while_suspect(union_all(login_dfs), episodes))

    def alerts(self) -> DataFrame:
        """Return one row per user and IP address with a breach."""
        return (
            self.store.read(BREACH_LOGINS)
            .groupBy("user_id", "ip_address")
            .agg(
                F.count("*").alias("breach_count"),
                F.min("timestamp").alias("first_breach"),
                F.max("timestamp").alias("last_breach"),
            )
        )

    def _episodes(self, stored_episodes: DataFrame, failures: DataFrame) -> DataFrame:
        """Merge new failures into the stored episodes, keeping only each one's earliest failures."""
        cell_width = timedelta(seconds=int(self.horizon.total_seconds()))
        earliest_agg = collect_earliest_failures(self.rules).alias("earliest")
        spans = union_all(
            [
                stored_episodes,
                cell_spans(failures, ["ip_address"], cell_width, earliest_agg).drop(
                    CELL
                ),
            ]
        )
        exploded_spans = spans.withColumn("timestamp", F.explode("earliest")).drop(
            "earliest"
        )
        return merge_spans(exploded_spans, ["ip_address"], self.horizon, earliest_agg)

    def _while_suspect(self, logins: DataFrame, episodes: DataFrame) -> DataFrame:
        suspicious_intervals = episodes.filter(
            F.size("earliest") > self.rules.max_failures
        ).select(
            "ip_address",
            (F.array_max("earliest") + F.lit(ONE_MICROSECOND)).alias("opens"),
            (F.col("ended") + F.lit(self.horizon + ONE_MICROSECOND)).alias("closes"),
            F.lit(0).alias("row_id"),
        )
        suspicious_ips = materialize(
            suspicious_intervals.select("ip_address").distinct()
        )
        candidate_logins = materialize(
            lookup_join(logins, suspicious_ips, ["ip_address"], "left_semi")
        )
        return count_active_intervals(
            candidate_logins, suspicious_intervals, ["ip_address"], "open"
        ).filter("open > 0")


def _to_log_timestamp(column_name: str) -> Column:
    return from_micros(F.unix_micros(column_name))
