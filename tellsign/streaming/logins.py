"""Streaming jobs that detect account takeover in a login stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.types import StructType

from tellsign.functions.logic import holds
from tellsign.functions.predicates import is_failure
from tellsign.functions.text import fingerprint
from tellsign.logins.detection import is_successful_login, with_travel_metrics
from tellsign.logins.failures import sliding_window, timed_failures
from tellsign.logins.incremental import (
    LAST_SUCCESSFUL_LOGINS,
    PREVIOUS_LOGIN_SCHEMA,
    link_new_logins,
)
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.merges import upsert_aggregates
from tellsign.operators.tables import filter_not_null, collect_as_literal, union_all
from tellsign.rules import LoginRules
from tellsign.sources.schemas import LOGIN_FIELDS
from tellsign.sources.scratch import materialize
from tellsign.sources.store import Commit, Table
from tellsign.streaming.job import AppendingJob, UpsertJob

# Number of salt buckets that a login's duplicates are spread across in the first deduplication stage.
_DEDUP_BUCKETS = 64

THRESHOLD_CROSSINGS = Table(
    "crossings",
    "ip_address string, crossed_at timestamp_ntz, formerly_crossed_at timestamp_ntz",
    ("ip_address",),
)
WATCHLIST = Table(
    "watchlist",
    "ip_address string, failure_count bigint, first_failure timestamp_ntz, "
    "last_failure timestamp_ntz, crossed_at timestamp_ntz",
    ("ip_address",),
)
WINDOW_ALERTS = Table(
    "window_alerts",
    "ip_address string, window_start timestamp_ntz, window_end timestamp_ntz, failure_count bigint",
    ("ip_address", "window_start"),
)
SUCCESSFUL_LOGINS = Table(
    "entries",
    "user_id string, ip_address string, timestamp timestamp_ntz",
    timed_by="timestamp",
)
BREACHES = Table(
    "breaches",
    "user_id string, ip_address string, breach_count bigint, first_breach timestamp_ntz, "
    "last_breach timestamp_ntz",
    ("user_id", "ip_address"),
    found_by="user_id",
)
TRAVEL_LEGS = Table(
    "hops",
    "row_id bigint, user_id string, timestamp timestamp_ntz, latitude double, longitude double, "
    f"login_status string, {PREVIOUS_LOGIN_SCHEMA}, stored boolean",
    ("row_id",),
    timed_by="timestamp",
)
TRAVEL_ALERTS = Table(
    "travel_alerts",
    "row_id bigint, user_id string, timestamp timestamp_ntz, prev_row_id bigint, "
    "distance_km double, travel_speed_kmh double",
    ("row_id",),
)


class LoginDeduplication(AppendingJob):
    """Deduplicate logins, regardless of how often or how late they are redelivered.

    Spark's state store holds a digest of every login. Duplicates are dropped in two stages, the
    first salted by row id, so that a retry storm does not create a hot key.
    """

    columns = LOGIN_FIELDS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        digest = fingerprint(StructType.fromDDL(self.columns))
        salted_df = stream_df.withColumns(
            {"digest": digest, "way": F.pmod(F.hash("row_id"), _DEDUP_BUCKETS)}
        )
        return salted_df.dropDuplicates(["digest", "way"]).dropDuplicates(["digest"])

    def logins(self) -> DataFrame:
        """Return the distinct logins processed so far, without their row ids."""
        return self.rows()


class _LoginRuleJob(UpsertJob):
    def __init__(
        self, spark: SparkSession, path: str, rules: LoginRules = LoginRules()
    ):
        super().__init__(spark, path, rules)


class FailureWatchlist(_LoginRuleJob):
    """Track IP addresses whose failed login count exceeds the threshold. Failures never expire."""

    tables = (WATCHLIST,)
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _aggregate_watchlist(stream_df, self.rules)

    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        commit.write(WATCHLIST, batch_df)

    def addresses(self) -> DataFrame:
        """Return the watchlist, including when each IP address crossed the threshold."""
        return self.store.read(WATCHLIST)


class BruteForceWindows(_LoginRuleJob):
    """Alert on each sliding window in which an IP address exceeds the failure threshold."""

    tables = (WINDOW_ALERTS,)
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            timed_failures(stream_df)
            .groupBy("ip_address", sliding_window("timestamp"))
            .agg(F.count("*").alias("failure_count"))
            .filter(F.col("failure_count") > self.rules.max_failures)
        )

    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        window_bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        commit.write(WINDOW_ALERTS, batch_df.withColumns(window_bounds))

    def alerts(self) -> DataFrame:
        """Return one row per IP address and window that exceeds the threshold."""
        return self.store.read(WINDOW_ALERTS)


class BreachAlerts(_LoginRuleJob):
    """Alert on successful logins from an IP address after it crossed the failure threshold.

    A late failure can only move the crossing time earlier, so breaches only accumulate. They come
    from new successful logins, and from stored ones that now fall after the updated crossing time.
    """

    tables = (THRESHOLD_CROSSINGS, SUCCESSFUL_LOGINS, BREACHES)
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_not_null(stream_df, "ip_address", "timestamp")
        crossings_df = _aggregate_watchlist(valid_df, self.rules).select(
            "ip_address", "crossed_at"
        )
        return union_all(
            [
                crossings_df,
                valid_df.filter(is_successful_login()).select(
                    *SUCCESSFUL_LOGINS.schema.names
                ),
            ]
        )

    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        new_logins_df = commit.write(
            SUCCESSFUL_LOGINS, filter_not_null(batch_df, "user_id")
        )
        crossed_at = F.col("crossed_at")
        prev_crossed_at = F.col("formerly_crossed_at")
        prev_crossings_df = commit.before(THRESHOLD_CROSSINGS).select(
            "ip_address", crossed_at.alias("formerly_crossed_at")
        )
        joined_df = filter_not_null(batch_df, "crossed_at").join(
            prev_crossings_df, "ip_address", "left"
        )
        changed_df = commit.write(
            THRESHOLD_CROSSINGS,
            joined_df.filter(~crossed_at.eqNullSafe(prev_crossed_at)),
        )
        stored_logins_df = commit.before(
            SUCCESSFUL_LOGINS,
            since=collect_as_literal(changed_df.agg(F.min(crossed_at))),
        )
        backfill_df = _filter_logins_after_crossing(
            stored_logins_df, changed_df
        ).filter(~holds(F.col("timestamp") > prev_crossed_at))
        breaches_df = backfill_df.unionByName(
            _filter_logins_after_crossing(
                new_logins_df, commit.after(THRESHOLD_CROSSINGS)
            )
        )
        updates_df = breaches_df.groupBy(*BREACHES.keys).agg(
            F.count("*").alias("breach_count"),
            F.min("timestamp").alias("first_breach"),
            F.max("timestamp").alias("last_breach"),
        )
        upsert_aggregates(
            commit,
            BREACHES,
            updates_df,
            F.sum("breach_count").alias("breach_count"),
            F.min("first_breach").alias("first_breach"),
            F.max("last_breach").alias("last_breach"),
        )

    def alerts(self) -> DataFrame:
        """Return one row per user and IP address with a breach."""
        return self.store.read(BREACHES)


class TravelAlerts(_LoginRuleJob):
    """Alert on impossible travel, raising or retracting alerts as late logins arrive."""

    tables = (TRAVEL_LEGS, LAST_SUCCESSFUL_LOGINS, TRAVEL_ALERTS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        successes_df = filter_not_null(
            stream_df.filter(is_successful_login()), "timestamp"
        )
        return successes_df.select(
            "row_id", "user_id", "timestamp", "latitude", "longitude", "login_status"
        )

    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        legs_df = with_travel_metrics(
            commit.write(TRAVEL_LEGS, link_new_logins(commit, TRAVEL_LEGS, batch_df)),
            self.rules,
        )
        retracted_df = legs_df.filter(F.col("stored") & ~F.col("impossible"))
        commit.write(TRAVEL_ALERTS, legs_df.filter("impossible"), removed=retracted_df)

    def alerts(self) -> DataFrame:
        """Return the logins currently flagged as impossible travel."""
        return self.store.read(TRAVEL_ALERTS)


def collect_earliest_failures(rules: LoginRules) -> Column:
    """Aggregate the earliest ``max_failures + 1`` timestamps into a sorted array.

    Uses the aggregate behind Spark's top-k functions, which, unlike ``collect_list``, never buffers
    more than that many values.
    """
    earliest_timestamps = InternalFunction.collect_top_k(
        F.col("timestamp"), rules.max_failures + 1, True
    )
    return F.sort_array(earliest_timestamps)


def _aggregate_watchlist(logins_df: DataFrame, rules: LoginRules) -> DataFrame:
    """Build the watchlist as a streaming aggregation, with running values in Spark's state store."""
    return (
        filter_not_null(logins_df.filter(is_failure()), "ip_address")
        .groupBy("ip_address")
        .agg(
            F.count("*").alias("failure_count"),
            F.min("timestamp").alias("first_failure"),
            F.max("timestamp").alias("last_failure"),
            F.get(collect_earliest_failures(rules), rules.max_failures).alias(
                "crossed_at"
            ),
        )
        .filter(F.col("failure_count") > rules.max_failures)
    )


def _filter_logins_after_crossing(
    logins_df: DataFrame, crossings_df: DataFrame
) -> DataFrame:
    joined_df = lookup_join(
        logins_df, with_size_stats(crossings_df), ["ip_address"], "inner"
    )
    return joined_df.filter(F.col("timestamp") > F.col("crossed_at"))
