"""Streaming detection of password-spray waves, with corrections for late-arriving logins.

Spark maintains the running counts that determine whether a failure is a spray attempt, and emits
those that changed. Each micro-batch then re-evaluates only the attempts of the affected IP addresses,
and rebuilds only the waves of their user agents, starting from the earliest changed attempt.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellsign.functions.logic import all_not_null
from tellsign.functions.predicates import is_failure
from tellsign.functions.times import date_of
from tellsign.logins.detection import is_successful_login
from tellsign.logins.sprays import (
    CLIENT_KEYS,
    MIN_ADDRESSES,
    MIN_ATTEMPTS,
    PAUSE,
    WAVE_KEYS,
    summarize_attempt_sessions,
    with_compromised_user_count,
)
from tellsign.operators.joins import lookup_join
from tellsign.operators.sessions import with_session
from tellsign.operators.tables import (
    filter_not_null,
    record,
    collect_as_literal,
    union_all,
)
from tellsign.rules import LoginRules
from tellsign.sources.scratch import materialize
from tellsign.sources.store import Commit, Table
from tellsign.streaming.job import UpsertJob

_IP_USER_KEYS = ("ip_address", "user_id")
_LOGIN_FIELDS = (
    "ip_address string, user_id string, user_agent string, timestamp timestamp_ntz"
)

SUCCESSES = Table("successes", _LOGIN_FIELDS, timed_by="timestamp")
# Keys that exceeded the failure threshold: either an IP address or a (user, day) pair.
OVER_LIMIT = Table(
    "over_limit", "ip_address string, user_id string, day date", (*_IP_USER_KEYS, "day")
)
# ``kept`` is true if the IP address made at least ``MIN_ATTEMPTS`` attempts with the same user agent.
SPRAY_ATTEMPTS = Table(
    "tries", f"{_LOGIN_FIELDS}, kept boolean", _IP_USER_KEYS, timed_by="timestamp"
)
# All runs (sessions) of ``kept`` attempts. Runs with too few IP addresses are not waves and have a
# null ``users_entered``.
RUNS = Table(
    "runs",
    "user_agent string, started timestamp_ntz, ended timestamp_ntz, ip_count bigint, "
    "failure_count bigint, users_tried bigint, users_entered bigint",
    tuple(WAVE_KEYS),
    found_by="user_agent",
)


class SprayWaves(UpsertJob):
    """Incrementally compute :func:`~tellsign.logins.sprays.detect_spray_waves` on a login stream."""

    tables = (SUCCESSES, OVER_LIMIT, SPRAY_ATTEMPTS, RUNS)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, rules: LoginRules = LoginRules()
    ):
        super().__init__(spark, path, rules)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit updated ``pair`` counts, updated ``limit`` counts above the threshold, and ``success`` rows."""
        ip_address = F.col("ip_address")
        user_id = F.col("user_id")
        day = date_of("timestamp")
        counter_specs = [
            (all_not_null(*_IP_USER_KEYS), ("pair", ip_address, user_id, None)),
            (is_failure() & ip_address.isNotNull(), ("limit", ip_address, None, None)),
            (
                is_failure() & all_not_null("user_id", "timestamp"),
                ("limit", None, user_id, day),
            ),
        ]
        group_keys = ["kind", *_IP_USER_KEYS, "day"]
        counter_structs = [
            record(counts=condition, **dict(zip(group_keys, values)))
            for condition, values in counter_specs
        ]
        attempt = F.when(is_failure(), F.struct("user_agent", "timestamp")).alias(
            "attempt"
        )
        is_pair = F.col("kind") == "pair"
        pair_attempt = F.max(F.when(is_pair, F.col("attempt"))).alias("only")
        counts_df = (
            stream_df.select(attempt, F.inline(F.array(*counter_structs)))
            .filter("counts")
            .groupBy(*group_keys)
            .agg(F.count("*").alias("count"), pair_attempt)
            .filter(is_pair | (F.col("count") > self.rules.max_failures))
            .select(*group_keys, "count", "only.*")
        )
        successes_df = filter_not_null(
            stream_df.filter(is_successful_login()), *CLIENT_KEYS, "timestamp"
        )
        kind = F.lit("success").alias("kind")
        return union_all(
            [counts_df, successes_df.select(kind, *SUCCESSES.schema.names)]
        )

    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        kind = F.col("kind")
        successes_df = commit.write(SUCCESSES, updates_df.filter(kind == "success"))
        over_limit_df = commit.write(OVER_LIMIT, updates_df.filter(kind == "limit"))
        previous_df = _read_affected_attempts(commit, updates_df, over_limit_df)
        current_df = _reevaluate_attempts(
            commit, previous_df, updates_df.filter(kind == "pair")
        )
        removed_df = previous_df.join(current_df, list(_IP_USER_KEYS), "left_anti")
        changed_df = commit.write(
            SPRAY_ATTEMPTS, current_df.subtract(previous_df), removed=removed_df
        )
        spray_clients_df = current_df.filter("kept").select(*CLIENT_KEYS).distinct()
        spray_successes_df = lookup_join(
            successes_df, spray_clients_df, CLIENT_KEYS, "left_semi"
        )
        _rebuild_runs(commit, union_all([changed_df, removed_df, spray_successes_df]))

    def waves(self) -> DataFrame:
        """Return the waves detected so far, including ongoing ones."""
        return filter_not_null(self.store.read(RUNS), "users_entered")


def _read_affected_attempts(
    commit: Commit, updates_df: DataFrame, over_limit_df: DataFrame
) -> DataFrame:
    """Read all stored attempts of IPs that are in the batch or targeted a user now over the daily threshold."""
    if not commit.number:
        return commit.before(SPRAY_ATTEMPTS)
    user_days_df = filter_not_null(over_limit_df, "user_id").select("user_id", "day")
    earliest_day = collect_as_literal(
        user_days_df.agg(F.min("day").cast("timestamp_ntz"))
    )
    user_attempts_df = commit.before(
        SPRAY_ATTEMPTS,
        lambda df: _join_user_days(df, user_days_df, "left_semi"),
        since=earliest_day,
    )
    affected_ips_df = materialize(
        union_all([updates_df, user_attempts_df]).select("ip_address").distinct()
    )
    stored_df = commit.before(
        SPRAY_ATTEMPTS, lambda df: df.join(affected_ips_df, "ip_address", "left_semi")
    )
    return materialize(stored_df)


def _reevaluate_attempts(
    commit: Commit, previous_df: DataFrame, pair_counts_df: DataFrame
) -> DataFrame:
    """Return the stored attempts and first-seen (IP, user) pairs that qualify as spray attempts.

    Counts only increase, so a disqualified attempt never qualifies again.
    """
    first_attempts_df = filter_not_null(
        pair_counts_df.filter(F.col("count") == 1), "user_agent", "timestamp"
    )
    unchanged_df = previous_df.join(pair_counts_df, list(_IP_USER_KEYS), "left_anti")
    over_limit_df = commit.after(OVER_LIMIT)
    over_limit_ips_df = filter_not_null(over_limit_df, "ip_address").select(
        "ip_address"
    )
    candidates_df = lookup_join(
        union_all([unchanged_df, first_attempts_df]),
        over_limit_ips_df,
        ["ip_address"],
        "left_anti",
    )
    # Window partitions stay small: the remaining attempts per IP are bounded by the failure threshold.
    has_min_attempts = (
        F.count("*").over(Window.partitionBy(*CLIENT_KEYS)) >= MIN_ATTEMPTS
    )
    attempts_df = _join_user_days(
        candidates_df,
        filter_not_null(over_limit_df, "user_id").select("user_id", "day"),
        "left_anti",
    )
    return materialize(
        attempts_df.withColumn("kept", has_min_attempts).select(
            *SPRAY_ATTEMPTS.schema.names
        )
    )


def _join_user_days(
    attempts_df: DataFrame, user_days_df: DataFrame, how: str
) -> DataFrame:
    return lookup_join(
        attempts_df.withColumn("day", date_of("timestamp")),
        user_days_df,
        user_days_df.columns,
        how,
    )


def _rebuild_runs(commit: Commit, events_df: DataFrame) -> None:
    """Recompute each user agent's runs, starting from the earliest run its events can affect."""
    agent_keys, since = ["user_agent"], F.col("since")
    min_since = F.min(since).alias("since")
    affected_agents_df = materialize(
        events_df.groupBy(agent_keys).agg(F.min("timestamp").alias("since"))
    )
    stored_runs_df = commit.before(
        RUNS,
        lambda df: lookup_join(df, affected_agents_df, agent_keys, "inner"),
        near=affected_agents_df.select(agent_keys),
    )
    stale_runs_df = stored_runs_df.filter(F.col("ended") + F.lit(PAUSE) >= since)
    start_times_df = union_all(
        [affected_agents_df, stale_runs_df.withColumn("since", F.col("started"))]
    )
    start_times_df = materialize(start_times_df.groupBy(agent_keys).agg(min_since))
    attempts_df = commit.after(
        SPRAY_ATTEMPTS,
        lambda df: lookup_join(df, start_times_df, agent_keys, "inner").filter(
            F.col("timestamp") >= since
        ),
        since=collect_as_literal(start_times_df.agg(min_since)),
    )
    sessionized_df = materialize(
        with_session(materialize(attempts_df.filter("kept")), agent_keys, PAUSE)
    )
    runs_df = materialize(summarize_attempt_sessions(sessionized_df))
    is_wave = F.col("ip_count") >= MIN_ADDRESSES
    successes_df = commit.after(
        SUCCESSES,
        since=collect_as_literal(runs_df.filter(is_wave).agg(F.min("started"))),
    )
    waves_df = with_compromised_user_count(
        runs_df.filter(is_wave), sessionized_df, successes_df
    )
    commit.write(
        RUNS,
        union_all([waves_df, runs_df.filter(~is_wave)]),
        removed=stale_runs_df.join(runs_df, WAVE_KEYS, "left_anti"),
    )
