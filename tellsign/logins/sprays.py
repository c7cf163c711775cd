"""Detect password sprays: distributed attacks that stay within per-IP and per-account limits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.predicates import is_failure
from tellsign.functions.times import date_of
from tellsign.logins.detection import failures_per_ip, is_successful_login
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.sessions import with_session
from tellsign.operators.tables import filter_not_null
from tellsign.rules import LoginRules
from tellsign.sources.scratch import materialize

WAVE_KEYS = ["user_agent", "started"]
CLIENT_KEYS = ["ip_address", "user_agent"]
# A single failure is likely a typo, whereas a spraying IP tries several accounts.
MIN_ATTEMPTS = 2
MIN_ADDRESSES = 10
PAUSE = timedelta(minutes=30)


def detect_spray_waves(
    logins: DataFrame,
    rules: LoginRules = LoginRules(),
    session_gap: timedelta = PAUSE,
    min_addresses: int = MIN_ADDRESSES,
) -> DataFrame:
    """Sessionize :func:`find_isolated_failures` by user agent and return waves spanning many IPs.

    A wave ends when its user agent is inactive for longer than ``session_gap``. ``users_entered``
    counts the accounts that its IPs logged in to with that user agent, up to ``session_gap`` after
    the wave ends.
    """
    attempts = materialize(find_isolated_failures(logins, rules))
    attempts = materialize(
        with_session(attempts, ["user_agent"], session_gap, min_events=min_addresses)
    )
    waves = materialize(
        summarize_attempt_sessions(attempts).filter(F.col("ip_count") >= min_addresses)
    )
    return with_compromised_user_count(
        waves, attempts, logins.filter(is_successful_login()), session_gap
    )


def summarize_attempt_sessions(attempts: DataFrame) -> DataFrame:
    """Compute the end time and counts of each session, keyed by user agent and ``started``."""
    return attempts.groupBy(*WAVE_KEYS).agg(
        F.max("timestamp").alias("ended"),
        F.count_distinct("ip_address").alias("ip_count"),
        F.count("*").alias("failure_count"),
        F.count_distinct("user_id").alias("users_tried"),
    )


def with_compromised_user_count(
    waves: DataFrame,
    attempts: DataFrame,
    successful_logins: DataFrame,
    session_gap: timedelta = PAUSE,
) -> DataFrame:
    """Add the number of accounts that each wave's IPs logged in to with its user agent."""
    # Each IP has few attempts and so belongs to few waves, which limits the join fan-out.
    wave_clients = (
        lookup_join(attempts, waves, WAVE_KEYS, "inner")
        .select(*CLIENT_KEYS, "started", "ended")
        .distinct()
    )
    compromised_counts = (
        lookup_join(
            successful_logins, with_size_stats(wave_clients), CLIENT_KEYS, "inner"
        )
        .filter(
            F.col("timestamp").between(
                F.col("started"), F.col("ended") + F.lit(session_gap)
            )
        )
        .groupBy(*WAVE_KEYS)
        .agg(F.count_distinct("user_id").alias("users_entered"))
    )
    return waves.join(compromised_counts, WAVE_KEYS, "left").fillna(
        {"users_entered": 0}
    )


def find_isolated_failures(
    logins: DataFrame, rules: LoginRules = LoginRules()
) -> DataFrame:
    """Return failures that are an IP's only attempt on an account and trigger no other rule.

    The IP must be within the failure limit over all time, and the account within it on that date.
    The IP must also have at least ``MIN_ATTEMPTS`` such failures with the same user agent.
    """
    low_failure_ips = failures_per_ip(logins).filter(
        F.col("failure_count").between(MIN_ATTEMPTS, rules.max_failures)
    )
    single_attempts = (
        lookup_join(
            filter_not_null(logins, "ip_address", "user_id"),
            with_size_stats(low_failure_ips),
            ["ip_address"],
            "left_semi",
        )
        .groupBy("ip_address", "user_id")
        .agg(
            F.count("*").alias("contacts"),
            *[
                F.max(name).alias(name)
                for name in ("timestamp", "user_agent", "login_status")
            ],
        )
        .filter((F.col("contacts") == 1) & is_failure())
    )
    day = date_of("timestamp").alias("day")
    daily_failures = logins.filter(is_failure()).groupBy("user_id", day).count()
    user_days_over_limit = with_size_stats(
        daily_failures.filter(F.col("count") > rules.max_failures)
    )
    valid_attempts = filter_not_null(single_attempts, "timestamp", "user_agent")
    candidates = materialize(
        valid_attempts.select("timestamp", "user_id", *CLIENT_KEYS, day)
    )
    return (
        lookup_join(candidates, user_days_over_limit, ["user_id", "day"], "left_anti")
        .withColumn("tries", F.count("*").over(Window.partitionBy(*CLIENT_KEYS)))
        .filter(F.col("tries") >= MIN_ATTEMPTS)
        .drop("day", "tries")
    )
