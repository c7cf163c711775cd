"""Account takeover detection rules: brute force and impossible travel."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.geo import haversine_km, travel_speed_kmh
from tellsign.functions.logic import ColumnOrName, first_matching_label, nulls_last
from tellsign.functions.predicates import is_failure, is_impossible_speed, is_success
from tellsign.functions.times import elapsed_hours
from tellsign.operators.joins import (
    fits_broadcast,
    with_membership_flag,
    with_size_stats,
    bloom_lookup_join,
)
from tellsign.operators.ordered import with_lag_columns
from tellsign.operators.tables import apply_to_subset, filter_not_null
from tellsign.rules import BRUTE_FORCE, IMPOSSIBLE_TRAVEL, NO_THREAT, LoginRules
from tellsign.sources.scratch import is_materialized, materialize

# Maps each lag column to its source column in the previous login.
PREVIOUS_LOGIN_COLUMNS = {
    "prev_row_id": "row_id",
    "prev_timestamp": "timestamp",
    "prev_lat": "latitude",
    "prev_lon": "longitude",
}
# Break timestamp ties by position in the collected log.
LOG_ORDER = ("row_id",)


def failures_per_ip(logins: DataFrame) -> DataFrame:
    """Return ``failure_count`` for each IP with a failed login, across all users and all time."""
    failures = filter_not_null(logins.filter(is_failure()), "ip_address")
    return failures.groupBy("ip_address").agg(F.count("*").alias("failure_count"))


def suspicious_ips(logins: DataFrame, rules: LoginRules = LoginRules()) -> DataFrame:
    """Return the IP addresses with more than ``rules.max_failures`` failed logins."""
    over_limit = F.col("failure_count") > rules.max_failures
    return failures_per_ip(logins).filter(over_limit).select("ip_address")


def mark_suspicious_ips(logins: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add a ``suspicious`` flag indicating whether the row's IP is in ``addresses``."""
    ip_lookup = addresses if is_materialized(addresses) else with_size_stats(addresses)
    return with_membership_flag(logins, ip_lookup, ["ip_address"], "suspicious")


def label_brute_force(logins: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add ``flagged_threat``, labeling every failed login from ``addresses`` as brute force."""
    label = first_matching_label(
        [(BRUTE_FORCE, is_failure() & F.col("suspicious"))], NO_THREAT
    )
    marked = mark_suspicious_ips(logins, addresses)
    return marked.withColumn("flagged_threat", label).drop("suspicious")


def detect_brute_force(
    logins: DataFrame,
    rules: LoginRules = LoginRules(),
    *,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """Flag all failures from an IP over the threshold, including those before it was exceeded.

    Args:
        addresses: The precomputed :func:`suspicious_ips` of ``logins``, if available.
    """
    if addresses is None:
        addresses = suspicious_ips(logins, rules)
    return label_brute_force(logins, addresses)


def is_successful_login() -> Column:
    """Match successful logins with a non-null ``user_id``, the input to the travel rule."""
    return is_success() & F.col("user_id").isNotNull()


def with_previous_login(
    successes: DataFrame,
    tiebreak: Sequence[ColumnOrName] = LOG_ORDER,
    **extra_columns: str,
) -> DataFrame:
    """Add the row ID, timestamp and coordinates of the same user's previous login.

    Null timestamps sort last, and logins without coordinates are not skipped.

    Args:
        extra_columns: Additional lag columns, as a mapping of output name to source column.
    """
    lag_columns = {
        name: source
        for name, source in PREVIOUS_LOGIN_COLUMNS.items()
        if source in successes.columns
    }
    order_by = [*nulls_last("timestamp"), *tiebreak]
    return with_lag_columns(
        successes, ["user_id"], order_by, lag_columns | extra_columns
    )


def with_travel_metrics(
    login_pairs: DataFrame, rules: LoginRules = LoginRules()
) -> DataFrame:
    """Add the time, distance and speed since the previous login, and an ``impossible`` flag."""
    return (
        login_pairs.withColumn(
            "time_diff_hours", elapsed_hours("prev_timestamp", "timestamp")
        )
        .withColumn(
            "distance_km", haversine_km("prev_lat", "prev_lon", "latitude", "longitude")
        )
        .withColumn(
            "travel_speed_kmh", travel_speed_kmh("distance_km", "time_diff_hours")
        )
        .withColumn("impossible", is_impossible_speed("travel_speed_kmh", rules))
    )


def compute_login_travel(
    logins: DataFrame, rules: LoginRules = LoginRules()
) -> DataFrame:
    """Compute travel metrics between each known user's consecutive successful logins."""
    return with_travel_metrics(
        with_previous_login(logins.filter(is_successful_login())), rules
    )


def label_impossible_travel(travel_df: DataFrame) -> DataFrame:
    """Add ``flagged_threat`` to logins that already have travel metrics."""
    label = first_matching_label([(IMPOSSIBLE_TRAVEL, F.col("impossible"))], NO_THREAT)
    return travel_df.withColumn("flagged_threat", label)


def detect_impossible_travel(
    logins: DataFrame,
    rules: LoginRules = LoginRules(),
    *,
    tiebreak: Sequence[ColumnOrName] = LOG_ORDER,
) -> DataFrame:
    """Flag the later of two consecutive successful logins that imply an impossible travel speed.

    A flagged login still serves as the previous login for the next one, so the legitimate user's
    next login from their own location is flagged too.
    """
    flagged = apply_to_subset(
        logins,
        is_successful_login(),
        lambda successes: label_impossible_travel(
            with_travel_metrics(with_previous_login(successes, tiebreak), rules)
        ),
        lambda others: others.withColumn("flagged_threat", F.lit(NO_THREAT)),
    )
    return flagged.select(*logins.columns, "flagged_threat")


def flag_auth_threats(
    logins: DataFrame,
    rules: LoginRules = LoginRules(),
    *,
    tiebreak: Sequence[ColumnOrName] = LOG_ORDER,
    evidence: bool = False,
    row_key: str | None = None,
) -> DataFrame:
    """Apply both rules and return every login with its ``flagged_threat``.

    The rules apply to different login statuses, so their labels cannot conflict. Only successes
    are shuffled; failures, where attack traffic is concentrated, are just looked up against the
    suspicious IPs.

    Args:
        tiebreak: The sort columns for a user's logins with the same timestamp.
        evidence: Whether to keep the distances and speeds behind the travel labels.
        row_key: A stored, unique, non-null column. If set and ``evidence`` is false, only the
            columns that the travel rule needs are shuffled, and the few flagged rows are joined
            back on this key.
    """

    def flag_travel(successes: DataFrame) -> DataFrame:
        return label_impossible_travel(
            with_travel_metrics(with_previous_login(successes, tiebreak), rules)
        )

    if evidence or row_key is None:
        flagged = apply_to_subset(
            logins,
            is_successful_login(),
            flag_travel,
            partial(detect_brute_force, rules=rules),
        )
    else:
        flagged = _look_up_threats(
            logins, flag_travel(logins.filter(is_successful_login())), rules, row_key
        )
    return flagged if evidence else flagged.select(*logins.columns, "flagged_threat")


def _look_up_threats(
    logins: DataFrame, travel_df: DataFrame, rules: LoginRules, row_key: str
) -> DataFrame:
    """Label logins by joining them to the impossible-travel flags and the suspicious IPs.

    The log is scanned separately per status only if the IP list is too large to broadcast, which
    keeps successful logins out of that join's shuffle.
    """
    travel_flags = materialize(
        travel_df.filter("impossible").select(row_key, "flagged_threat")
    )
    addresses = with_size_stats(suspicious_ips(logins, rules))

    def join_travel_flags(df: DataFrame) -> DataFrame:
        label = F.coalesce("flagged_threat", F.lit(NO_THREAT))
        return bloom_lookup_join(df, travel_flags, row_key).withColumn(
            "flagged_threat", label
        )

    flag_brute_force = partial(detect_brute_force, addresses=addresses)
    lookup_col = "flagged_threat" if fits_broadcast(addresses) else None
    return apply_to_subset(
        logins,
        is_successful_login(),
        join_travel_flags,
        flag_brute_force,
        looked_up=lookup_col,
    )
