"""Per-account behavioral baselines for distinguishing takeovers from legitimate activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.geo import is_valid_coordinate
from tellsign.functions.logic import holds
from tellsign.functions.numbers import safe_divide, sum_where
from tellsign.functions.predicates import is_failure, is_success
from tellsign.functions.times import ONE_MICROSECOND, elapsed_days
from tellsign.logins.detection import (
    is_successful_login,
    compute_login_travel,
    with_previous_login,
)
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.ordered import count_active_intervals, with_running_total
from tellsign.operators.proximity import compute_cluster_sizes
from tellsign.operators.tables import filter_not_null, record, union_all
from tellsign.rules import LoginRules
from tellsign.sources.scratch import materialize


def unfamiliar_logins(logins: DataFrame) -> DataFrame:
    """Return successful logins, after a user's first, with a country or user agent new to them."""
    successes = filter_not_null(logins.filter(is_successful_login()), "timestamp")
    features = {"new_country": "country", "new_agent": "user_agent"}
    # Numbering already co-locates a user's logins in small tasks, so they are aggregated there.
    numbered = with_running_total(
        successes,
        ["user_id"],
        ["timestamp", "row_id"],
        "place",
        F.lit(1),
        sorts=1 + len(features),
    ).withColumn("earlier_logins", F.col("place") - 1)
    login = F.struct("earlier_logins", "timestamp", "row_id", *features.values())
    feature_structs = [
        record(trait=name, seen=F.col(source)) for name, source in features.items()
    ]
    unpivoted = numbered.select(
        "user_id", login.alias("login"), F.inline(F.array(*feature_structs))
    )
    first_seen = (
        filter_not_null(unpivoted, "seen")
        .groupBy("user_id", "trait", "seen")
        .agg(F.min("login").alias("login"))
        .filter(F.col("login.earlier_logins") > 0)
        .groupBy("user_id", "login")
        .agg(*[F.bool_or(F.col("trait") == name).alias(name) for name in features])
        .select("user_id", "login.*", *features)
    )
    return first_seen.select(
        "row_id",
        "user_id",
        "timestamp",
        *features.values(),
        "earlier_logins",
        *features
    )


def detect_dormant_account_logins(
    logins: DataFrame, max_inactivity: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return successful logins to long-inactive accounts, whose owners may not be monitoring them.

    ``other_address`` and ``other_country`` flag a change from the previous successful login, and
    are false if either value is null.
    """
    successes = filter_not_null(logins.filter(is_successful_login()), "timestamp")
    login_pairs = with_previous_login(
        successes, prev_address="ip_address", prev_country="country"
    )
    return login_pairs.filter(
        F.col("timestamp") > F.col("prev_timestamp") + F.lit(max_inactivity)
    ).select(
        "row_id",
        "user_id",
        "timestamp",
        "ip_address",
        elapsed_days("prev_timestamp", "timestamp").alias("silent_days"),
        holds(F.col("ip_address") != F.col("prev_address")).alias("other_address"),
        holds(F.col("country") != F.col("prev_country")).alias("other_country"),
    )


def travel_alert_context(
    logins: DataFrame,
    rules: LoginRules = LoginRules(),
    window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Enrich each impossible-travel alert with counts of the account's surrounding activity.

    ``failures_before`` counts the account's failures in the window before the alert.
    ``earlier_from_ip`` counts all its earlier successes from the alert's IP, and ``later_from_ip``
    counts those in the window after. All counts exclude events at the alert's exact timestamp.
    """
    alert_cols = ["row_id", "user_id", "timestamp", "ip_address"]
    alerts = materialize(
        compute_login_travel(logins, rules).filter("impossible").select(*alert_cols)
    )
    events = filter_not_null(logins, "timestamp").select(*alert_cols, "login_status")

    def semi_join_alerts(df: DataFrame, *keys: str) -> DataFrame:
        return with_size_stats(
            lookup_join(
                df, with_size_stats(alerts.select(*keys).distinct()), keys, "left_semi"
            )
        )

    failures = semi_join_alerts(events.filter(is_failure()), "user_id")
    successes = semi_join_alerts(events.filter(is_success()), "user_id", "ip_address")
    event_time = F.col("timestamp")
    ip_address = F.col("ip_address")
    just_after = event_time + F.lit(ONE_MICROSECOND)
    # Per count: its events, the IP to match, and the interval of alert times an event counts for.
    count_specs = {
        "failures_before": (failures, None, just_after, just_after + F.lit(window)),
        "earlier_from_ip": (successes, ip_address, just_after, None),
        "later_from_ip": (
            successes,
            ip_address,
            event_time - F.lit(window),
            event_time,
        ),
    }
    intervals = union_all(
        df.select(
            "*",
            F.inline(F.array(record(count=name, via=ip_key, opens=start, closes=end))),
        )
        for name, (df, ip_key, start, end) in count_specs.items()
    )
    probe_keys = [
        record(count=name, via=ip_key)
        for name, (_, ip_key, _, _) in count_specs.items()
    ]
    probes = alerts.select("*", F.inline(F.array(*probe_keys)))
    event_counts = count_active_intervals(
        probes, intervals, ["user_id", "count", "via"], "events"
    )
    return event_counts.groupBy(*alert_cols).agg(
        *[
            sum_where(F.col("count") == name, "events").alias(name)
            for name in count_specs
        ]
    )


def cluster_login_locations(logins: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Cluster each user's login locations and flag the largest cluster as ``is_home``.

    A cluster is a connected component of logins, linking those at most ``radius_km`` apart.
    """
    located = logins.filter(
        is_successful_login() & is_valid_coordinate("latitude", "longitude")
    )
    clusters = compute_cluster_sizes(located, "user_id", "row_id", radius_km)
    # Clusters are more than the radius apart, which bounds the size of each user's partition.
    user_window = Window.partitionBy("user_id")
    return clusters.select(
        "user_id",
        F.col("first_id").alias("first_row_id"),
        F.col("count").alias("login_count"),
        safe_divide("count", F.sum("count").over(user_window)).alias("login_share"),
        (
            F.row_number().over(user_window.orderBy(F.desc("count"), "first_id")) == 1
        ).alias("is_home"),
    )
