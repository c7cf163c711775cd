"""Jobs that analyze the authentication logs."""

from pyspark.sql import DataFrame, SparkSession

from tellsign.logins import (
    detection,
    evaluation,
    failures,
    geoip,
    habits,
    networks,
    reports,
)
from tellsign.logins.beats import detect_periodic_sources
from tellsign.logins.expiry import StateExpiryBacktest, compute_lag_quantiles
from tellsign.logins.lookalikes import find_lookalike_targets
from tellsign.logins.rhythms import estimate_login_periods
from tellsign.logins.sprays import detect_spray_waves
from tellsign.logins.triage import CaseQueue
from tellsign.operators.tables import union_all
from tellsign.rules import Limits
from tellsign.sources.parquet import read_table, read_tables, write_table
from tellsign.sources.scratch import resolve_output_path


def ip_failure_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Count failures, successes and targeted users per IP and write a suspicious-IP watchlist."""
    evidence = failures.failure_evidence(
        read_table(spark, data_dir, "auth_logs"), limits.logins
    )
    output_path = resolve_output_path(spark, output_dir, "ip_failures")
    saved_evidence = write_table(evidence, f"{output_path}/evidence")
    write_table(saved_evidence.filter("suspicious"), f"{output_path}/watchlist")
    return saved_evidence


def login_hops(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute distance, time and speed between each user's consecutive successful logins."""
    return detection.compute_login_travel(
        read_table(spark, data_dir, "auth_logs"), limits.logins
    ).select(
        "row_id",
        "user_id",
        "timestamp",
        "prev_row_id",
        "prev_timestamp",
        "time_diff_hours",
        "distance_km",
        "travel_speed_kmh",
        "impossible",
    )


def rolling_brute_force(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each failed login with its IP's failure count over a rolling five-minute window."""
    rolling_counts = failures.rolling_failures(
        read_table(spark, data_dir, "auth_logs"), limits.logins
    )
    return rolling_counts.withColumnRenamed("recent_failures", "failures_5m")


def failure_bursts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return one row per brute-force or credential-stuffing burst."""
    return failures.failure_bursts(
        read_table(spark, data_dir, "auth_logs"), limits.logins
    )


def distributed_attack_targets(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find accounts attacked from many IPs on one day, which a per-IP threshold misses."""
    logins = read_table(spark, data_dir, "auth_logs")
    return failures.distributed_attack_targets(logins, limits.logins)


def success_after_failures(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find likely account takeovers: successful logins right after a burst of failures."""
    return failures.success_after_failures(
        read_table(spark, data_dir, "auth_logs"), limits.logins
    )


def password_spray_waves(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Detect password spray waves across the main and portal logs.

    In a wave, many IPs each try a few accounts once.
    """
    login_tables = read_tables(spark, data_dir, "auth_logs", "portal_logins")
    return detect_spray_waves(union_all(login_tables), limits.logins)


def cross_entrance_failures(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find IPs that exceed the failure threshold only when portal logins are included."""
    main_logins, portal_logins = read_tables(
        spark, data_dir, "auth_logs", "portal_logins"
    )
    return failures.failures_across_entrances(main_logins, portal_logins, limits.logins)


def geoip_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geolocate each login by IP address, and write the enriched log and a match report."""
    enriched_logins = geoip.geolocate_logins(
        *read_tables(spark, data_dir, "auth_logs", "geoip_blocks")
    )
    output_path = resolve_output_path(spark, output_dir, "geoip")
    saved_logins = write_table(enriched_logins, f"{output_path}/logins")
    write_table(geoip.match_report(saved_logins), f"{output_path}/match_report")
    return saved_logins.select("row_id", "ip_address", *geoip.GEO_COLUMNS)


def geoip_impossible_travel(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Detect impossible travel using GeoIP locations."""
    return geoip.impossible_travel_by_address(
        *read_tables(spark, data_dir, "auth_logs", "geoip_blocks"), limits.logins
    )


def unfamiliar_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins from a country or device that the account has not used before."""
    return habits.unfamiliar_logins(read_table(spark, data_dir, "auth_logs"))


def dormant_account_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins after more than 30 inactive days, flagging IP or country changes."""
    return habits.detect_dormant_account_logins(
        read_table(spark, data_dir, "auth_logs")
    )


def travel_alert_context(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Enrich each impossible-travel alert with the account's activity before and after it."""
    return habits.travel_alert_context(
        read_table(spark, data_dir, "auth_logs"), limits.logins
    )


def user_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each user's login locations and identify their home area."""
    return habits.cluster_login_locations(read_table(spark, data_dir, "auth_logs"))


def login_threat_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Write traffic, threats and affected users by day and country, with subtotals."""
    flagged_logins = detection.flag_auth_threats(
        read_table(spark, data_dir, "auth_logs"), limits.logins
    )
    output_path = resolve_output_path(spark, output_dir, "login_threat_dashboard")
    return write_table(reports.threat_dashboard(flagged_logins), output_path)


def approx_login_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and IPs per day and over the trailing 30 days."""
    return reports.approximate_reach(read_table(spark, data_dir, "auth_logs"))


def approx_heavy_failure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs with at least 0.1% of all failures, and their approximate counts."""
    return reports.failure_heavy_hitters(read_table(spark, data_dir, "auth_logs"))


def login_rule_backtest(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute precision and recall of the login rules against analyst labels."""
    logins, labels = read_tables(spark, data_dir, "auth_logs", "login_labels")
    return evaluation.backtest(logins, labels, limits.logins)


def login_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and confirmed threats for a range of failure and speed thresholds."""
    return evaluation.threshold_sweep(
        *read_tables(spark, data_dir, "auth_logs", "login_labels")
    )


def drill_log_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the login log with labelled simulated attacks appended, for backtesting."""
    combined = evaluation.append_simulated_attacks(
        *read_tables(spark, data_dir, "auth_logs", "drill_logins")
    )
    return write_table(
        combined, resolve_output_path(spark, output_dir, "logins_with_drills")
    )


def drill_detection(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Report which simulated attacks the rules detect when they are injected into the real log."""
    logins, simulated_logins = read_tables(spark, data_dir, "auth_logs", "drill_logins")
    return evaluation.evaluate_simulated_attacks(
        logins, simulated_logins, limits.logins
    )


def botnet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacking IPs into campaigns: connected components linked by shared target accounts."""
    return networks.detect_botnet_campaigns(read_table(spark, data_dir, "auth_logs"))


def compromise_spread(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute each account's graph distance from an account accessed by a brute-force IP."""
    return networks.compromise_spread(
        read_table(spark, data_dir, "auth_logs"), limits.logins
    )


def login_risk_propagation(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Score users and IPs by propagating risk from brute-force IPs through the login graph."""
    return networks.risk_scores(read_table(spark, data_dir, "auth_logs"), limits.logins)


def dense_attack_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-core numbers to separate dense botnet cores from peripheral failures."""
    return networks.compute_attack_core_numbers(
        read_table(spark, data_dir, "auth_logs")
    )


def periodic_login_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each high-volume IP's login period and flag those regular enough to be scripted."""
    return estimate_login_periods(read_table(spark, data_dir, "auth_logs"))


def hidden_login_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each high-volume IP's login period, even when other traffic masks it.

    Uses both the main and portal logs.
    """
    return detect_periodic_sources(
        union_all(read_tables(spark, data_dir, "auth_logs", "portal_logins"))
    )


def lookalike_user_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match user IDs that have only failed logins to real accounts at edit distance 1.

    Uses both the main and portal logs.
    """
    return find_lookalike_targets(
        union_all(read_tables(spark, data_dir, "auth_logs", "portal_logins"))
    )


def takeover_case_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Group alerts from all detectors into cases and publish a ranked queue with its evidence."""
    queue = CaseQueue(spark, resolve_output_path(spark, output_dir, "takeover_cases"))
    return queue.cases(
        queue.publish(read_table(spark, data_dir, "auth_logs"), limits.logins)
    )


def state_expiry_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return the streaming alerts that state expiry would drop or add, and write their counts."""
    logins, arrivals = read_tables(spark, data_dir, "auth_logs", "login_arrivals")
    lag_quantiles = compute_lag_quantiles(read_table(spark, data_dir, "feed_receipts"))
    backtest = StateExpiryBacktest(logins, arrivals, lag_quantiles, limits.logins)
    output_path = resolve_output_path(spark, output_dir, "state_expiry")
    changes = write_table(backtest.changes(), f"{output_path}/changes")
    write_table(backtest.report(changes), f"{output_path}/report")
    return changes
