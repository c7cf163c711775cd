"""Individual steps of the three analyses, each run in isolation over full tables.

Use these to debug a result by inspecting the intermediate output of each stage: which rows passed
a filter, which columns a join added, which value a rule evaluated, and whether it matched.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tellsign.customers import segments
from tellsign.customers.value import sort_chronological
from tellsign.functions import predicates
from tellsign.functions.robust import guard_mad
from tellsign.functions.text import parse_or_fail
from tellsign.functions.times import add_days
from tellsign.insiders import detection as insiders
from tellsign.logins import detection as logins
from tellsign.logins.evaluation import append_simulated_attacks
from tellsign.logins.reports import sort_user_timeline
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.quantiles import quantiles
from tellsign.operators.tables import apply_to_subset, label_summary
from tellsign.rules import Limits
from tellsign.sources.csv import read_csv_source, csv_sink, repartition_large_files
from tellsign.sources.parquet import (
    read_table,
    read_tables,
    get_table_path,
    with_source_row_id,
)
from tellsign.sources.scratch import resolve_output_path

_STAFF = ("access_logs", "hr_roster")
_CUSTOMERS = ("transaction_history", "customer_profiles")
_STANDING = ("lifetime_value_myr", "cutoff_myr", "recency_days")


# File I/O


def exported_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger as CSV and read it back."""
    path = resolve_output_path(spark, output_dir, "transaction_history")
    return repartition_large_files(csv_sink(_read_ledger(spark, data_dir), path), path)


def rescanned_accesses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the access log as the insider analysis reads it after a CSV round trip."""
    accesses = _read_access_logs(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "access_logs")
    csv_sink(accesses, path)
    return read_csv_source(spark, path, accesses.schema)


def login_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login's timestamp as a string and as a parsed value. Fails on invalid input."""
    auth_logs = spark.read.parquet(get_table_path(data_dir, "auth_logs"))
    raw_timestamps = auth_logs.select(
        "row_id", F.col("timestamp").cast("string").alias("text")
    )
    return raw_timestamps.withColumn(
        "timestamp", parse_or_fail("text", TimestampNTZType(), "timestamp")
    )


# Account takeover


def failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed logins that the brute-force rule counts."""
    return _logins(spark, data_dir).filter(predicates.is_failure())


def failures_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed logins per IP address."""
    return logins.failures_per_ip(_logins(spark, data_dir))


def suspicious_ips(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the IP addresses that exceed the failure threshold."""
    return logins.suspicious_ips(_logins(spark, data_dir), limits.logins)


def logins_marked_suspicious(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Flag logins from suspicious IP addresses, regardless of login status."""
    auth_logs = _logins(spark, data_dir).select("row_id", "ip_address", "login_status")
    return logins.mark_suspicious_ips(
        auth_logs, logins.suspicious_ips(auth_logs, limits.logins)
    )


def previous_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each successful login, return the ID, timestamp and location of the previous one."""
    return _select_hop_columns(
        spark, data_dir, "user_id", *logins.PREVIOUS_LOGIN_COLUMNS
    )


def hop_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours elapsed since the previous successful login."""
    return _select_hop_columns(
        spark, data_dir, "prev_timestamp", "timestamp", "time_diff_hours"
    )


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from the previous successful login."""
    return _select_hop_columns(
        spark, data_dir, "prev_lat", "prev_lon", "latitude", "longitude", "distance_km"
    )


def hop_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the implied travel speed from the previous successful login."""
    return _select_hop_columns(
        spark, data_dir, "distance_km", "time_diff_hours", "travel_speed_kmh"
    )


def speed_verdicts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Flag logins whose implied travel speed exceeds the impossible-travel threshold."""
    return _select_hop_columns(
        spark, data_dir, "travel_speed_kmh", "impossible", limits=limits
    )


def brute_force_flags(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Apply only the brute-force rule to the auth log."""
    return logins.detect_brute_force(_logins(spark, data_dir), limits.logins)


def travel_flags(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Apply only the impossible-travel rule to the auth log."""
    return logins.detect_impossible_travel(_logins(spark, data_dir), limits.logins)


def flagged_logins(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Apply both login rules to the auth log."""
    return logins.flag_auth_threats(_logins(spark, data_dir), limits.logins)


def login_label_counts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Count logins per threat label, in descending order of count."""
    return label_summary(flagged_logins(spark, data_dir, limits), "flagged_threat")


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the auth log by user and timestamp."""
    return sort_user_timeline(_logins(spark, data_dir))


def logins_with_drills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the labelled simulated attacks to the auth log."""
    return append_simulated_attacks(
        *read_tables(spark, data_dir, "auth_logs", "drill_logins")
    )


# Insider threats


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the access log to downloads and exports."""
    return _read_access_logs(spark, data_dir).filter(predicates.is_transfer())


def access_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the hour of day to each access, without time zone conversion."""
    return _read_access_logs(spark, data_dir).withColumn(
        "hour_of_day", F.hour("timestamp")
    )


def enriched_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each access with the employee's HR roster columns."""
    return insiders.enrich_with_roster(*read_tables(spark, data_dir, *_STAFF))


def shift_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accesses outside the employee's shift hours."""
    hour_cols = ("hour_of_day", "shift_start_hour", "shift_end_hour")
    is_out_of_hours = predicates.is_out_of_hours(*hour_cols).alias("out_of_hours")
    return enriched_accesses(spark, data_dir).select(
        "timestamp", "employee_id", *hour_cols, is_out_of_hours
    )


def size_verdicts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Flag accesses that exceed the massive-transfer threshold."""
    is_massive = predicates.is_massive_transfer(
        "action", insiders.SIZE_COLUMN, limits.insiders
    )
    return _read_access_logs(spark, data_dir).withColumn("massive", is_massive)


def median_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's median transfer size."""
    valid_transfers = insiders.filter_valid_transfers(
        _read_access_logs(spark, data_dir)
    )
    medians = quantiles(valid_transfers, ["employee_id"], insiders.SIZE_COLUMN, [0.5])
    return medians.select("employee_id", F.col("quantile").alias("median_bytes"))


def size_mads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's median absolute deviation (MAD) of transfer sizes."""
    return insiders.transfer_baselines(_read_access_logs(spark, data_dir)).select(
        "employee_id", "mad_bytes"
    )


def guarded_mads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's MAD and the zero-guarded value used as the z-score denominator."""
    return size_mads(spark, data_dir).withColumn(
        "guarded_mad_bytes", guard_mad("mad_bytes")
    )


def transfers_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transfer to all of the employee's baseline statistics."""
    valid_transfers = insiders.filter_valid_transfers(
        _read_access_logs(spark, data_dir)
    )
    return lookup_join(
        valid_transfers,
        with_size_stats(insiders.transfer_baselines(valid_transfers)),
        ["employee_id"],
    )


def size_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer's absolute deviation from the employee's median size."""
    return _select_score_columns(spark, data_dir, "median_bytes", "abs_deviation")


def size_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer's robust z-score."""
    return _select_score_columns(
        spark, data_dir, "median_bytes", "mad_bytes", "robust_z_score"
    )


def outlier_verdicts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Flag transfers that are volume outliers."""
    return _select_score_columns(
        spark, data_dir, "robust_z_score", "is_outlier", limits=limits
    )


def accesses_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full access log with a robust z-score that is null for non-transfer rows."""
    accesses = _read_access_logs(spark, data_dir)
    scored = apply_to_subset(
        accesses,
        predicates.is_transfer(),
        lambda df: insiders.score_transfers(df, insiders.transfer_baselines(df)),
    )
    return scored.select(*accesses.columns, "robust_z_score")


def exfiltration_flags(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Apply only the off-hours exfiltration rule to the access log."""
    accesses, roster = read_tables(spark, data_dir, *_STAFF)
    return insiders.detect_offhours_exfiltration(accesses, roster, limits.insiders)


def slow_leak_flags(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Apply only the slow-leak rule to the access log."""
    return insiders.detect_slow_leak(
        _read_access_logs(spark, data_dir), limits.insiders
    )


def flagged_accesses(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Apply both insider-threat rules to the access log."""
    return insiders.flag_insider_threats(
        *read_tables(spark, data_dir, *_STAFF), limits.insiders
    )


# Customer segments


def chronological_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the ledger by timestamp."""
    return sort_chronological(
        with_source_row_id(_read_ledger(spark, data_dir), "origin"), ["origin"]
    )


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference timestamp for recency and account age."""
    return segments.analysis_date(
        _read_ledger(spark, data_dir).withColumnRenamed("timestamp", "last_transaction")
    )


def account_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since each account's last transaction."""
    return _accounts(spark, data_dir, "recency_days")


def account_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's transaction count."""
    return _accounts(spark, data_dir, "frequency_count")


def account_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's total transaction amount."""
    return _accounts(spark, data_dir, "lifetime_value_myr")


def account_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's average transaction value."""
    return _accounts(spark, data_dir, "avg_transaction_value")


def account_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's recency, frequency and monetary (RFM) reporting columns."""
    return _accounts(spark, data_dir, *segments.RFM_COLUMNS)


def churn_deadlines(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the timestamp at which each account churns if it has no further transactions."""
    churns_at = add_days("last_transaction", limits.segments.churn_days + 1).alias(
        "churns_at"
    )
    return _accounts(spark, data_dir, "last_transaction", churns_at)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer master table before segmentation."""
    return segments.compute_rfm_metrics(*read_tables(spark, data_dir, *_CUSTOMERS))


def profiled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's RFM metrics joined to its customer profile."""
    return rfm_metrics(spark, data_dir).drop(
        "account_age_days", "avg_transaction_value"
    )


def account_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's age in whole days since onboarding."""
    return rfm_metrics(spark, data_dir).select(
        "account_id", "onboarding_date", "account_age_days"
    )


def top_spender_cutoff(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute the lifetime value above which an account is a top spender."""
    accounts = segments.compute_account_rfm(_read_ledger(spark, data_dir))
    return segments.compute_value_cutoff(accounts, limits.segments.top_quantile)


def accounts_with_yardsticks(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each account with the global analysis date and top-spender cutoff."""
    return _select_account_columns(
        spark, data_dir, limits, "lifetime_value_myr", "analysis_date", "cutoff_myr"
    )


def champion_verdicts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Flag accounts that match the champion rule, even if another rule takes precedence."""
    is_champion = predicates.is_champion(*_STANDING, limits.segments)
    return _select_account_columns(
        spark, data_dir, limits, is_champion.alias("champion")
    )


def at_risk_verdicts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Flag top spenders at risk of churning."""
    is_at_risk_vip = predicates.is_at_risk_vip(*_STANDING, limits.segments)
    return _select_account_columns(
        spark, data_dir, limits, is_at_risk_vip.alias("at_risk_vip")
    )


def churn_verdicts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Flag accounts that have churned."""
    is_churned = predicates.is_churned("recency_days", limits.segments)
    return _accounts(spark, data_dir, is_churned.alias("churned"))


def newcomer_verdicts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Flag accounts that are new and active."""
    is_new_active = predicates.is_new_active(
        "account_age_days", "recency_days", limits.segments
    )
    return rfm_metrics(spark, data_dir).select(
        "account_id", is_new_active.alias("new_active")
    )


def segment_labels(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each account's highest-priority matching segment."""
    return _select_account_columns(spark, data_dir, limits, "customer_segment")


def customer_master(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each account's metrics, profile and segment."""
    return segments.segment_customers(
        *read_tables(spark, data_dir, *_CUSTOMERS), limits.segments
    )


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "auth_logs")


def _read_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_logs")


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_history")


def _select_hop_columns(
    spark: SparkSession, data_dir: str, *columns: str, limits: Limits = Limits()
) -> DataFrame:
    return logins.compute_login_travel(_logins(spark, data_dir), limits.logins).select(
        "row_id", *columns
    )


def _select_score_columns(
    spark: SparkSession, data_dir: str, *columns: str, limits: Limits = Limits()
) -> DataFrame:
    valid_transfers = insiders.filter_valid_transfers(
        _read_access_logs(spark, data_dir)
    )
    scored = insiders.score_transfers(
        valid_transfers, insiders.transfer_baselines(valid_transfers), limits.insiders
    )
    return scored.select("timestamp", "employee_id", insiders.SIZE_COLUMN, *columns)


def _accounts(spark: SparkSession, data_dir: str, *columns: Column | str) -> DataFrame:
    return segments.compute_account_rfm(_read_ledger(spark, data_dir)).select(
        "account_id", *columns
    )


def _select_account_columns(
    spark: SparkSession, data_dir: str, limits: Limits, *columns: Column | str
) -> DataFrame:
    ledger, profiles = read_tables(spark, data_dir, *_CUSTOMERS)
    segmented = segments.segment_customers(
        ledger, profiles, limits.segments, evidence=True
    )
    return segmented.select("account_id", *columns)
