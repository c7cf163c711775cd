"""Entry points that run a streaming job over an input table and return its final output.

By default the table is replayed in a few micro-batches. If ``every`` is set to a trigger interval,
such as ``"1 minute"``, the job instead monitors the table's directory continuously. In both modes,
rerunning with the same output directory resumes from the checkpoint. For any other source, call
``start`` on the job directly.

Late rows are never dropped unless the job is given a ``horizon`` after which its state may expire.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.functions.times import timestamp_ntz_literal
from tellsign.insiders.change_points import count_transfer_occurrences, usual_sizes
from tellsign.insiders.detection import transfer_baselines
from tellsign.operators.tables import Transform, union_all
from tellsign.rules import Limits
from tellsign.sources import files
from tellsign.sources.parquet import read_tables, write_table
from tellsign.sources.replay import (
    prepare_stream_directory,
    replay_table,
    read_directory_stream,
)
from tellsign.sources.scratch import resolve_output_path
from tellsign.streaming.change_points import ChangePointAlerts
from tellsign.streaming.customers import LiveAccounts
from tellsign.streaming.expiring import (
    ExpiringBreaches,
    ExpiringTravel,
    ExpiringWindows,
    FailureEpisodes,
)
from tellsign.streaming.insiders import AccessIngest, DataLossAlerts, WorkingSessions
from tellsign.streaming.job import StreamJob
from tellsign.streaming.logins import (
    BreachAlerts,
    BruteForceWindows,
    FailureWatchlist,
    LoginDeduplication,
    TravelAlerts,
)
from tellsign.streaming.sprays import SprayWaves

BASELINE_END = date(2025, 10, 1)


def stream_login_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate redelivered logins so that they do not inflate failure counts."""
    job = LoginDeduplication(
        spark, resolve_output_path(spark, output_dir, "live_clean_logins")
    )
    _run_stream(job, data_dir, "auth_logs", every)
    return job.logins()


def stream_ip_failure_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    limits: Limits = Limits(),
    horizon: timedelta | None = None,
) -> DataFrame:
    """Maintain a watchlist of IP addresses that exceed the failure threshold."""
    output_path = resolve_output_path(spark, output_dir, "live_watchlist")
    if horizon is None:
        job = FailureWatchlist(spark, output_path, limits.logins)
    else:
        job = FailureEpisodes(spark, output_path, horizon, limits.logins)
    _run_stream(job, data_dir, "auth_logs", every)
    return job.addresses()


def stream_brute_force_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    limits: Limits = Limits(),
    horizon: timedelta | None = None,
) -> DataFrame:
    """Alert on IP addresses that exceed the failure threshold in a five-minute sliding window."""
    output_path = resolve_output_path(spark, output_dir, "live_brute_force")
    if horizon is None:
        job = BruteForceWindows(spark, output_path, limits.logins)
    else:
        job = ExpiringWindows(spark, output_path, horizon, limits.logins)
    _run_stream(job, data_dir, "auth_logs", every)
    return job.alerts()


def stream_impossible_travel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    limits: Limits = Limits(),
    horizon: timedelta | None = None,
) -> DataFrame:
    """Alert on impossible travel, correcting the alerts when late logins arrive."""
    output_path = resolve_output_path(spark, output_dir, "live_travel")
    if horizon is None:
        job = TravelAlerts(spark, output_path, limits.logins)
    else:
        job = ExpiringTravel(spark, output_path, horizon, limits.logins)
    _run_stream(job, data_dir, "auth_logs", every)
    return job.alerts()


def stream_breach_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    limits: Limits = Limits(),
    horizon: timedelta | None = None,
) -> DataFrame:
    """List accounts to reset after a successful login from an IP over the failure threshold."""
    output_path = resolve_output_path(spark, output_dir, "live_breaches")
    if horizon is None:
        job = BreachAlerts(spark, output_path, limits.logins)
    else:
        job = ExpiringBreaches(spark, output_path, horizon, limits.logins)
    _run_stream(job, data_dir, "auth_logs", every)
    return job.alerts()


def stream_password_sprays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Detect password sprays in both login sources, retracting waves invalidated by late data."""
    job = SprayWaves(
        spark, resolve_output_path(spark, output_dir, "live_sprays"), limits.logins
    )
    streams = [
        _read_source_stream(job, data_dir, table, every)
        for table in ("auth_logs", "portal_logins")
    ]
    job.start(union_all(streams), every).awaitTermination()
    return job.waves()


def stream_access_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming access-log lines into a typed table, quarantining malformed lines."""
    job = AccessIngest(spark, resolve_output_path(spark, output_dir, "live_accesses"))
    _run_stream(job, data_dir, "csv_lines", every)
    return job.lines()


def stream_insider_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    since: date = BASELINE_END,
    limits: Limits = Limits(),
) -> DataFrame:
    """Check incoming transfers against shift hours and baselines from data before ``since``."""
    accesses, roster = read_tables(spark, data_dir, "access_logs", "hr_roster")
    output_path = resolve_output_path(spark, output_dir, "live_data_loss")
    baselines = _load_or_compute_baselines(
        output_path, accesses, since, transfer_baselines
    )
    job = DataLossAlerts(spark, output_path, roster, baselines, limits.insiders)
    _run_stream(job, data_dir, "access_logs", every)
    return job.alerts()


def stream_transfer_change_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    since: date = BASELINE_END,
) -> DataFrame:
    """Alert on a sustained rise in an employee's transfer sizes over the pre-``since`` baseline."""
    (accesses,) = read_tables(spark, data_dir, "access_logs")
    output_path = resolve_output_path(spark, output_dir, "live_shifts")
    baselines = _load_or_compute_baselines(
        output_path, count_transfer_occurrences(accesses), since, usual_sizes
    )
    job = ChangePointAlerts(spark, output_path, baselines)
    _run_stream(job, data_dir, "access_logs", every)
    return job.shifts()


def stream_access_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Sessionize each employee's accesses and sum the bytes transferred per session."""
    output_path = resolve_output_path(spark, output_dir, "live_sessions")
    job = WorkingSessions(spark, output_path, limits.insiders)
    _run_stream(job, data_dir, "access_logs", every)
    return job.sessions()


def stream_rfm_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each account's RFM metrics from the ledger."""
    job = LiveAccounts(spark, resolve_output_path(spark, output_dir, "live_accounts"))
    _run_stream(job, data_dir, "transaction_history", every)
    return job.accounts(*read_tables(spark, data_dir, "customer_profiles"))


def _load_or_compute_baselines(
    output_path: str, log: DataFrame, since: date, measure: Transform
) -> DataFrame:
    """Load a job's baselines, computing them from rows before ``since`` on the first run."""
    spark = log.sparkSession
    baselines_path = f"{output_path}/baselines"
    if not files.exists(spark, f"{baselines_path}/_SUCCESS"):
        write_table(
            measure(log.filter(F.col("timestamp") < timestamp_ntz_literal(since))),
            baselines_path,
        )
    return spark.read.parquet(baselines_path)


def _run_stream(job: StreamJob, data_dir: str, table: str, every: str | None) -> None:
    job.start(
        _read_source_stream(job, data_dir, table, every), every
    ).awaitTermination()


def _read_source_stream(
    job: StreamJob, data_dir: str, table: str, every: str | None
) -> DataFrame:
    spark = job.spark
    landing_dir = f"{job.path}/landing/{table}"
    if every is None:
        return replay_table(spark, data_dir, table, landing_dir)
    return read_directory_stream(
        spark, prepare_stream_directory(spark, data_dir, table, landing_dir), table
    )
