"""Insider threat detection jobs over the access log and the HR roster."""

from pyspark.sql import DataFrame, SparkSession

from tellsign.insiders import access, baselines, detection, drills, reports
from tellsign.insiders.change_points import detect_upward_shifts
from tellsign.insiders.sequences import mine_exfiltration_patterns
from tellsign.insiders.triage import TheftQueue
from tellsign.rules import Limits
from tellsign.sources.parquet import read_table, read_tables, write_table
from tellsign.sources.scratch import resolve_output_path

_STAFF = ("access_logs", "hr_roster")


def transfer_baselines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each employee's exact median and MAD of transfer sizes."""
    baselines_df = detection.transfer_baselines(
        read_table(spark, data_dir, "access_logs")
    )
    return write_table(
        baselines_df, resolve_output_path(spark, output_dir, "transfer_baselines")
    )


def approx_transfer_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's approximate median and MAD of transfer sizes."""
    return baselines.compute_approximate_baselines(
        read_table(spark, data_dir, "access_logs")
    )


def depoisoned_baselines(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute each employee's baseline, iteratively removing outliers until none remain."""
    accesses = read_table(spark, data_dir, "access_logs")
    return baselines.depoisoned_baselines(accesses, limits.insiders)


def transfer_scores(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each transfer with the employee's baseline and its robust z-score."""
    transfers = detection.filter_valid_transfers(
        read_table(spark, data_dir, "access_logs")
    )
    baselines_df = detection.transfer_baselines(transfers)
    return detection.score_transfers(transfers, baselines_df, limits.insiders)


def classic_versus_robust_outliers(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compare mean-based and median-based z-scores for large transfers flagged by either."""
    accesses = read_table(spark, data_dir, "access_logs")
    return baselines.compare_z_score_methods(accesses, limits.insiders)


def peer_baseline_outliers(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Detect outlier transfers against the baseline of peers in the same department and role."""
    return baselines.detect_peer_outliers(
        *read_tables(spark, data_dir, *_STAFF), limits.insiders
    )


def trailing_baseline_outliers(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Detect outlier transfers against the employee's trailing 90-day baseline."""
    accesses = read_table(spark, data_dir, "access_logs")
    return baselines.detect_trailing_outliers(accesses, limits.insiders)


def cumulative_leak_windows(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Detect rolling 7-day windows where an employee's small transfers total a massive volume."""
    accesses = read_table(spark, data_dir, "access_logs")
    return baselines.detect_cumulative_leaks(accesses, limits.insiders)


def out_of_scope_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect employees who access systems outside their department's scope."""
    return access.detect_out_of_scope_access(
        *read_tables(spark, data_dir, *_STAFF, "department_scope")
    )


def contextual_exfiltration(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Detect massive transfers outside the employee's shift or department scope."""
    return access.detect_contextual_exfiltration(
        *read_tables(spark, data_dir, *_STAFF, "department_scope"), limits.insiders
    )


def roster_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the access log with the HR roster to find unknown, unused and dormant IDs."""
    return access.reconcile_roster(*read_tables(spark, data_dir, *_STAFF))


def insider_cases(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Group each employee's flagged transfers into investigation cases."""
    alerts = detection.insider_alerts(
        *read_tables(spark, data_dir, *_STAFF), limits.insiders
    )
    return reports.build_investigation_cases(alerts)


def employee_risk_ranking(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the top ten employees in each department by flagged bytes."""
    alerts = detection.insider_alerts(
        *read_tables(spark, data_dir, *_STAFF), limits.insiders
    )
    return reports.rank_employees_by_risk(alerts)


def insider_threat_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Write a rollup of accesses, threats and flagged bytes by department, system and month."""
    accesses, roster = read_tables(spark, data_dir, *_STAFF)
    flagged = detection.flag_insider_threats(accesses, roster, limits.insiders)
    path = resolve_output_path(spark, output_dir, "insider_threat_dashboard")
    return write_table(reports.build_threat_dashboard(flagged), path)


def insider_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slow-leak alert volume over a grid of z-score and minimum size thresholds."""
    return reports.sweep_thresholds(read_table(spark, data_dir, "access_logs"))


def insider_drill_coverage(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Check whether the rules detect a simulated midnight export or slow leak by each employee."""
    return drills.simulate_detection_coverage(
        *read_tables(spark, data_dir, *_STAFF), limits.insiders
    )


def approx_traffic_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate size percentiles per system and action."""
    return reports.compute_size_percentiles(read_table(spark, data_dir, "access_logs"))


def transfer_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the start and duration of upward shifts in each employee's transfer sizes.

    A shift is detected even if the higher level has become the employee's median.
    """
    return detect_upward_shifts(read_table(spark, data_dir, "access_logs"))


def exfiltration_sequences(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Mine frequent sequential patterns in massive sessions and count other matching sessions."""
    return mine_exfiltration_patterns(
        read_table(spark, data_dir, "access_logs"), limits.insiders
    )


def insider_case_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Run five exfiltration detectors and publish a single ranked case queue with evidence."""
    queue = TheftQueue(spark, resolve_output_path(spark, output_dir, "theft_cases"))
    tables = read_tables(spark, data_dir, *_STAFF, "department_scope")
    return queue.cases(queue.publish(*tables, limits.insiders))
