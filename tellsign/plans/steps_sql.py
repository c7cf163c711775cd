"""DuckDB reference queries for the expected results of :mod:`tellsign.plans.steps`."""

from tellsign.plans import exports_sql, insiders_sql, logins_sql
from tellsign.plans import shared_sql as sql


def _select_from_hops(columns: str) -> str:
    return f"SELECT row_id, {columns} FROM {sql.hops()} WHERE entry"


def _select_from_logins(label_expr: str) -> str:
    columns = f"row_id, {sql.LOGIN_FIELDS}, {label_expr} AS flagged_threat"
    return f"SELECT {columns} FROM {sql.flagged_logins()}"


def _select_from_accesses(columns: str) -> str:
    return f"SELECT {sql.ACCESS_FIELDS}, {columns} FROM {sql.flagged_accesses()}"


def _select_from_baselines(columns: str) -> str:
    return f"SELECT employee_id, {columns} FROM ({insiders_sql.TRANSFER_BASELINES})"


def _select_from_scores(columns: str) -> str:
    transfer_columns = "timestamp, employee_id, bytes_transferred"
    return f"SELECT {transfer_columns}, {columns} FROM ({insiders_sql.TRANSFER_SCORES})"


def _select_from_accounts(columns: str) -> str:
    return f"SELECT account_id, {columns} FROM {sql.accounts()}"


EXPORTED_LEDGER = f"SELECT * FROM {sql.as_read_from_csv('transaction_history')}"
RESCANNED_ACCESSES = f"SELECT * FROM {sql.as_read_from_csv('access_logs')}"
LOGIN_TIMES = "SELECT row_id, timestamp::VARCHAR AS text, timestamp FROM auth_logs"

FAILED_LOGINS = "SELECT * FROM auth_logs WHERE login_status = 'Failed'"
FAILURES_PER_IP = (
    f"SELECT ip_address, count(*) AS failure_count FROM {sql.FAILURES} GROUP BY ALL"
)
SUSPICIOUS_IPS = f"SELECT * FROM {sql.SUSPICIOUS_IP_SUBQUERY}"
LOGINS_MARKED_SUSPICIOUS = f"""
SELECT row_id, ip_address, login_status,
    coalesce(ip_address IN {sql.SUSPICIOUS_IP_SUBQUERY}, false) AS suspicious
FROM auth_logs
"""
PREVIOUS_LOGINS = _select_from_hops(
    "user_id, prev_row_id, prev_timestamp, prev_lat, prev_lon"
)
HOP_HOURS = _select_from_hops("prev_timestamp, timestamp, time_diff_hours")
HOP_DISTANCES = _select_from_hops(
    "prev_lat, prev_lon, latitude, longitude, distance_km"
)
HOP_SPEEDS = _select_from_hops("distance_km, time_diff_hours, travel_speed_kmh")
SPEED_VERDICTS = _select_from_hops("travel_speed_kmh, impossible")
BRUTE_FORCE_FLAGS = _select_from_logins(
    "CASE WHEN address_failures > 15 THEN 'Brute Force' ELSE 'None' END"
)
TRAVEL_FLAGS = _select_from_logins(
    "CASE WHEN impossible THEN 'Impossible Travel' ELSE 'None' END"
)
FLAGGED_LOGINS = _select_from_logins("flagged_threat")
LOGIN_LABEL_COUNTS = f"SELECT flagged_threat AS label, count(*) AS row_count FROM ({FLAGGED_LOGINS}) GROUP BY ALL"
USER_TIMELINE = exports_sql.USER_TIMELINE_EXPORT
LOGINS_WITH_DRILLS = logins_sql.DRILL_LOG_APPEND

TRANSFERS = "SELECT * FROM access_logs WHERE action IN ('Download', 'Export')"
ACCESS_HOURS = _select_from_accesses("hour_of_day")
ENRICHED_ACCESSES = _select_from_accesses(f"{sql.ROSTER_FIELDS}, hour_of_day")
SHIFT_VERDICTS = f"""
SELECT timestamp, employee_id, hour_of_day, shift_start_hour, shift_end_hour, out_of_hours
FROM {sql.flagged_accesses()}
"""
SIZE_VERDICTS = _select_from_accesses(
    "coalesce(moves_data AND bytes_transferred > 1e9, false) AS massive"
)
MEDIAN_SIZES = _select_from_baselines("median_bytes")
SIZE_MADS = _select_from_baselines("mad_bytes")
GUARDED_MADS = _select_from_baselines("mad_bytes, guarded_mad_bytes")
TRANSFERS_WITH_BASELINE = f"SELECT * FROM {sql.transfers()} JOIN ({insiders_sql.TRANSFER_BASELINES}) USING (employee_id)"
SIZE_DEVIATIONS = _select_from_scores("median_bytes, abs_deviation")
SIZE_SCORES = _select_from_scores("median_bytes, mad_bytes, robust_z_score")
OUTLIER_VERDICTS = _select_from_scores("robust_z_score, is_outlier")
ACCESSES_WITH_SCORES = _select_from_accesses("z AS robust_z_score")
EXFILTRATION_FLAGS = _select_from_accesses(f"""{sql.ROSTER_FIELDS}, hour_of_day,
    CASE WHEN flagged_threat = 'Midnight Exfiltration' THEN flagged_threat ELSE 'None' END
        AS flagged_threat""")
SLOW_LEAK_FLAGS = _select_from_accesses("""
    CASE WHEN z > 3.5 AND bytes_transferred > 1e8 THEN 'Volume Anomaly (Slow Leak)' ELSE 'None' END
        AS flagged_threat""")
FLAGGED_ACCESSES = _select_from_accesses(
    f"{sql.ROSTER_FIELDS}, hour_of_day, flagged_threat"
)

CHRONOLOGICAL_LEDGER = exports_sql.CHRONOLOGICAL_LEDGER_EXPORT
ANALYSIS_DATE = (
    "SELECT max(timestamp) + INTERVAL 24 HOUR AS analysis_date FROM transaction_history"
)
ACCOUNT_RECENCY = _select_from_accounts("recency_days")
ACCOUNT_FREQUENCY = _select_from_accounts("frequency_count")
ACCOUNT_LIFETIME_VALUE = _select_from_accounts("lifetime_value_myr")
ACCOUNT_AVERAGES = _select_from_accounts("avg_transaction_value")
ACCOUNT_RFM = f"SELECT {sql.RFM_FIELDS} FROM {sql.accounts()}"
CHURN_DEADLINES = _select_from_accounts(
    "last_transaction, last_transaction + INTERVAL 91 DAY AS churns_at"
)
RFM_METRICS = f"SELECT {sql.METRIC_FIELDS} FROM {sql.accounts()}"
PROFILED_ACCOUNTS = f"SELECT {sql.RFM_FIELDS}, city, acquisition_channel, onboarding_date FROM {sql.accounts()}"
ACCOUNT_AGES = _select_from_accounts("onboarding_date, account_age_days")
TOP_SPENDER_CUTOFF = f"SELECT DISTINCT cutoff_myr FROM {sql.accounts()}"
ACCOUNTS_WITH_YARDSTICKS = _select_from_accounts(
    "lifetime_value_myr, analysis_date, cutoff_myr"
)
CHAMPION_VERDICTS = _select_from_accounts(
    "coalesce(lifetime_value_myr > cutoff_myr AND recency_days <= 14, false) AS champion"
)
AT_RISK_VERDICTS = _select_from_accounts(
    "customer_segment = 'At-Risk VIP' AS at_risk_vip"
)
CHURN_VERDICTS = _select_from_accounts("customer_segment = 'Churned' AS churned")
NEWCOMER_VERDICTS = _select_from_accounts(
    "customer_segment = 'New Active' AS new_active"
)
SEGMENT_LABELS = _select_from_accounts("customer_segment")
CUSTOMER_MASTER = f"SELECT {sql.METRIC_FIELDS}, customer_segment FROM {sql.accounts()}"
