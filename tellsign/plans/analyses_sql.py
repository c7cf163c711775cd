"""DuckDB reference queries for the expected results of :mod:`tellsign.plans.analyses`."""

from tellsign.plans import ingest_sql
from tellsign.plans import shared_sql as sql
from tellsign.plans.shared_sql import as_read_from_csv

ACCOUNT_TAKEOVER_JOB = f"""
SELECT row_id, {sql.LOGIN_FIELDS}, flagged_threat
FROM {sql.flagged_logins(as_read_from_csv("auth_logs"))}
"""

INSIDER_THREAT_JOB = f"""
SELECT {sql.ACCESS_FIELDS}, {sql.ROSTER_FIELDS}, hour_of_day, flagged_threat
FROM {sql.flagged_accesses(as_read_from_csv("access_logs"), as_read_from_csv("hr_roster"))}
"""

CUSTOMER_SEGMENT_JOB = f"""
SELECT {sql.METRIC_FIELDS}, customer_segment
FROM {sql.accounts(as_read_from_csv("transaction_history"), as_read_from_csv("customer_profiles"))}
"""

ALL_ANALYSES_RUN = f"""
SELECT analysis, label, count(*) AS row_count,
    row_number() OVER (PARTITION BY analysis ORDER BY count(*) DESC, label)::INTEGER AS label_rank
FROM (
    SELECT 'takeover' AS analysis, flagged_threat AS label FROM ({ACCOUNT_TAKEOVER_JOB})
    UNION ALL SELECT 'insider', flagged_threat FROM ({INSIDER_THREAT_JOB})
    UNION ALL SELECT 'customers', customer_segment FROM ({CUSTOMER_SEGMENT_JOB}))
GROUP BY analysis, label
"""

_UPDATED_INPUT_QUERIES = {
    "auth_logs": f"""FROM auth_logs UNION ALL BY NAME
        FROM {sql.parse_feed_lines("logins", "auth_logs")} WHERE accepted""",
    "access_logs": f"""FROM access_logs UNION ALL BY NAME
        FROM {sql.parse_feed_lines("access", "access_logs")} WHERE accepted""",
    "hr_roster": ingest_sql.ROSTER_CSV_UPSERT,
    "transaction_history": ingest_sql.LEDGER_CSV_MERGE,
    "customer_profiles": "FROM customer_profiles",
}
_UPDATED_TABLE_CTES = ", ".join(
    f"new_{table} AS MATERIALIZED {as_read_from_csv(table, f'({query})')}"
    for table, query in _UPDATED_INPUT_QUERIES.items()
)

DELIVERY_REFRESH_RUN = f"""
WITH {_UPDATED_TABLE_CTES}
SELECT analysis, subject_id, label,
    count(*) FILTER (NOT updated) AS rows_before, count(*) FILTER (updated) AS rows_after
FROM (
    SELECT 'takeover' AS analysis, user_id AS subject_id, flagged_threat AS label, false AS updated
    FROM ({ACCOUNT_TAKEOVER_JOB})
    UNION ALL SELECT 'insider', employee_id, flagged_threat, false FROM ({INSIDER_THREAT_JOB})
    UNION ALL SELECT 'customers', account_id, customer_segment, false FROM ({CUSTOMER_SEGMENT_JOB})
    UNION ALL SELECT 'takeover', user_id, flagged_threat, true
    FROM {sql.flagged_logins("new_auth_logs", "line_id NULLS FIRST, row_id")}
    UNION ALL SELECT 'insider', employee_id, flagged_threat, true
    FROM {sql.flagged_accesses("new_access_logs", "new_hr_roster")}
    UNION ALL SELECT 'customers', account_id, customer_segment, true
    FROM {sql.accounts("new_transaction_history", "new_customer_profiles")})
GROUP BY ALL
"""

RULE_CHANGE_ROLLOUT = f"""
SELECT analysis, old_label, new_label, count(*) AS row_count,
    count(DISTINCT subject) AS subject_count
FROM (
    SELECT 'takeover' AS analysis, user_id AS subject, flagged_threat AS old_label,
        CASE WHEN address_failures > 20 THEN 'Brute Force'
            WHEN travel_speed_kmh > 900 THEN 'Impossible Travel' ELSE 'None' END AS new_label
    FROM {sql.flagged_logins(as_read_from_csv("auth_logs"))}
    UNION ALL SELECT 'insider', employee_id, flagged_threat,
        CASE WHEN moves_data AND bytes_transferred > 2e9 AND out_of_hours
                THEN 'Midnight Exfiltration'
            WHEN z > 3 AND bytes_transferred > 5e7 THEN 'Volume Anomaly (Slow Leak)'
            ELSE 'None' END
    FROM {sql.flagged_accesses(as_read_from_csv("access_logs"), as_read_from_csv("hr_roster"))}
    UNION ALL SELECT 'customers', account_id, customer_segment,
        CASE WHEN recency_days > 120 THEN 'Churned'
            WHEN top AND recency_days > 45 THEN 'At-Risk VIP'
            WHEN account_age_days < 30 AND recency_days <= 21 THEN 'New Active'
            WHEN top AND recency_days <= 21 THEN 'Champion' ELSE 'Standard' END
    FROM (
        SELECT *, lifetime_value_myr > quantile_cont(lifetime_value_myr, 0.9) OVER () AS top
        FROM ({CUSTOMER_SEGMENT_JOB})))
GROUP BY ALL
"""
