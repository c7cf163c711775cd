"""DuckDB batch queries for the expected final results of :mod:`tellsign.plans.streams`."""

from tellsign.plans import shared_sql as sql

STREAM_LOGIN_DEDUP = f"SELECT DISTINCT {sql.LOGIN_FIELDS} FROM auth_logs"

STREAM_IP_FAILURE_COUNTS = f"""
SELECT ip_address, count(*) AS failure_count, min(timestamp) AS first_failure,
    max(timestamp) AS last_failure, list(timestamp ORDER BY timestamp NULLS LAST)[16] AS crossed_at
FROM {sql.FAILURES} GROUP BY ip_address HAVING count(*) > 15
"""

STREAM_BRUTE_FORCE_WINDOWS = f"""
SELECT ip_address, date_trunc('minute', timestamp) - to_minutes(back) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS failure_count
FROM (SELECT *, unnest(range(5)) AS back FROM {sql.TIMESTAMPED_FAILURES})
GROUP BY ip_address, window_start HAVING count(*) > 15
"""

STREAM_IMPOSSIBLE_TRAVEL = f"""
SELECT row_id, user_id, timestamp, prev_row_id, distance_km, travel_speed_kmh
FROM {sql.hops()} WHERE impossible
"""

STREAM_BREACH_ALERTS = """
SELECT user_id, ip_address, count(*) AS breach_count, min(timestamp) AS first_breach,
    max(timestamp) AS last_breach
FROM (
    SELECT *, count(*) FILTER (login_status = 'Failed') OVER (
        PARTITION BY ip_address ORDER BY epoch_us(timestamp)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_failures
    FROM auth_logs WHERE ip_address IS NOT NULL AND timestamp IS NOT NULL)
WHERE login_status = 'Success' AND user_id IS NOT NULL AND earlier_failures > 15 GROUP BY ALL
"""

STREAM_PASSWORD_SPRAYS = sql.SPRAY_WAVES

STREAM_ACCESS_INGEST = f"SELECT * FROM {sql.parse_feed_lines('access', 'access_logs')}"

STREAM_INSIDER_ALERTS = f"""
WITH history AS (SELECT * FROM access_logs WHERE timestamp < '2025-10-01')
SELECT {sql.ACCESS_FIELDS}, department, z AS robust_z_score, flagged_threat
FROM {sql.flagged_accesses(history="history")} WHERE flagged_threat <> 'None'
"""

STREAM_TRANSFER_CHANGE_POINTS = sql.cusum_change_points("timestamp < '2025-10-01'")

STREAM_ACCESS_SESSIONS = """
SELECT employee_id, started, max(timestamp) AS ended, count(*) AS access_count,
    coalesce(sum(bytes_transferred) FILTER (action IN ('Download', 'Export')), 0)::BIGINT
        AS transferred_bytes,
    transferred_bytes > 1e9 AS massive
FROM (
    SELECT *, max(opener) OVER (PARTITION BY employee_id ORDER BY timestamp) AS started FROM (
        SELECT *, CASE WHEN timestamp <= lag(timestamp) OVER w + INTERVAL 30 MINUTE THEN NULL
            ELSE timestamp END AS opener
        FROM access_logs WHERE employee_id IS NOT NULL AND timestamp IS NOT NULL
        WINDOW w AS (PARTITION BY employee_id ORDER BY timestamp)))
GROUP BY employee_id, started
"""

STREAM_RFM_UPSERT = f"""
SELECT account_id, last_transaction, frequency_count, lifetime_value_myr, recency_days, city,
    acquisition_channel
FROM {sql.accounts()}
"""
