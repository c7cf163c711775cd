"""DuckDB SQL queries for the expected results of :mod:`tellsign.plans.insiders`."""

from tellsign.plans import shared_sql as sql

_ALERTS = f"(SELECT * FROM {sql.flagged_accesses()} WHERE flagged_threat <> 'None')"
_ALERT_TOTALS = """
    count(*) FILTER (flagged_threat = 'Midnight Exfiltration') AS midnight_count,
    count(*) FILTER (flagged_threat = 'Volume Anomaly (Slow Leak)') AS leak_count,
    coalesce(sum(bytes_transferred) FILTER (flagged_threat <> 'None'), 0)::BIGINT
        AS flagged_bytes"""
_ACCESSES_WITH_SCOPE = """(
    SELECT *,
        a.system_accessed IS NOT NULL
        AND EXISTS (FROM department_scope s WHERE s.department = r.department)
        AND NOT EXISTS (
            FROM department_scope s
            WHERE s.department = r.department AND s.system_accessed = a.system_accessed
        ) AS out_of_scope
    FROM access_logs a JOIN hr_roster r USING (employee_id))"""
_OFF_SHIFT = """
    CASE WHEN timestamp IS NULL OR shift_start_hour IS NULL OR shift_end_hour IS NULL THEN false
        WHEN shift_start_hour > shift_end_hour
            THEN hour(timestamp) < shift_start_hour AND hour(timestamp) >= shift_end_hour
        ELSE hour(timestamp) < shift_start_hour OR hour(timestamp) >= shift_end_hour
    END"""

TRANSFER_BASELINES = f"""
SELECT employee_id, n AS transfer_count, centre AS median_bytes, raw_mad AS mad_bytes,
    safe_mad AS guarded_mad_bytes
FROM {sql.baselines(sql.transfers())}
"""

TRANSFER_SCORES = f"""
SELECT {sql.ACCESS_FIELDS}, centre AS median_bytes,
    abs(bytes_transferred - centre) AS abs_deviation,
    safe_mad AS mad_bytes, z AS robust_z_score, z > 3.5 AND bytes_transferred > 1e8 AS is_outlier
FROM {sql.SCORED_TRANSFERS}
"""

CLASSIC_VERSUS_ROBUST_OUTLIERS = f"""
SELECT *, CASE WHEN classic_z > 3.5 AND robust_z > 3.5 THEN 'both'
    WHEN robust_z > 3.5 THEN 'robust' ELSE 'classic' END AS caught_by
FROM (
    SELECT {sql.ACCESS_FIELDS},
        (bytes_transferred - avg(bytes_transferred) OVER w)
            / nullif(stddev_samp(bytes_transferred) OVER w, 0) AS classic_z,
        z AS robust_z
    FROM {sql.SCORED_TRANSFERS} WINDOW w AS (PARTITION BY employee_id))
WHERE bytes_transferred > 1e8 AND (classic_z > 3.5 OR robust_z > 3.5)
"""

PEER_BASELINE_OUTLIERS = f"""
WITH staffed AS (
    SELECT {sql.ACCESS_FIELDS}, department, role, z AS own_z
    FROM {sql.SCORED_TRANSFERS} JOIN hr_roster USING (employee_id))
SELECT {sql.ACCESS_FIELDS}, department, role,
    0.6745e0 * (bytes_transferred - centre) / safe_mad AS peer_z,
    own_z, own_z <= 3.5 AS missed_by_own_baseline
FROM staffed JOIN {sql.baselines("staffed", "department, role")} USING (department, role)
WHERE bytes_transferred > 1e8 AND peer_z > 3.5
"""

TRAILING_BASELINE_OUTLIERS = f"""
WITH dated AS (SELECT *, timestamp::DATE AS as_of FROM {sql.transfers()}),
history AS (
    SELECT employee_id, wanted.as_of, bytes_transferred
    FROM (SELECT DISTINCT employee_id, as_of FROM dated WHERE bytes_transferred > 1e8) wanted
    JOIN dated USING (employee_id) WHERE wanted.as_of - dated.as_of BETWEEN 1 AND 90)
SELECT {sql.ACCESS_FIELDS}, n AS baseline_count, centre AS median_bytes, safe_mad AS mad_bytes,
    0.6745e0 * (bytes_transferred - centre) / safe_mad AS robust_z_score
FROM dated JOIN {sql.baselines("history", "employee_id, as_of")} USING (employee_id, as_of)
WHERE bytes_transferred > 1e8 AND n >= 5 AND robust_z_score > 3.5
"""

CUMULATIVE_LEAK_WINDOWS = f"""
WITH daily AS (
    SELECT employee_id, timestamp::DATE AS transfer_date,
        sum(bytes_transferred)::BIGINT AS day_bytes, count(*) AS n
    FROM {sql.transfers()} WHERE bytes_transferred BETWEEN 1 AND 1e8 GROUP BY ALL)
SELECT employee_id, today.transfer_date, today.day_bytes,
    sum(other.day_bytes)::BIGINT AS week_bytes,
    sum(other.n)::BIGINT AS week_transfers, count(*)::INTEGER AS active_days
FROM daily today JOIN daily other USING (employee_id)
WHERE today.transfer_date - other.transfer_date BETWEEN 0 AND 6
GROUP BY 1, 2, 3 HAVING week_bytes > 1e9
"""

OUT_OF_SCOPE_ACCESS = f"""
SELECT employee_id, system_accessed, department, count(*) AS access_count,
    coalesce(sum(bytes_transferred) FILTER (action IN ('Download', 'Export')), 0)::BIGINT
        AS transferred_bytes,
    min(timestamp) AS first_access, max(timestamp) AS last_access
FROM {_ACCESSES_WITH_SCOPE} WHERE out_of_scope GROUP BY 1, 2, 3
"""

CONTEXTUAL_EXFILTRATION = f"""
SELECT {sql.ACCESS_FIELDS}, department,
    {_OFF_SHIFT} AS off_shift,
    out_of_scope
FROM {_ACCESSES_WITH_SCOPE}
WHERE action IN ('Download', 'Export') AND bytes_transferred > 1e9 AND (off_shift OR out_of_scope)
"""

ROSTER_LOG_RECONCILIATION = """
SELECT employee_id, department, coalesce(n, 0) AS access_count, last_access,
    CASE WHEN r.employee_id IS NULL THEN 'unknown'
        WHEN n IS NULL THEN 'never_seen'
        WHEN last_access IS NULL
            OR last_access < (SELECT max(timestamp) FROM access_logs) - INTERVAL 90 DAY
            THEN 'dormant'
        ELSE 'active' END AS status
FROM hr_roster r FULL JOIN (
    SELECT employee_id, count(*) AS n, max(timestamp) AS last_access
    FROM access_logs WHERE employee_id IS NOT NULL GROUP BY ALL) USING (employee_id)
"""

INSIDER_CASES = f"""
SELECT employee_id, started, max(timestamp) AS ended, department, {_ALERT_TOTALS},
    count(DISTINCT system_accessed) AS system_count
FROM (
    SELECT *, max(opener) OVER (PARTITION BY employee_id ORDER BY timestamp) AS started FROM (
        SELECT *, CASE WHEN timestamp <= lag(timestamp) OVER w + INTERVAL 24 HOUR THEN NULL
            ELSE timestamp END AS opener
        FROM {_ALERTS} WHERE timestamp IS NOT NULL
        WINDOW w AS (PARTITION BY employee_id ORDER BY timestamp)))
GROUP BY employee_id, started, department
"""

EMPLOYEE_RISK_RANKING = f"""
SELECT employee_id, department, risk_tier,
    row_number() OVER (PARTITION BY department ORDER BY flagged_bytes DESC, employee_id)::INTEGER
        AS risk_rank,
    midnight_count, leak_count, flagged_bytes
FROM (SELECT employee_id, department, risk_tier, {_ALERT_TOTALS} FROM {_ALERTS} GROUP BY 1, 2, 3)
QUALIFY risk_rank <= 10
"""

INSIDER_THREAT_DASHBOARD = f"""
SELECT (3 - grouping(department) - grouping(system_accessed) - grouping(month_start))::INTEGER
        AS level,
    department, system_accessed, month_start, count(*) AS accesses, {_ALERT_TOTALS},
    count(DISTINCT employee_id) FILTER (flagged_threat <> 'None') AS flagged_employees
FROM (SELECT *, date_trunc('month', timestamp)::DATE AS month_start FROM {sql.flagged_accesses()})
GROUP BY ROLLUP (department, system_accessed, month_start) HAVING count(*) > 0
"""

INSIDER_THRESHOLD_SWEEP = f"""
SELECT max_z, min_bytes, count(z) AS flagged_rows, count(DISTINCT employee_id) AS flagged_employees,
    coalesce(sum(bytes_transferred), 0)::BIGINT AS flagged_bytes
FROM (
    SELECT max_z, unnest([1e7, 1e8, 1e9])::BIGINT AS min_bytes
    FROM (SELECT unnest([2.5, 3.5, 5, 10])::DOUBLE AS max_z))
LEFT JOIN {sql.SCORED_TRANSFERS} ON z > max_z AND bytes_transferred > min_bytes
GROUP BY max_z, min_bytes
"""

INSIDER_DRILL_COVERAGE = f"""
WITH thefts (scenario, added, size) AS (
    VALUES ('midnight', 5, 2500000000), ('slow_leak', 20, 850000000)),
played AS (
    SELECT employee_id, scenario, bytes_transferred FROM {sql.transfers()}, thefts
    UNION ALL SELECT employee_id, scenario, size FROM hr_roster, thefts, range(20) r (place)
    WHERE place < added)
SELECT employee_id, scenario, department, risk_tier, n - added AS real_transfers,
    centre AS median_bytes, safe_mad AS guarded_mad_bytes,
    0.6745e0 * (size - centre) / safe_mad AS robust_z_score,
    CASE WHEN size > 1e9 AND (2 < shift_start_hour OR 2 >= shift_end_hour)
            THEN 'Midnight Exfiltration'
        WHEN robust_z_score > 3.5 THEN 'Volume Anomaly (Slow Leak)' ELSE 'None' END
        AS flagged_threat
FROM {sql.baselines("played", "employee_id, scenario")}
JOIN hr_roster USING (employee_id) JOIN thefts USING (scenario)
"""

TRANSFER_CHANGE_POINTS = sql.cusum_change_points()


def _extend_patterns(prefix_table: str) -> str:
    return f"""
    SELECT session, massive, list_append(pattern, step) AS pattern, min(timestamp) AS reached
    FROM {prefix_table} JOIN steps USING (session, massive) WHERE timestamp > reached GROUP BY ALL"""


EXFILTRATION_SEQUENCES = f"""
WITH timed AS (FROM access_logs WHERE employee_id IS NOT NULL AND timestamp IS NOT NULL),
accesses AS (
    SELECT dense_rank() OVER (ORDER BY employee_id, started) AS session, timestamp,
        system_accessed || ':' || action AS step,
        coalesce(sum(bytes_transferred) FILTER (action IN ('Download', 'Export'))
            OVER (PARTITION BY employee_id, started), 0) > 1000000000 AS massive
    FROM {sql.sessionize("timed", "employee_id", "30 MINUTE")}),
steps AS (FROM accesses WHERE step IS NOT NULL),
ones AS (
    SELECT session, massive, [step] AS pattern, min(timestamp) AS reached FROM steps GROUP BY ALL),
twos AS ({_extend_patterns("ones")}),
threes AS ({_extend_patterns("twos")}),
fours AS ({_extend_patterns("threes")})
SELECT pattern[1] AS step_1, pattern[2] AS step_2, pattern[3] AS step_3, pattern[4] AS step_4,
    count(*) FILTER (massive) AS massive_sessions, count(*) FILTER (NOT massive) AS other_sessions,
    massive_sessions / count(*) AS massive_share
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY pattern
HAVING massive_sessions >= 2
    AND 50 * massive_sessions >= (SELECT count(DISTINCT session) FROM accesses WHERE massive)
"""

INSIDER_CASE_QUEUE = f"""
WITH shifts AS ({TRANSFER_CHANGE_POINTS}),
timed AS (
    SELECT *, CASE WHEN action IN ('Download', 'Export') AND bytes_transferred > 0
        THEN bytes_transferred END AS size
    FROM access_logs LEFT JOIN hr_roster USING (employee_id)
    WHERE employee_id IS NOT NULL AND timestamp IS NOT NULL),
judged AS (
    SELECT employee_id, timestamp, size, department, risk_tier,
        size > 1e9 AND {_OFF_SHIFT} AS off_shift,
        size > 1e8 AND 0.6745e0 * (size - centre) / safe_mad > 3.5 AS outlier,
        EXISTS (
            FROM {_ACCESSES_WITH_SCOPE} o WHERE o.out_of_scope AND o.employee_id = t.employee_id
                AND o.system_accessed = t.system_accessed) AS ungranted,
        sum(size) OVER session > 1e9 AND max(size) OVER session <= 1e9 AS split,
        EXISTS (
            FROM shifts s WHERE s.employee_id = t.employee_id
                AND t.timestamp BETWEEN s.started AND s.peak_at) AS sustained
    FROM {sql.sessionize("timed", "employee_id", "30 MINUTE")} t
    JOIN {sql.baselines(sql.transfers())} USING (employee_id)
    WHERE size IS NOT NULL WINDOW session AS (PARTITION BY employee_id, t.started)),
signalled AS (FROM judged WHERE off_shift OR outlier OR ungranted OR split OR sustained),
cases AS (
    SELECT employee_id, started, department, risk_tier, max(timestamp) AS ended,
        count(*) AS transfer_count, sum(size)::BIGINT AS signalled_bytes,
        count(*) FILTER (off_shift) AS off_shift_count, count(*) FILTER (outlier) AS outlier_count,
        count(*) FILTER (ungranted) AS out_of_scope_count, count(*) FILTER (split) AS split_count,
        count(*) FILTER (sustained) AS sustained_count,
        bool_or(off_shift)::INT + bool_or(outlier)::INT + bool_or(ungranted)::INT
            + bool_or(split)::INT + bool_or(sustained)::INT AS signal_kinds
    FROM {sql.sessionize("signalled", "employee_id", "24 HOUR")} GROUP BY 1, 2, 3, 4)
SELECT *, row_number() OVER (
    ORDER BY signal_kinds DESC, signalled_bytes DESC, employee_id, started) AS queue_rank
FROM cases
"""
