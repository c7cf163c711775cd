"""DuckDB reference queries that produce the expected results of :mod:`tellsign.plans.logins`."""

from tellsign.plans import shared_sql as sql
from tellsign.plans.ingest_sql import FEED_LATENESS_PROFILE
from tellsign.plans.streams_sql import (
    STREAM_BREACH_ALERTS,
    STREAM_BRUTE_FORCE_WINDOWS,
    STREAM_IMPOSSIBLE_TRAVEL,
    STREAM_IP_FAILURE_COUNTS,
)

IP_FAILURE_WATCHLIST = """
SELECT ip_address,
    count(*) FILTER (login_status = 'Failed') AS failure_count,
    count(*) FILTER (login_status = 'Success') AS success_count,
    count(DISTINCT user_id) FILTER (login_status = 'Failed') AS users_tried,
    min(timestamp) FILTER (login_status = 'Failed') AS first_failure,
    max(timestamp) FILTER (login_status = 'Failed') AS last_failure,
    failure_count > 15 AS suspicious
FROM auth_logs WHERE ip_address IS NOT NULL GROUP BY ip_address HAVING failure_count > 0
"""

LOGIN_HOPS = f"""
SELECT row_id, user_id, timestamp, prev_row_id, prev_timestamp, time_diff_hours, distance_km,
    travel_speed_kmh, impossible
FROM {sql.hops()} WHERE entry
"""

ROLLING_BRUTE_FORCE = f"""
SELECT row_id, ip_address, user_id, timestamp,
    count(*) OVER (
        PARTITION BY ip_address ORDER BY epoch_us(timestamp) RANGE 299999999 PRECEDING
    ) AS failures_5m,
    failures_5m > 15 AS flagged
FROM {sql.TIMESTAMPED_FAILURES}
"""

FAILURE_BURSTS = f"""
WITH bursts AS (
    SELECT *, max(opener) OVER (PARTITION BY ip_address ORDER BY timestamp) AS started FROM (
        SELECT *, CASE WHEN timestamp <= lag(timestamp) OVER w + INTERVAL 5 MINUTE THEN NULL
            ELSE timestamp END AS opener
        FROM {sql.TIMESTAMPED_FAILURES} WINDOW w AS (PARTITION BY ip_address ORDER BY timestamp)))
SELECT ip_address, started, max(timestamp) AS ended, count(*) AS failure_count,
    count(DISTINCT user_id) AS users_tried,
    first(user_id ORDER BY tries DESC, user_id) FILTER (user_id IS NOT NULL) AS top_user
FROM (SELECT *, count(*) OVER (PARTITION BY ip_address, started, user_id) AS tries FROM bursts)
GROUP BY ip_address, started HAVING count(*) > 15
"""

DISTRIBUTED_ATTACK_TARGETS = f"""
SELECT user_id, timestamp::DATE AS attack_date, count(*) AS failure_count,
    count(DISTINCT ip_address) AS ip_count,
    count(*) FILTER (ip_address NOT IN {sql.SUSPICIOUS_IP_SUBQUERY}) AS missed_failures
FROM {sql.TIMESTAMPED_FAILURES} WHERE user_id IS NOT NULL
GROUP BY 1, 2 HAVING failure_count > 15 AND ip_count >= 5
"""

SUCCESS_AFTER_FAILURES = """
WITH failed AS (SELECT * FROM auth_logs WHERE login_status = 'Failed')
SELECT * FROM (
    SELECT row_id, timestamp, user_id, ip_address,
        (SELECT count(*) FROM failed f WHERE f.ip_address = s.ip_address
            AND f.timestamp >= s.timestamp - INTERVAL 5 MINUTE AND f.timestamp < s.timestamp
        ) AS ip_failures,
        (SELECT count(*) FROM failed f WHERE f.user_id = s.user_id
            AND f.timestamp >= s.timestamp - INTERVAL 5 MINUTE AND f.timestamp < s.timestamp
        ) AS user_failures
    FROM auth_logs s WHERE login_status = 'Success')
WHERE ip_failures > 15 OR user_failures > 15
"""

_GEOLOCATED_LOGINS = r"""(
    WITH numbers AS (
        SELECT ip_address, o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] AS ip_number
        FROM (
            SELECT DISTINCT ip_address, try_cast(string_split(ip_address, '.') AS BIGINT[]) AS o
            FROM auth_logs
            WHERE regexp_full_match(ip_address, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}'))
        WHERE list_max(o) <= 255),
    best AS (
        SELECT ip_number, first(block_id ORDER BY ip_to - ip_from, block_id) AS block_id
        FROM numbers JOIN geoip_blocks ON ip_number BETWEEN ip_from AND ip_to GROUP BY ALL)
    SELECT row_id, timestamp, user_id, login_status, ip_address, ip_number, block_id,
        b.latitude, b.longitude, b.country, b.city
    FROM auth_logs
    LEFT JOIN numbers USING (ip_address)
    LEFT JOIN best USING (ip_number)
    LEFT JOIN geoip_blocks b USING (block_id))"""

GEOIP_ENRICHMENT = f"""
SELECT row_id, ip_address, ip_number, block_id, latitude AS geo_latitude,
    longitude AS geo_longitude, country AS geo_country, city AS geo_city
FROM {_GEOLOCATED_LOGINS}
"""

GEOIP_IMPOSSIBLE_TRAVEL = f"""
WITH located AS (SELECT * FROM {_GEOLOCATED_LOGINS} WHERE isfinite(latitude) AND isfinite(longitude))
SELECT row_id, user_id, timestamp, prev_row_id, prev_country AS from_country,
    country AS to_country, distance_km, travel_speed_kmh
FROM {sql.hops("located")} WHERE impossible
"""

UNFAMILIAR_LOGINS = """
SELECT row_id, user_id, timestamp, country, user_agent,
    row_number() OVER (PARTITION BY user_id ORDER BY timestamp, row_id) - 1 AS earlier_logins,
    country IS NOT NULL AND row_number() OVER (
        PARTITION BY user_id, country ORDER BY timestamp, row_id) = 1 AS new_country,
    user_agent IS NOT NULL AND row_number() OVER (
        PARTITION BY user_id, user_agent ORDER BY timestamp, row_id) = 1 AS new_agent
FROM auth_logs WHERE login_status = 'Success' AND user_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY earlier_logins >= 1 AND (new_country OR new_agent)
"""

TRAVEL_ALERT_CONTEXT = f"""
SELECT a.row_id, a.user_id, a.timestamp, a.ip_address,
    count(*) FILTER (e.login_status = 'Failed' AND e.timestamp < a.timestamp
        AND e.timestamp >= a.timestamp - INTERVAL 24 HOUR) AS failures_before,
    count(*) FILTER (e.login_status = 'Success' AND e.ip_address = a.ip_address
        AND e.timestamp < a.timestamp) AS earlier_from_ip,
    count(*) FILTER (e.login_status = 'Success' AND e.ip_address = a.ip_address
        AND e.timestamp > a.timestamp
        AND e.timestamp <= a.timestamp + INTERVAL 24 HOUR) AS later_from_ip
FROM {sql.hops()} a JOIN auth_logs e USING (user_id) WHERE a.impossible GROUP BY ALL
"""

LOGIN_THREAT_DASHBOARD = f"""
SELECT ['day_country', 'day', 'country', 'total'][grouping(login_date, country) + 1] AS level,
    login_date, country, count(*) AS logins,
    count(*) FILTER (login_status = 'Failed') AS failures,
    count(*) FILTER (flagged_threat = 'Brute Force') AS brute_force,
    count(*) FILTER (flagged_threat = 'Impossible Travel') AS impossible_travel,
    count(DISTINCT user_id) FILTER (flagged_threat <> 'None') AS flagged_users
FROM (SELECT *, timestamp::DATE AS login_date FROM {sql.flagged_logins()})
GROUP BY CUBE (login_date, country) HAVING count(*) > 0
"""

LOGIN_RULE_BACKTEST = f"""
WITH judged AS (SELECT * FROM {sql.flagged_logins()} JOIN login_labels USING (row_id))
SELECT label,
    count(*) FILTER (flagged_threat = label AND threat_type = label) AS true_positives,
    count(*) FILTER (threat_type <> label) AS false_positives,
    count(*) FILTER (flagged_threat <> label) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_score,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_score
FROM (VALUES ('None'), ('Brute Force'), ('Impossible Travel')) verdicts(label)
LEFT JOIN judged ON label IN (flagged_threat, threat_type) GROUP BY label
"""

LOGIN_THRESHOLD_SWEEP = f"""
WITH judged AS (SELECT * FROM {sql.flagged_logins()} LEFT JOIN login_labels USING (row_id)),
settings AS (
    SELECT 'Brute Force' AS rule_name, unnest([5, 10, 15, 30, 60]) AS threshold
    UNION ALL SELECT 'Impossible Travel', unnest([250, 500, 1000, 2000, 4000]))
SELECT rule_name, threshold, count(row_id) AS flagged_rows,
    count(DISTINCT user_id) AS flagged_users, count(threat_type) AS reviewed_rows,
    count(*) FILTER (threat_type = rule_name) AS confirmed_rows
FROM settings LEFT JOIN judged
    ON CASE rule_name WHEN 'Brute Force' THEN address_failures ELSE travel_speed_kmh END > threshold
GROUP BY rule_name, threshold
"""

DRILL_LOG_APPEND = f"""
SELECT origin, source_id, scenario, {sql.LOGIN_FIELDS}, coalesce(threat_type, 'None') AS threat_type
FROM (
    SELECT 'log' AS origin, row_id AS source_id, * FROM auth_logs
    UNION ALL BY NAME SELECT 'drill' AS origin, drill_id AS source_id, * FROM drill_logins)
"""

DRILL_DETECTION = f"""
WITH combined AS (SELECT *, source_id AS row_id FROM ({DRILL_LOG_APPEND}))
SELECT scenario, count(*) AS drill_rows, count(*) FILTER (attack) AS attack_rows,
    count(*) FILTER (attack AND flagged_threat = threat_type) AS caught_rows,
    count(*) FILTER (NOT attack AND flagged_threat <> 'None') AS false_alarms,
    caught_rows > 0 AS detected
FROM (
    SELECT *, threat_type IN ('Brute Force', 'Impossible Travel') AS attack
    FROM {sql.flagged_logins("combined", "origin DESC, row_id")})
WHERE origin = 'drill' GROUP BY scenario
"""

BOTNET_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT ip_address, user_id, count(*) FILTER (login_status = 'Failed') AS failures
    FROM auth_logs WHERE ip_address IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ip_address, user_id
    HAVING failures >= 3 AND count(*) FILTER (login_status = 'Success') = 0),
reach(ip_address, other) AS (
    SELECT DISTINCT ip_address, ip_address FROM links
    UNION
    SELECT reach.ip_address, b.ip_address
    FROM reach JOIN links a ON a.ip_address = reach.other JOIN links b ON b.user_id = a.user_id),
named AS (SELECT ip_address, min(other) AS campaign_id FROM reach GROUP BY ALL)
SELECT ip_address, campaign_id, ip_count, user_count, campaign_failures FROM named JOIN (
    SELECT campaign_id, count(DISTINCT ip_address) AS ip_count,
        count(DISTINCT user_id) AS user_count, sum(failures)::BIGINT AS campaign_failures
    FROM named JOIN links USING (ip_address) GROUP BY ALL) USING (campaign_id)
"""

LOGIN_RISK_PROPAGATION = """
WITH RECURSIVE known AS (
    SELECT * FROM auth_logs WHERE ip_address IS NOT NULL AND user_id IS NOT NULL),
arcs AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY node_type, node_id) AS share FROM (
        SELECT 'ip' AS node_type, ip_address AS node_id, 'user' AS to_type, user_id AS to_id,
            count(*) AS weight FROM known GROUP BY ALL
        UNION ALL SELECT 'user', user_id, 'ip', ip_address, count(*) FROM known GROUP BY ALL)),
nodes AS (
    SELECT 'ip' AS node_type, ip_address AS node_id,
        (count(*) FILTER (login_status = 'Failed') > 15)::DOUBLE AS base FROM known GROUP BY ALL
    UNION ALL SELECT DISTINCT 'user', user_id, 0e0 FROM known),
scores(step, node_type, node_id, risk_score) AS (
    SELECT 0, * FROM nodes
    UNION ALL
    SELECT step + 1, n.node_type, n.node_id, 0.15e0 * n.base + 0.85e0 * sum(risk_score * share)
    FROM scores JOIN arcs USING (node_type, node_id)
    JOIN nodes n ON n.node_type = to_type AND n.node_id = to_id
    WHERE step < 10 GROUP BY step, n.node_type, n.node_id, n.base)
SELECT node_type, node_id, risk_score FROM scores WHERE step = 10
"""

PASSWORD_SPRAY_WAVES = sql.SPRAY_WAVES

CROSS_ENTRANCE_FAILURES = """
SELECT ip_address, count(row_id) AS main_failures, count(attempt_id) AS portal_failures,
    count(DISTINCT user_id) AS users_tried, portal_failures <= 15 AS split_attack
FROM (FROM auth_logs UNION ALL BY NAME FROM portal_logins)
WHERE login_status = 'Failed' AND ip_address IS NOT NULL
GROUP BY ip_address HAVING main_failures <= 15 AND count(*) > 15
"""

DORMANT_ACCOUNT_LOGINS = f"""
SELECT row_id, user_id, timestamp, ip_address,
    {sql.days_between("(lag(timestamp) OVER w)", "timestamp")} AS silent_days,
    coalesce(ip_address <> lag(ip_address) OVER w, false) AS other_address,
    coalesce(country <> lag(country) OVER w, false) AS other_country
FROM auth_logs WHERE login_status = 'Success' AND user_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, row_id)
QUALIFY timestamp > lag(timestamp) OVER w + INTERVAL 30 DAY
"""

PERIODIC_LOGIN_SOURCES = """
WITH gaps AS (
    SELECT ip_address, timestamp, count(*) OVER (PARTITION BY ip_address) AS instant_count,
        epoch_us(timestamp)
            - epoch_us(lag(timestamp) OVER (PARTITION BY ip_address ORDER BY timestamp)) AS gap
    FROM (SELECT DISTINCT ip_address, timestamp FROM auth_logs)
    WHERE ip_address IS NOT NULL AND timestamp IS NOT NULL QUALIFY instant_count > 15)
SELECT p.ip_address, p.instant_count, p.gap / 1e6 AS period_seconds, count(*) AS matching_gaps,
    count(*) / (p.instant_count - 1) AS regularity, regularity > 0.5 AS periodic
FROM gaps p
JOIN gaps g ON p.ip_address = g.ip_address AND 10 * g.gap BETWEEN 9 * p.gap AND 11 * p.gap
GROUP BY p.ip_address, p.instant_count, p.gap, p.timestamp
QUALIFY row_number() OVER (PARTITION BY p.ip_address ORDER BY count(*) DESC, p.gap) = 1
"""

HIDDEN_LOGIN_BEATS = """
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY ip_address) AS active_cells
    FROM (
        SELECT DISTINCT ip_address, epoch_us(date_trunc('minute', timestamp)) // 60000000 AS cell
        FROM (FROM auth_logs UNION ALL BY NAME FROM portal_logins)
        WHERE ip_address IS NOT NULL AND timestamp IS NOT NULL)
    QUALIFY active_cells >= 16),
lags AS (
    SELECT ip_address, a.active_cells, b.cell - a.cell AS lag, count(*) AS pairs
    FROM cells a JOIN cells b USING (ip_address)
    WHERE b.cell BETWEEN a.cell + 1 AND a.cell + 1447 GROUP BY ALL),
peaks AS (
    SELECT ip_address, p.active_cells, p.lag, least(p.lag - 3, 6) AS width,
        (sum(n.pairs) FILTER (abs(n.lag - p.lag) <= 1))::BIGINT AS observed,
        greatest(
            sum(n.pairs) FILTER (n.lag < p.lag - 1), sum(n.pairs) FILTER (n.lag > p.lag + 1), 0
        ) * 3 / width AS expected,
        2 * sqrt(observed::DOUBLE + 0.375) - 2 * sqrt(expected + 0.375) AS score
    FROM lags p JOIN lags n USING (ip_address)
    WHERE p.lag BETWEEN 4 AND 1440 AND abs(n.lag - p.lag) <= 1 + least(p.lag - 3, 6)
    GROUP BY ip_address, p.active_cells, p.lag, p.pairs
    HAVING p.pairs = max(n.pairs) FILTER (abs(n.lag - p.lag) <= 1)),
judged AS (
    SELECT *, max(score) OVER own AS best_score,
        count(*) FILTER (score > 6) OVER own AS strong_peaks
    FROM peaks WINDOW own AS (PARTITION BY ip_address))
SELECT ip_address, active_cells, lag * 60 AS period_seconds, observed AS observed_pairs,
    expected AS expected_pairs, best_score, strong_peaks, strong_peaks > 0 AS periodic
FROM judged WHERE score > 6 OR score > best_score - 2
QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY lag) = 1
"""

LOOKALIKE_USER_TARGETS = """
WITH log AS (FROM auth_logs UNION ALL BY NAME FROM portal_logins),
entries AS (SELECT DISTINCT user_id, ip_address FROM log WHERE login_status = 'Success'),
tries AS (
    SELECT user_id AS tried_id, ip_address FROM log ANTI JOIN entries USING (user_id)
    WHERE login_status = 'Failed'),
pairs AS (
    SELECT DISTINCT tried_id, user_id
    FROM (SELECT DISTINCT tried_id, unnest(range(length(tried_id) + 1)) AS n FROM tries),
        (SELECT DISTINCT user_id FROM entries)
    WHERE left(tried_id, n) = left(user_id, n) AND (
        substr(tried_id, n + 2) IN (substr(user_id, n + 2), substr(user_id, n + 1))
        OR substr(tried_id, n + 1) = substr(user_id, n + 2)))
SELECT tried_id, pairs.user_id, 1 AS edits,
    CASE WHEN lower(tried_id) = lower(pairs.user_id) THEN 'case'
        WHEN trim(tried_id, ' ') = trim(pairs.user_id, ' ') THEN 'spacing'
        ELSE 'spelling' END AS difference,
    count(*) AS failure_count, count(DISTINCT tries.ip_address) AS ip_count,
    count(*) FILTER (entries.user_id IS NULL) AS foreign_failures
FROM pairs JOIN tries USING (tried_id)
LEFT JOIN entries ON entries.user_id = pairs.user_id AND entries.ip_address = tries.ip_address
GROUP BY tried_id, pairs.user_id
"""

TAKEOVER_CASE_QUEUE = f"""
WITH signalled AS (
    SELECT user_id, timestamp, impossible AS travel,
        (SELECT count(*) > 15 FROM {sql.FAILURES} f
            WHERE f.ip_address = s.ip_address AND f.timestamp < s.timestamp) AS breach,
        EXISTS (FROM ({DISTRIBUTED_ATTACK_TARGETS}) t
            WHERE t.user_id = s.user_id AND attack_date = s.timestamp::DATE) AS targeted,
        row_id IN (SELECT row_id FROM ({UNFAMILIAR_LOGINS}) WHERE new_country) AS abroad
    FROM {sql.hops()} s WHERE entry AND timestamp IS NOT NULL),
alerts AS (FROM signalled WHERE travel OR breach OR targeted OR abroad)
SELECT *, row_number() OVER (ORDER BY signal_kinds DESC, ended DESC, user_id) AS queue_rank FROM (
    SELECT user_id, started, max(timestamp) AS ended, count(*) AS login_count,
        count(*) FILTER (travel) AS travel_count, count(*) FILTER (breach) AS breach_count,
        count(*) FILTER (targeted) AS targeted_count, count(*) FILTER (abroad) AS country_count,
        (sign(travel_count) + sign(breach_count) + sign(targeted_count) + sign(country_count))
            ::INTEGER AS signal_kinds
    FROM {sql.sessionize("alerts", "user_id", "24 HOUR")} GROUP BY user_id, started)
"""

_ALERT_KEYS = {
    "stream_brute_force_windows": "ip_address, window_start",
    "stream_impossible_travel": "row_id",
    "stream_breach_alerts": "user_id, ip_address",
    "stream_ip_failure_counts": "ip_address",
}


def _select_alert_keys(*queries: str) -> str:
    """Build SQL that unions the key columns of the four streaming alert queries.

    Queries must be in ``_ALERT_KEYS`` order, and each must have a ``permille`` column.
    """
    union_sql = " UNION BY NAME ".join(
        f"SELECT permille, '{name}' AS alert_query, {key_cols} FROM ({query})"
        for (name, key_cols), query in zip(_ALERT_KEYS.items(), queries)
    )
    return f"SELECT permille, alert_query, ip_address, user_id, window_start, row_id FROM ({union_sql})"


_QUERIES_WITHOUT_EXPIRY = [
    f"FROM horizons, ({query})"
    for query in (
        STREAM_BRUTE_FORCE_WINDOWS,
        STREAM_IMPOSSIBLE_TRAVEL,
        STREAM_BREACH_ALERTS,
        STREAM_IP_FAILURE_COUNTS,
    )
]
_QUERIES_WITH_EXPIRY = [
    """SELECT permille, ip_address,
        date_trunc('minute', timestamp) - to_minutes(back) AS window_start
    FROM failures, range(5) AS steps(back) GROUP BY ALL HAVING count(*) > 15""",
    f"""FROM {sql.hops("(SELECT * REPLACE (permille || ':' || user_id AS user_id) FROM kept)")}
    WHERE impossible AND moment - epoch_us(prev_timestamp) <= horizon""",
    """SELECT s.* FROM kept s ASOF JOIN (
        SELECT permille, ip_address, moment, max(n) AS n FROM failures GROUP BY ALL) f
    ON s.permille = f.permille AND s.ip_address = f.ip_address AND s.moment > f.moment
    WHERE login_status = 'Success' AND user_id IS NOT NULL
        AND n > 15 AND s.moment - f.moment <= horizon""",
    "FROM failures WHERE n > 15",
]

STATE_EXPIRY_IMPACT = f"""
WITH horizons AS (
    SELECT permille, horizon_seconds, round(horizon_seconds * 1e6)::BIGINT AS horizon
    FROM ({FEED_LATENESS_PROFILE}) WHERE feed = 'logins' AND horizon_seconds IS NOT NULL),
lags AS (
    SELECT row_id, epoch_us(max(timestamp) OVER earlier) - epoch_us(timestamp) AS lag
    FROM auth_logs JOIN login_arrivals USING (row_id) WHERE timestamp <= received_at
    WINDOW earlier AS (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
kept AS (
    SELECT *, epoch_us(timestamp) AS moment FROM auth_logs LEFT JOIN lags USING (row_id), horizons
    WHERE timestamp IS NOT NULL AND coalesce(lag, 0) <= horizon),
failures AS (
    SELECT *, row_number() OVER (PARTITION BY permille, ip_address, episode ORDER BY moment) AS n
    FROM (
        SELECT *, count(*) FILTER (afresh) OVER w AS episode FROM (
            SELECT *, moment - lag(moment) OVER (PARTITION BY permille, ip_address ORDER BY moment)
                > horizon AS afresh
            FROM kept WHERE login_status = 'Failed' AND ip_address IS NOT NULL)
        WINDOW w AS (PARTITION BY permille, ip_address ORDER BY moment))),
unexpired AS ({_select_alert_keys(*_QUERIES_WITHOUT_EXPIRY)}),
expired AS ({_select_alert_keys(*_QUERIES_WITH_EXPIRY)})
SELECT * EXCLUDE (horizon) FROM horizons JOIN (
    SELECT *, 'lost' AS change FROM (FROM unexpired EXCEPT FROM expired)
    UNION ALL SELECT *, 'gained' FROM (FROM expired EXCEPT FROM unexpired)) USING (permille)
"""
