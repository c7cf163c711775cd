"""DuckDB SQL fragments shared by the reference queries that compute expected results.

The SQL favours simplicity over performance. It shares no logic with the Spark implementation, so
it serves as an independent check of that code.
"""

from tellsign.sources.schemas import SCHEMAS


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build the haversine distance in kilometres; null unless all four coordinates are finite."""
    all_finite = " AND ".join(
        f"isfinite({coord})" for coord in (lat1, lon1, lat2, lon2)
    )
    return f"""
        CASE WHEN {all_finite} THEN 2 * 6371e0 * asin(sqrt(least(1e0, greatest(0e0,
            pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
            + cos(radians({lat1})) * cos(radians({lat2}))
              * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))) END"""


def days_between(start: str, end: str) -> str:
    """Count the 24-hour periods between two timestamps, rounded down."""
    micros = f"epoch_us({end}::TIMESTAMP) - epoch_us({start}::TIMESTAMP)"
    return f"floor(({micros}) / 86400e6)::BIGINT"


def as_read_from_csv(table: str, source: str | None = None) -> str:
    """Replace empty strings with null in ``table``, or in a ``source`` with the same schema."""
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    nullif_exprs = ", ".join(
        f"nullif({name}, '') AS {name}"
        for name, data_type in fields
        if data_type == "string"
    )
    return f"(SELECT * REPLACE ({nullif_exprs}) FROM {source or table})"


def hops(logins: str = "auth_logs", tiebreaker: str = "row_id") -> str:
    """Select all logins, with travel metrics between each known user's consecutive successes."""
    return f"""(
    SELECT *, coalesce(travel_speed_kmh > 1000, false) AS impossible FROM (
        SELECT *,
            (epoch_us(timestamp) - epoch_us(prev_timestamp)) / 1e6 / 3600 AS time_diff_hours,
            {haversine("prev_lat", "prev_lon", "latitude", "longitude")} AS distance_km,
            CASE WHEN entry THEN distance_km / (time_diff_hours + 1e-4) END AS travel_speed_kmh
        FROM (
            SELECT *,
                login_status = 'Success' AND user_id IS NOT NULL AS entry,
                lag(row_id) OVER w AS prev_row_id,
                lag(timestamp) OVER w AS prev_timestamp,
                lag(latitude) OVER w AS prev_lat,
                lag(longitude) OVER w AS prev_lon,
                lag(country) OVER w AS prev_country
            FROM {logins}
            WINDOW w AS (
                PARTITION BY user_id, login_status ORDER BY timestamp NULLS LAST, {tiebreaker})
    )))"""


def flagged_logins(logins: str = "auth_logs", tiebreaker: str = "row_id") -> str:
    """Select all logins with their detection metrics and ``flagged_threat``."""
    return f"""(
    SELECT *,
        CASE WHEN login_status = 'Failed' AND ip_address IS NOT NULL
            THEN count(*) OVER (PARTITION BY ip_address, login_status) END AS address_failures,
        CASE WHEN address_failures > 15 THEN 'Brute Force'
            WHEN impossible THEN 'Impossible Travel' ELSE 'None' END AS flagged_threat
    FROM {hops(logins, tiebreaker)})"""


def transfers(accesses: str = "access_logs") -> str:
    """Select downloads and exports with a non-null employee ID and byte count."""
    return f"""(
    SELECT * FROM {accesses}
    WHERE action IN ('Download', 'Export')
        AND employee_id IS NOT NULL AND bytes_transferred IS NOT NULL)"""


def baselines(
    source: str, keys: str = "employee_id", value_col: str = "bytes_transferred"
) -> str:
    """Compute each group's count (``n``), median (``centre``), ``raw_mad`` and ``safe_mad``."""
    return f"""(
    SELECT {keys}, count(*) AS n, centre, median(abs({value_col} - centre)) AS raw_mad,
        CASE WHEN raw_mad = 0 THEN 1e9 ELSE raw_mad END AS safe_mad
    FROM {source}
    JOIN (SELECT {keys}, median({value_col}::DOUBLE) AS centre FROM {source} GROUP BY ALL) USING ({keys})
    GROUP BY {keys}, centre)"""


def flagged_accesses(
    accesses: str = "access_logs", roster: str = "hr_roster", history: str | None = None
) -> str:
    """Select all accesses with their detection metrics and ``flagged_threat``.

    Baselines are computed from ``history``, which defaults to ``accesses``.
    """
    return f"""(
    SELECT *,
        hour(timestamp)::INTEGER AS hour_of_day,
        coalesce(action IN ('Download', 'Export'), false) AS moves_data,
        coalesce(hour_of_day < shift_start_hour OR hour_of_day >= shift_end_hour, false)
            AS out_of_hours,
        CASE WHEN moves_data THEN 0.6745e0 * (bytes_transferred - centre) / safe_mad END AS z,
        CASE WHEN moves_data AND bytes_transferred > 1e9 AND out_of_hours
                THEN 'Midnight Exfiltration'
            WHEN z > 3.5 AND bytes_transferred > 1e8 THEN 'Volume Anomaly (Slow Leak)'
            ELSE 'None' END AS flagged_threat
    FROM {accesses}
    LEFT JOIN {roster} USING (employee_id)
    LEFT JOIN {baselines(transfers(history or accesses))} USING (employee_id))"""


DECIMAL_AMOUNT = (
    "CASE WHEN isfinite(amount_myr) THEN amount_myr ELSE 0 END::DECIMAL(28, 2)"
)

SEGMENT_CASE_EXPR = """
    CASE WHEN recency_days > 90 THEN 'Churned'
        WHEN lifetime_value_myr > cutoff_myr AND recency_days > 30 THEN 'At-Risk VIP'
        WHEN account_age_days < 60 AND recency_days <= 14 THEN 'New Active'
        WHEN lifetime_value_myr > cutoff_myr AND recency_days <= 14 THEN 'Champion'
        ELSE 'Standard' END"""


def accounts(
    ledger: str = "transaction_history", profiles: str = "customer_profiles"
) -> str:
    """Select all accounts with their RFM metrics, profile, cutoff and ``customer_segment``."""
    return f"""(
    SELECT *, quantile_cont(lifetime_value_myr, 0.75) OVER () AS cutoff_myr,
        {SEGMENT_CASE_EXPR} AS customer_segment
    FROM (
        SELECT *,
            {days_between("last_transaction", "analysis_date")} AS recency_days,
            {days_between("onboarding_date", "analysis_date")} AS account_age_days,
            exact_value::DOUBLE AS lifetime_value_myr,
            lifetime_value_myr / nullif(frequency_count, 0) AS avg_transaction_value
        FROM (
            SELECT account_id, min(timestamp) AS first_transaction,
                max(timestamp) AS last_transaction,
                count(transaction_id) AS frequency_count, sum({DECIMAL_AMOUNT}) AS exact_value,
                (SELECT max(timestamp) + INTERVAL 24 HOUR FROM {ledger}) AS analysis_date
            FROM {ledger} WHERE account_id IS NOT NULL GROUP BY account_id)
        LEFT JOIN {profiles} USING (account_id)))"""


CSV_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"|[^",\r\n]*)"""
_TYPE_FORMATS = {
    "timestamp_ntz": (
        r"(?:[1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d"
        r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?",
        "TIMESTAMP",
    ),
    "double": (r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?", "DOUBLE"),
    "bigint": (r"[+-]?\d+", "BIGINT"),
    "int": (r"0*(?:\d|1\d|2[0-4])", "INTEGER"),
}


def unquote_field(raw_field: str) -> str:
    """Unquote a CSV field, returning null if it is empty."""
    return f"""nullif(replace(regexp_replace({raw_field}, '(?s)^"(.*)"$', '\\1'), '""', '"'), '')"""


def parse_value(text: str, data_type: str) -> str:
    """Cast text to the DuckDB equivalent of a Spark type; null if the format is invalid."""
    if data_type == "string":
        return text
    pattern, sql_type = _TYPE_FORMATS[data_type]
    return f"try_cast(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {text} END AS {sql_type})"


def parse_feed_lines(feed: str, table: str) -> str:
    """Parse a feed's CSV lines into ``line_id``, ``accepted`` and ``table``'s typed columns."""
    fields = [
        field.split() for field in SCHEMAS[table].split(",") if "row_id" not in field
    ]
    line_pattern = ",".join([f"({CSV_FIELD_PATTERN})"] * len(fields))
    text_exprs = []
    value_exprs = []
    checks = [f"regexp_full_match(line_text, '{line_pattern}')"]
    for group_index, (name, data_type) in enumerate(fields, start=1):
        raw_field = f"regexp_extract(line_text, '^{line_pattern}$', {group_index})"
        value = parse_value(f"{name}_text", data_type)
        text_exprs.append(f"{unquote_field(raw_field)} AS {name}_text")
        checks.append(f"({name}_text IS NULL OR {value} IS NOT NULL)")
        value_exprs.append(f"CASE WHEN accepted THEN {value} END AS {name}")
    return f"""(
    SELECT line_id, accepted, {", ".join(value_exprs)} FROM (
        SELECT *, {" AND ".join(checks)} AS accepted FROM (
            SELECT *, {", ".join(text_exprs)} FROM csv_lines WHERE feed = '{feed}' AND line_no > 1)))"""


LOGIN_FIELDS = "timestamp, user_id, ip_address, latitude, longitude, country, city, user_agent, login_status"
ACCESS_FIELDS = "timestamp, employee_id, system_accessed, action, bytes_transferred"
ROSTER_FIELDS = "name, department, role, shift_start_hour, shift_end_hour, risk_tier"
RFM_FIELDS = "account_id, recency_days, frequency_count, lifetime_value_myr"
METRIC_FIELDS = (
    f"{RFM_FIELDS}, city, acquisition_channel, onboarding_date, account_age_days, "
    "avg_transaction_value"
)

FAILURES = (
    "(SELECT * FROM auth_logs WHERE login_status = 'Failed' AND ip_address IS NOT NULL)"
)
TIMESTAMPED_FAILURES = f"(SELECT * FROM {FAILURES} WHERE timestamp IS NOT NULL)"
SUSPICIOUS_IP_SUBQUERY = (
    f"(SELECT ip_address FROM {FAILURES} GROUP BY ALL HAVING count(*) > 15)"
)
SCORED_TRANSFERS = f"""(
    SELECT *, 0.6745e0 * (bytes_transferred - centre) / safe_mad AS z
    FROM {transfers()} JOIN {baselines(transfers())} USING (employee_id))"""


def sessionize(source: str, keys: str, max_gap: str) -> str:
    """Add each row's session start as ``started``; gaps over ``max_gap`` start a new session."""
    return f"""(
    SELECT *, max(opening) OVER (PARTITION BY {keys} ORDER BY timestamp) AS started FROM (
        SELECT *, CASE WHEN timestamp <= lag(timestamp) OVER w + INTERVAL {max_gap} THEN NULL
            ELSE timestamp END AS opening
        FROM {source} WINDOW w AS (PARTITION BY {keys} ORDER BY timestamp)))"""


SPRAY_WAVES = """
WITH log AS (FROM auth_logs UNION ALL BY NAME FROM portal_logins),
tries AS (
    SELECT timestamp, user_id, ip_address, user_agent, login_status = 'Failed' AS failed FROM log
    QUALIFY failed AND timestamp IS NOT NULL AND user_id IS NOT NULL AND ip_address IS NOT NULL
        AND user_agent IS NOT NULL AND count(*) OVER (PARTITION BY ip_address, user_id) = 1
        AND count(*) FILTER (failed) OVER (PARTITION BY ip_address) <= 15
        AND count(*) FILTER (failed) OVER (PARTITION BY user_id, timestamp::DATE) <= 15),
kept AS (FROM tries QUALIFY count(*) OVER (PARTITION BY ip_address, user_agent) >= 2),
placed AS (
    SELECT *, max(opening) OVER (PARTITION BY user_agent ORDER BY timestamp) AS started FROM (
        SELECT *, CASE WHEN timestamp <= lag(timestamp) OVER w + INTERVAL 30 MINUTE THEN NULL
            ELSE timestamp END AS opening
        FROM kept WINDOW w AS (PARTITION BY user_agent ORDER BY timestamp))),
waves AS (
    SELECT user_agent, started, max(timestamp) AS ended, count(DISTINCT ip_address) AS ip_count,
        count(*) AS failure_count, count(DISTINCT user_id) AS users_tried
    FROM placed GROUP BY ALL HAVING ip_count >= 10)
SELECT *, (
    SELECT count(DISTINCT log.user_id) FROM log JOIN placed USING (ip_address, user_agent)
    WHERE login_status = 'Success' AND placed.user_agent = waves.user_agent
        AND placed.started = waves.started
        AND log.timestamp BETWEEN waves.started AND ended + INTERVAL 30 MINUTE) AS users_entered
FROM waves
"""


def cusum_change_points(baseline_filter: str = "true") -> str:
    """Select runs of transfers whose CUSUM score exceeds the alarm threshold.

    Each employee's baseline is the geometric mean size of transfers matching ``baseline_filter``.
    """
    return f"""
WITH RECURSIVE numbered AS (
    SELECT employee_id, timestamp, bytes_transferred AS size,
        exp(avg(ln(bytes_transferred)) FILTER ({baseline_filter}) OVER (PARTITION BY employee_id))
            AS usual_bytes,
        row_number() OVER (PARTITION BY employee_id ORDER BY timestamp, bytes_transferred) AS n
    FROM {transfers()} WHERE timestamp IS NOT NULL AND bytes_transferred > 0
    QUALIFY usual_bytes IS NOT NULL),
scores(employee_id, n, score, run) AS (
    SELECT DISTINCT employee_id, 0::BIGINT, 0e0, 0::BIGINT FROM numbered
    UNION ALL
    SELECT t.employee_id, t.n, greatest(0, score + ln(size / usual_bytes) - 0.5),
        CASE WHEN score > 0 THEN run ELSE t.n END
    FROM scores JOIN numbered t ON t.employee_id = scores.employee_id AND t.n = scores.n + 1)
SELECT employee_id, min(timestamp) AS started, min(timestamp) FILTER (score > 5) AS alarm_at,
    max(timestamp) AS peak_at, usual_bytes, max(score) AS peak_score,
    count(*) AS shifted_transfers, sum(size)::BIGINT AS shifted_bytes
FROM (
    FROM scores JOIN numbered USING (employee_id, n) WHERE score > 0
    QUALIFY n <= first(n) OVER (PARTITION BY employee_id, run ORDER BY score DESC, n))
GROUP BY employee_id, usual_bytes, run HAVING peak_score > 5
"""
