"""DuckDB SQL queries for the expected results of :mod:`tellsign.plans.ingest`."""

from tellsign.plans import shared_sql as sql
from tellsign.sources.schemas import get_column_names

_TABLES = (
    "auth_logs",
    "access_logs",
    "hr_roster",
    "transaction_history",
    "customer_profiles",
)
_QUALITY_CHECKS = [
    *[
        (table, column, "null", f"{column} IS NULL")
        for table in _TABLES
        for column in get_column_names(table)
    ],
    (
        "access_logs",
        "employee_id",
        "unknown",
        "employee_id NOT IN (SELECT employee_id FROM hr_roster)",
    ),
    (
        "transaction_history",
        "account_id",
        "unknown",
        "account_id NOT IN (SELECT account_id FROM customer_profiles)",
    ),
    ("auth_logs", "latitude", "invalid", "isnan(latitude) OR abs(latitude) > 90"),
    ("auth_logs", "longitude", "invalid", "isnan(longitude) OR abs(longitude) > 180"),
    (
        "auth_logs",
        "login_status",
        "invalid",
        "login_status NOT IN ('Success', 'Failed')",
    ),
    (
        "access_logs",
        "action",
        "invalid",
        "action NOT IN ('View', 'Query', 'Download', 'Export')",
    ),
    ("access_logs", "bytes_transferred", "invalid", "bytes_transferred < 0"),
    ("hr_roster", "shift_end_hour", "invalid", "shift_end_hour <= shift_start_hour"),
    ("transaction_history", "amount_myr", "invalid", "NOT isfinite(amount_myr)"),
]
_CONTENT_COLUMNS = {
    "auth_logs": sql.LOGIN_FIELDS,
    "access_logs": "*",
    "transaction_history": "*",
}
_VIOLATION_COUNTS = [
    (
        table,
        column,
        check,
        f"count({'*' if check == 'null' else column}) FILTER ({predicate})",
    )
    for table, column, check, predicate in _QUALITY_CHECKS
] + [
    (
        table,
        "*",
        "repeat",
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table}))",
    )
    for table, columns in _CONTENT_COLUMNS.items()
]

INPUT_QUALITY_REPORT = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
    f"{count_expr} AS bad_rows, count(*) AS total_rows FROM {table}"
    for table, column, check, count_expr in _VIOLATION_COUNTS
)

LOGIN_CSV_INGEST = f"SELECT * FROM {sql.parse_feed_lines('logins', 'auth_logs')}"

LEDGER_CSV_MERGE = f"""
WITH delivered AS (
    SELECT * EXCLUDE (line_id, accepted) FROM {sql.parse_feed_lines("ledger", "transaction_history")}
    WHERE transaction_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_id))
SELECT *, 'kept' AS merge_action FROM transaction_history ANTI JOIN delivered USING (transaction_id)
UNION ALL
SELECT *, 'replaced' FROM delivered SEMI JOIN transaction_history USING (transaction_id)
UNION ALL
SELECT *, 'inserted' FROM delivered ANTI JOIN transaction_history USING (transaction_id)
"""

ROSTER_CSV_UPSERT = f"""
WITH delivered AS (
    SELECT * EXCLUDE (line_id, accepted) FROM {sql.parse_feed_lines("roster", "hr_roster")}
    WHERE employee_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY employee_id)),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM hr_roster)
SELECT *, 'kept' AS merge_action FROM hr_roster ANTI JOIN changed USING (employee_id)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN hr_roster USING (employee_id)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN hr_roster USING (employee_id)
"""

FEED_LATENESS_PROFILE = """
WITH measured AS (
    SELECT feed, epoch_us(received_at) - epoch_us(event_time) AS delay,
        greatest(0, epoch_us(max(event_time) OVER earlier) - epoch_us(event_time)) AS lag
    FROM feed_receipts WHERE event_time <= received_at
    WINDOW earlier AS (PARTITION BY feed ORDER BY epoch_us(received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
feeds AS (
    SELECT feed, coalesce(n, 0) AS measured_rows, receipts - measured_rows AS skipped_rows,
        delays, lags, unnest([500, 900, 990, 999, 1000]) AS permille
    FROM (SELECT feed, count(*) AS receipts FROM feed_receipts GROUP BY ALL)
    LEFT JOIN (
        SELECT feed, count(*) AS n, list_sort(list(delay)) AS delays, list_sort(list(lag)) AS lags
        FROM measured GROUP BY ALL) USING (feed))
SELECT feed, permille, measured_rows, skipped_rows, delays[place] / 1e6 AS delay_seconds,
    horizon / 1e6 AS horizon_seconds,
    (SELECT count(*) FROM measured WHERE measured.feed = f.feed AND lag > horizon) AS rows_beyond
FROM (
    SELECT *, (measured_rows * permille + 999) // 1000 AS place, lags[place] AS horizon
    FROM feeds) f
"""

SENDER_OUTAGES = """
WITH gaps AS (
    SELECT feed, sender, received_at AS silent_from,
        coalesce(lead(received_at) OVER w, (SELECT max(received_at) FROM feed_receipts))
            AS silent_until,
        lead(received_at) OVER w IS NULL AS ongoing
    FROM feed_receipts WHERE sender IS NOT NULL AND received_at IS NOT NULL
    WINDOW w AS (PARTITION BY feed, sender ORDER BY received_at))
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 3600e6 AS silent_hours, (
    SELECT count(*) FROM feed_receipts r
    WHERE r.feed = gaps.feed AND r.sender = gaps.sender AND received_at >= silent_until
        AND event_time > silent_from AND event_time < silent_until) AS backlog_rows
FROM gaps WHERE silent_until > silent_from + INTERVAL 24 HOUR
"""

SENDER_CLOCK_FAULTS = """
SELECT feed, sender, received_at::DATE AS arrival_date, count(*) AS receipts,
    count(*) FILTER (event_time > received_at) AS ahead_rows,
    max(epoch_us(event_time) - epoch_us(received_at)) FILTER (event_time > received_at) / 1e6
        AS max_ahead_seconds,
    count(*) FILTER (event_time < received_at - INTERVAL 365 DAY) AS reset_rows
FROM feed_receipts WHERE sender IS NOT NULL AND event_time IS NOT NULL AND received_at IS NOT NULL
GROUP BY ALL HAVING ahead_rows + reset_rows > 0
"""
