"""DuckDB SQL queries for the expected results of :mod:`tellsign.plans.exports`."""

from tellsign.plans.shared_sql import as_read_from_csv

LABEL_HOLDOUT_EXPORT = f"""
SELECT 'labelled' AS copy_name, *
FROM {as_read_from_csv("auth_logs")} LEFT JOIN {as_read_from_csv("login_labels")} USING (row_id)
UNION ALL SELECT 'raw', *, NULL FROM {as_read_from_csv("auth_logs")}
"""

USER_TIMELINE_EXPORT = """
SELECT *,
    row_number() OVER (ORDER BY user_id NULLS LAST, timestamp NULLS LAST, row_id) AS log_position,
    CASE WHEN user_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY user_id ORDER BY timestamp NULLS LAST, row_id)
    END AS user_position
FROM auth_logs
"""

CHRONOLOGICAL_LEDGER_EXPORT = """
SELECT row_number() OVER (
    ORDER BY timestamp NULLS LAST, transaction_id NULLS LAST, account_id NULLS LAST,
        transaction_type NULLS LAST, amount_myr NULLS LAST) AS ledger_position, *
FROM transaction_history
"""
