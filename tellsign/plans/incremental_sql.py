"""DuckDB SQL queries for the expected results of :mod:`tellsign.plans.incremental`.

Each query compares two full recomputations, one before and one after the incremental load.
"""

from tellsign.plans import shared_sql as sql

INCREMENTAL_LOGIN_FLAGS = f"""
WITH first_load AS (SELECT * FROM auth_logs WHERE timestamp < '2025-12-01')
SELECT row_id, early.flagged_threat AS previous_threat, late.flagged_threat,
    CASE WHEN previous_threat IS NULL THEN 'inserted'
        WHEN previous_threat <> late.flagged_threat THEN 'updated' ELSE 'kept' END AS merge_action
FROM {sql.flagged_logins()} late LEFT JOIN {sql.flagged_logins("first_load")} early USING (row_id)
"""

INCREMENTAL_INSIDER_FLAGS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS serial FROM access_logs),
first_load AS (SELECT * FROM numbered WHERE timestamp < '2025-12-01')
SELECT {sql.ACCESS_FIELDS}, previous_threat, flagged_threat,
    CASE WHEN flagged_threat = 'None' THEN 'withdrawn'
        WHEN previous_threat <> 'None' THEN 'kept' ELSE 'raised' END AS merge_action
FROM {sql.flagged_accesses("numbered")} LEFT JOIN (
    SELECT serial, flagged_threat AS previous_threat FROM {sql.flagged_accesses("first_load")}
) USING (serial)
WHERE flagged_threat <> 'None' OR previous_threat <> 'None'
"""

INCREMENTAL_SEGMENT_MERGE = f"""
WITH first_load AS (SELECT * FROM transaction_history WHERE timestamp < '2025-12-01')
SELECT {sql.RFM_FIELDS}, previous_segment, customer_segment,
    previous_segment IS DISTINCT FROM customer_segment AS segment_changed
FROM {sql.accounts()} LEFT JOIN (
    SELECT account_id, customer_segment AS previous_segment FROM {sql.accounts("first_load")}
) USING (account_id)
"""
