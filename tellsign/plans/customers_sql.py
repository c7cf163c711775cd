"""DuckDB SQL queries for the expected results of :mod:`tellsign.plans.customers`."""

from tellsign.plans import shared_sql as sql

VALUE_CUTOFFS = f"""
SELECT unnest([25, 50, 75, 90, 99]) AS "percent",
    unnest(quantile_cont(lifetime_value_myr, [0.25, 0.5, 0.75, 0.9, 0.99])) AS cutoff_myr,
    count(*) AS account_count, analysis_date
FROM {sql.accounts()} GROUP BY analysis_date
"""

RFM_QUINTILE_SCORES = f"""
SELECT {sql.RFM_FIELDS},
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY exact_value) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM {sql.accounts()} WHERE last_transaction IS NOT NULL
"""

VALUE_CONCENTRATION = f"""
SELECT account_id, lifetime_value_myr, row_number() OVER w AS value_rank,
    sum(exact_value) OVER w::DOUBLE AS cumulative_value_myr,
    cumulative_value_myr / sum(exact_value) OVER ()::DOUBLE AS cumulative_share
FROM {sql.accounts()} WHERE exact_value > 0 WINDOW w AS (ORDER BY exact_value DESC, account_id)
"""

TRANSACTION_AMOUNT_OUTLIERS = f"""
WITH priced AS (
    SELECT *, (100 * {sql.DECIMAL_AMOUNT})::DOUBLE AS cents
    FROM transaction_history WHERE isfinite(amount_myr))
SELECT transaction_id, account_id, timestamp, transaction_type, amount_myr,
    centre / 100 AS median_amount, raw_mad / 100 AS mad_amount,
    0.6745e0 * (cents - centre) / raw_mad AS robust_z_score
FROM priced
JOIN {sql.baselines("priced", "account_id, transaction_type", "cents")}
    USING (account_id, transaction_type)
WHERE n >= 5 AND raw_mad > 0 AND robust_z_score > 3.5
"""

SEGMENT_REVENUE_DASHBOARD = f"""
SELECT grouping(customer_segment, city, acquisition_channel)::INTEGER AS level,
    customer_segment, city, acquisition_channel, count(*) AS accounts,
    sum(exact_value)::DOUBLE AS value_myr,
    coalesce(sum(exact_value) FILTER (customer_segment = 'At-Risk VIP'), 0)::DOUBLE
        AS at_risk_value_myr,
    count(*) FILTER (customer_segment = 'Churned') / count(*) AS churn_rate
FROM {sql.accounts()}
GROUP BY CUBE (customer_segment, city, acquisition_channel) HAVING count(*) > 0
"""

MONTHLY_SEGMENT_HISTORY = f"""
WITH snapshots AS (
    SELECT DISTINCT (date_trunc('month', timestamp) + INTERVAL 1 MONTH)::DATE AS snapshot_date
    FROM transaction_history),
totals AS (
    SELECT snapshot_date, account_id,
        {sql.days_between("max(timestamp)", "snapshot_date")} AS recency_days,
        count(transaction_id) AS frequency_count, sum({sql.DECIMAL_AMOUNT})::DOUBLE AS lifetime_value_myr
    FROM snapshots JOIN transaction_history ON timestamp < snapshot_date
    WHERE account_id IS NOT NULL GROUP BY snapshot_date, account_id)
SELECT snapshot_date, {sql.RFM_FIELDS}, {sql.SEGMENT_CASE_EXPR} AS customer_segment FROM (
    SELECT *, {sql.days_between("onboarding_date", "snapshot_date")} AS account_age_days,
        quantile_cont(lifetime_value_myr, 0.75) OVER (PARTITION BY snapshot_date) AS cutoff_myr
    FROM totals LEFT JOIN customer_profiles USING (account_id))
"""

SEGMENT_TRANSITIONS = f"""
SELECT *, accounts / sum(accounts) OVER (PARTITION BY snapshot_date, from_segment) AS share FROM (
    SELECT *, count(*) AS accounts FROM (
        SELECT snapshot_date,
            lag(customer_segment, 1, 'Absent') OVER (PARTITION BY account_id ORDER BY snapshot_date)
                AS from_segment,
            customer_segment AS to_segment
        FROM ({MONTHLY_SEGMENT_HISTORY}))
    GROUP BY ALL)
"""

COHORT_RETENTION_VALUE = f"""
WITH member_months AS (
    SELECT *, unnest(range(1 + date_diff(
        'month', cohort_month, (SELECT max(timestamp)::DATE FROM transaction_history)
    )))::INTEGER AS month_index
    FROM (
        SELECT *, date_trunc('month', onboarding_date)::DATE AS cohort_month
        FROM customer_profiles)),
months AS (
    SELECT cohort_month, acquisition_channel, month_index,
        count(DISTINCT m.account_id) AS cohort_size,
        count(DISTINCT t.account_id) AS active_accounts,
        sum({sql.DECIMAL_AMOUNT}) AS earned
    FROM member_months m LEFT JOIN transaction_history t ON t.account_id = m.account_id
        AND date_trunc('month', timestamp) = cohort_month + to_months(month_index)
    GROUP BY 1, 2, 3)
SELECT * EXCLUDE (earned), active_accounts / cohort_size AS retention, earned::DOUBLE AS value_myr,
    sum(earned) OVER (PARTITION BY cohort_month, acquisition_channel ORDER BY month_index)::DOUBLE
        / cohort_size AS cumulative_value_per_account
FROM months
"""

CHURN_SURVIVAL_CURVE = f"""
WITH lives AS (
    SELECT *, CASE WHEN recency_days > 90 THEN last_transaction ELSE analysis_date END AS seen_until
    FROM {sql.accounts()} WHERE last_transaction IS NOT NULL),
endings AS (
    SELECT acquisition_channel,
        {sql.days_between("first_transaction", "seen_until")} AS duration_days,
        count(*) FILTER (recency_days > 90) AS churned,
        count(*) FILTER (recency_days <= 90) AS censored
    FROM lives GROUP BY 1, 2)
SELECT *, product(1 - churned / at_risk) OVER (
    PARTITION BY acquisition_channel ORDER BY duration_days) AS survival
FROM (
    SELECT acquisition_channel, duration_days,
        sum(churned + censored) OVER (
            PARTITION BY acquisition_channel ORDER BY duration_days DESC)::BIGINT AS at_risk,
        churned, censored
    FROM endings)
"""

OVERDUE_ACCOUNTS = """
SELECT account_id, count(*) AS active_days, median(gap::DOUBLE) AS median_gap_days,
    max(active_on) AS last_active,
    (SELECT max(timestamp)::DATE FROM transaction_history) - max(active_on) AS silent_days
FROM (
    SELECT *, active_on - lag(active_on) OVER (PARTITION BY account_id ORDER BY active_on) AS gap
    FROM (
        SELECT DISTINCT account_id, timestamp::DATE AS active_on FROM transaction_history
        WHERE account_id IS NOT NULL AND timestamp IS NOT NULL))
GROUP BY account_id
HAVING active_days >= 5 AND silent_days > 3 * median_gap_days AND silent_days < 90
"""

_CLEAN_LEDGER = f"""(
    SELECT transaction_id, account_id, max(timestamp) AS timestamp,
        max({sql.DECIMAL_AMOUNT})::DOUBLE AS amount_myr
    FROM transaction_history WHERE transaction_id IS NOT NULL GROUP BY ALL
    UNION ALL SELECT transaction_id, account_id, timestamp, amount_myr
    FROM transaction_history WHERE transaction_id IS NULL)"""

DUPLICATE_TRANSACTION_IMPACT = f"""
SELECT account_id, a.frequency_count, c.frequency_count AS clean_frequency_count,
    a.frequency_count - c.frequency_count AS extra_rows,
    a.lifetime_value_myr, c.lifetime_value_myr AS clean_value_myr,
    (a.exact_value - c.exact_value)::DOUBLE AS extra_value_myr,
    a.customer_segment, c.customer_segment AS clean_segment,
    a.customer_segment <> c.customer_segment AS segment_changed
FROM {sql.accounts()} a JOIN {sql.accounts(_CLEAN_LEDGER)} c USING (account_id)
"""

MONTHLY_REVENUE_BRIDGE = f"""
WITH active AS (
    SELECT account_id, date_trunc('month', timestamp)::DATE AS month_start,
        sum({sql.DECIMAL_AMOUNT}) AS value
    FROM transaction_history WHERE account_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
earlier AS (
    SELECT account_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, value AS former
    FROM active),
moves AS (
    SELECT month_start, coalesce(former, 0) AS before, coalesce(value, 0) AS after,
        CASE WHEN value IS NULL THEN 'lapsed'
            WHEN month_start = min(month_start) OVER (PARTITION BY account_id) THEN 'new'
            WHEN former IS NULL THEN 'returned' WHEN value > former THEN 'grown'
            WHEN value < former THEN 'shrunk' ELSE 'level' END AS movement
    FROM active FULL JOIN earlier USING (account_id, month_start))
SELECT month_start, movement, count(*) AS accounts, sum(before)::DOUBLE AS previous_value_myr,
    sum(after)::DOUBLE AS value_myr, sum(after - before)::DOUBLE AS change_myr
FROM moves WHERE month_start <= (SELECT max(month_start) FROM active) GROUP BY ALL
"""

WIN_BACK_OUTCOMES = f"""
WITH at_risk AS (
    SELECT snapshot_date, lifetime_value_myr::DECIMAL(28, 2) AS value, (
        SELECT sum({sql.DECIMAL_AMOUNT}) FROM transaction_history t
        WHERE t.account_id = h.account_id
            AND timestamp >= snapshot_date AND timestamp < snapshot_date + 90) AS returned
    FROM ({MONTHLY_SEGMENT_HISTORY}) h WHERE customer_segment = 'At-Risk VIP')
SELECT snapshot_date, count(value) AS at_risk_accounts,
    coalesce(sum(value), 0)::DOUBLE AS at_risk_value_myr, count(returned) AS returned_accounts,
    coalesce(sum(returned), 0)::DOUBLE AS returned_value_myr,
    returned_accounts / nullif(at_risk_accounts, 0) AS return_rate,
    (SELECT max(timestamp) FROM transaction_history) >= snapshot_date + 90 AS window_complete
FROM (
    SELECT DISTINCT (date_trunc('month', timestamp) + INTERVAL 1 MONTH)::DATE AS snapshot_date
    FROM transaction_history WHERE timestamp IS NOT NULL)
LEFT JOIN at_risk USING (snapshot_date) GROUP BY snapshot_date
"""
