"""Error bound tests for the approximate jobs. Each query returns the rows that violate a bound."""

import pytest
from pyspark.sql import functions as F

from tellsign.logins.reports import failure_heavy_hitters
from tellsign.plans import shared_sql as sql
from tellsign.plans.catalog import JOBS
from tests.support import collect_rows, run_sql, get_sample_data_dir

_PERCENTILE_VIOLATION_SQL = " OR ".join(
    f"""count(*) FILTER (bytes_transferred < p{percent}_bytes)
        > {percent / 100 + 0.002} * count(*) + 1
    OR count(*) FILTER (bytes_transferred > p{percent}_bytes)
        > {1.002 - percent / 100} * count(*) + 1""" for percent in (50, 95, 99)
)
_DISTINCT_COUNT_VIOLATION_SQL = " OR ".join(
    f"abs(any_value({estimate}) - {exact}) > greatest(3, 0.05 * {exact})"
    for name, key in (("users", "user_id"), ("ips", "ip_address"))
    for estimate, exact in (
        (f"day_{name}", f"count(DISTINCT {key}) FILTER (timestamp::DATE = login_date)"),
        (f"{name}_30d", f"count(DISTINCT {key})"),
    )
)
_EXACT_COLUMNS = "account_id, recency_days, account_age_days, lifetime_value_myr"

VIOLATION_QUERIES = {
    "approx_transfer_baselines": f"""
        SELECT employee_id FROM {sql.transfers()} FULL JOIN result USING (employee_id)
        GROUP BY employee_id
        HAVING any_value(transfer_count) IS DISTINCT FROM count(bytes_transferred)
            OR greatest(
                count(*) FILTER (bytes_transferred < median_bytes),
                count(*) FILTER (bytes_transferred > median_bytes),
                count(*) FILTER (abs(bytes_transferred - median_bytes) < mad_bytes),
                count(*) FILTER (abs(bytes_transferred - median_bytes) > mad_bytes)
            ) > 0.51 * count(*)""",
    "approx_traffic_percentiles": f"""
        SELECT a.system_accessed, a.action FROM access_logs a LEFT JOIN result r
            ON a.system_accessed IS NOT DISTINCT FROM r.system_accessed
            AND a.action IS NOT DISTINCT FROM r.action
        WHERE bytes_transferred IS NOT NULL GROUP BY 1, 2
        HAVING any_value(access_count) IS DISTINCT FROM count(*) OR {_PERCENTILE_VIOLATION_SQL}""",
    "approx_login_reach": f"""
        SELECT login_date FROM result
        JOIN auth_logs ON login_date - timestamp::DATE BETWEEN 0 AND 29
        GROUP BY login_date HAVING {_DISTINCT_COUNT_VIOLATION_SQL}
        UNION ALL SELECT login_date FROM result FULL JOIN (
            SELECT timestamp::DATE AS login_date, count(*) AS n
            FROM auth_logs WHERE timestamp IS NOT NULL GROUP BY 1) USING (login_date)
        WHERE logins IS DISTINCT FROM n""",
    "approx_heavy_failure_sources": f"""
        SELECT ip_address FROM result FULL JOIN (
            SELECT ip_address, count(*) AS n, sum(count(*)) OVER () AS total
            FROM {sql.FAILURES} GROUP BY 1) USING (ip_address)
        WHERE CASE WHEN total_failures IS NULL THEN n >= 0.001 * total
            ELSE total_failures IS DISTINCT FROM total OR n < 0.0005 * total
                OR abs(estimated_failures - n) > 0.0005 * total END""",
    "approx_customer_segments": f"""
        SELECT account_id FROM result WHERE customer_segment <> {sql.SEGMENT_CASE_EXPR}
        UNION ALL SELECT account_id FROM (
            SELECT {_EXACT_COLUMNS} FROM {sql.accounts()} EXCEPT SELECT {_EXACT_COLUMNS} FROM result)
        UNION ALL SELECT 'cutoff' FROM result
        HAVING count(*) FILTER (lifetime_value_myr < cutoff_myr) > 0.755 * count(*) + 1
            OR count(*) FILTER (lifetime_value_myr > cutoff_myr) > 0.255 * count(*) + 1
            OR count(DISTINCT cutoff_myr) <> 1""",
}


@pytest.mark.parametrize("name", VIOLATION_QUERIES)
def test_error_bounds_hold_on_sample_and_edge_case_data(
    spark, hostile_dir, side_by_side, name
):
    def check_error_bounds(job_name: str) -> None:
        for data_dir in (get_sample_data_dir("sf0.1"), hostile_dir):
            result = JOBS[job_name](spark, data_dir).toArrow()
            assert result.num_rows > 0
            assert (
                collect_rows(
                    run_sql(data_dir, VIOLATION_QUERIES[job_name], result=result)
                )
                == []
            )

    side_by_side(check_error_bounds, name)


def test_finds_evenly_spread_heavy_hitter_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_count, row_id = 1_000_000, F.col("id")
    ip_address = (
        F.when(row_id % 1000 == 0, "heavy")
        .when(row_id % 2500 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    logins_df = spark.range(row_count).select(
        ip_address.alias("ip_address"), F.lit("Failed").alias("login_status")
    )
    ((heavy_hitter, estimate, total_failures),) = collect_rows(
        failure_heavy_hitters(logins_df)
    )
    assert (heavy_hitter, total_failures) == ("heavy", row_count)
    assert 1000 <= estimate <= 1500
