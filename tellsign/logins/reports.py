"""Aggregate reports and sorted views of the login log."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import nulls_last
from tellsign.functions.numbers import sum_where
from tellsign.functions.predicates import is_failure
from tellsign.functions.times import date_of
from tellsign.operators.ordered import sort_with_totals
from tellsign.operators.tables import filter_not_null
from tellsign.rules import BRUTE_FORCE, IMPOSSIBLE_TRAVEL, NO_THREAT

# HyperLogLog sketches of 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
# Frequent-item sketches are merged in groups first, so that no task has to read them all.
_SKETCHES_PER_MERGE = 512


def threat_dashboard(flagged_logins: DataFrame) -> DataFrame:
    """Count logins, failures, threats and flagged users over a cube of date and country."""
    threat = F.col("flagged_threat")
    count_exprs = {
        "logins": F.count("*"),
        "failures": F.count_if(is_failure()),
        "brute_force": F.count_if(threat == BRUTE_FORCE),
        "impossible_travel": F.count_if(threat == IMPOSSIBLE_TRAVEL),
    }
    # Pre-aggregate so that the cube expands one row per group instead of one row per login.
    pre_aggregated = flagged_logins.groupBy(
        date_of("timestamp").alias("login_date"),
        "country",
        F.when(threat != NO_THREAT, F.col("user_id")).alias("flagged_user"),
    ).agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    level = F.get(
        F.lit(["day_country", "day", "country", "total"]), F.grouping_id().cast("int")
    )
    return (
        pre_aggregated.cube("login_date", "country")
        .agg(
            level.alias("level"),
            *[F.sum(name).alias(name) for name in count_exprs],
            F.count_distinct("flagged_user").alias("flagged_users"),
        )
        .select("level", "login_date", "country", *count_exprs, "flagged_users")
    )


def sort_user_timeline(logins: DataFrame) -> DataFrame:
    """Sort logins by user and timestamp, nulls last, and add global and per-user row numbers."""
    numbered = sort_with_totals(
        logins.withColumn("_anonymous", F.col("user_id").isNull()),
        [*nulls_last("timestamp"), "row_id"],
        {"log_position": F.lit(1)},
        keys=["_anonymous", "user_id"],
        group_totals={"user_position": F.lit(1)},
    )
    user_position = F.when(~F.col("_anonymous"), F.col("user_position"))
    return numbered.select(
        *logins.columns, "log_position", user_position.alias("user_position")
    )


def approximate_reach(logins: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct users and IP addresses per date and over a trailing ``days``-day window.

    The log is scanned once to build daily HyperLogLog sketches, which are unioned for each window.
    """
    sketch_cols = {"users": "user_id", "ips": "ip_address"}
    daily_sketches = (
        filter_not_null(logins, "timestamp")
        .groupBy(date_of("timestamp").alias("seen_on"))
        .agg(
            F.count("*").alias("logins"),
            *[
                F.hll_sketch_agg(col, _SKETCH_BITS).alias(name)
                for name, col in sketch_cols.items()
            ],
        )
    )
    window_end_date = F.explode(F.sequence("seen_on", F.date_add("seen_on", days - 1)))
    is_same_day = F.col("seen_on") == F.col("login_date")
    daily_login_count = sum_where(is_same_day, "logins").alias("logins")
    estimates = {
        f"day_{name}": sum_where(is_same_day, F.hll_sketch_estimate(name))
        for name in sketch_cols
    }
    for name in sketch_cols:
        estimates[f"{name}_{days}d"] = F.hll_sketch_estimate(F.hll_union_agg(name))
    return (
        daily_sketches.withColumn("login_date", window_end_date)
        .groupBy("login_date")
        .agg(
            daily_login_count,
            *[estimate.alias(name) for name, estimate in estimates.items()],
        )
        .filter(F.col("logins") > 0)
    )


def failure_heavy_hitters(logins: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find IP addresses that account for at least ``min_share`` of all failed logins.

    Runs in one pass with fixed memory. The error in each estimated share is below
    ``min_share / 4``. To avoid false negatives, the result may also include addresses whose true
    share is between ``min_share / 2`` and ``min_share``.
    """
    max_tracked = F.lit(math.ceil(12 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", "ip_address", max_tracked)
    partial_sketches = (
        filter_not_null(logins.filter(is_failure()), "ip_address")
        .select(
            "ip_address",
            F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("merger"),
        )
        .groupBy("merger")
        .agg(F.count("*").alias("failures"), sketch.alias("sketch"))
    )
    # Group by a constant so that input with no failures yields no row, and no sketch to merge.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("failures").alias("total_failures"),
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    top_ips = F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k))
    estimates = merged.select(
        top_ips.alias("ip_address", "estimated_failures"), "total_failures"
    )
    return estimates.filter(
        F.col("estimated_failures") >= 0.75 * min_share * F.col("total_failures")
    )
