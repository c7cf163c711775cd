"""Insider threat reports: investigation cases, risk rankings, dashboards and threshold tuning."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.numbers import sum_where
from tellsign.functions.predicates import is_volume_outlier
from tellsign.functions.times import month_start
from tellsign.insiders.detection import (
    SIZE_COLUMN,
    filter_valid_transfers,
    score_transfers,
    transfer_baselines,
)
from tellsign.operators.ordered import top_n_per_group
from tellsign.operators.sessions import with_session
from tellsign.operators.tables import filter_not_null, sweep
from tellsign.rules import MIDNIGHT_EXFILTRATION, NO_THREAT, SLOW_LEAK, InsiderRules
from tellsign.sources.scratch import materialize

_ALERT_TOTAL_COLUMNS = ("midnight_count", "leak_count", "flagged_bytes")


def build_investigation_cases(
    alerts: DataFrame, gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Sessionize each employee's alerts into cases, splitting on inactivity longer than ``gap``."""
    columns = [
        "employee_id",
        "timestamp",
        "department",
        "system_accessed",
        SIZE_COLUMN,
        "flagged_threat",
    ]
    timestamped = materialize(filter_not_null(alerts, "timestamp").select(*columns))
    return (
        with_session(timestamped, ["employee_id"], gap)
        .groupBy("employee_id", "started", "department")
        .agg(
            F.max("timestamp").alias("ended"),
            *_alert_aggregates(),
            F.count_distinct("system_accessed").alias("system_count"),
        )
        .select(
            "employee_id",
            "started",
            "ended",
            "department",
            *_ALERT_TOTAL_COLUMNS,
            "system_count",
        )
    )


def rank_employees_by_risk(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` employees in each department by flagged bytes."""
    employee_columns = ["employee_id", "department", "risk_tier"]
    totals = alerts.groupBy(*employee_columns).agg(*_alert_aggregates())
    sort_order = [F.desc("flagged_bytes"), "employee_id"]
    ranked = top_n_per_group(totals, ["department"], sort_order, top_n, "risk_rank")
    return ranked.select(*employee_columns, "risk_rank", *_ALERT_TOTAL_COLUMNS)


def build_threat_dashboard(labeled_accesses: DataFrame) -> DataFrame:
    """Roll up access counts, threat counts and flagged bytes by department, system and month.

    ``level`` is the number of dimensions that a row is grouped by, with 0 for the grand total.
    """
    dimensions = ["department", "system_accessed", "month_start"]
    flagged_employee = F.when(
        F.col("flagged_threat") != NO_THREAT, F.col("employee_id")
    )
    # Pre-aggregate so that the rollup expands grouped rows rather than raw accesses.
    pre_aggregated = (
        labeled_accesses.withColumn("month_start", month_start("timestamp"))
        .groupBy(*dimensions, flagged_employee.alias("flagged_employee"))
        .agg(F.count("*").alias("accesses"), *_alert_aggregates())
    )
    return (
        pre_aggregated.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            *[
                F.sum(metric).alias(metric)
                for metric in ("accesses", *_ALERT_TOTAL_COLUMNS)
            ],
            F.count_distinct("flagged_employee").alias("flagged_employees"),
        )
        .select(
            "level", *dimensions, "accesses", *_ALERT_TOTAL_COLUMNS, "flagged_employees"
        )
    )


def sweep_thresholds(
    accesses: DataFrame,
    z_thresholds: Sequence[float] = (2.5, 3.5, 5.0, 10.0),
    size_thresholds: Sequence[int] = (10**7, 10**8, 10**9),
) -> DataFrame:
    """Compute the slow-leak alert volume for each combination of z-score and size thresholds."""
    candidates = filter_valid_transfers(accesses).filter(
        F.col(SIZE_COLUMN) > min(size_thresholds)
    )
    param_grid = [
        (
            {"max_z": float(max_z), "min_bytes": F.lit(min_bytes).cast("bigint")},
            is_volume_outlier(
                "robust_z_score",
                SIZE_COLUMN,
                InsiderRules(max_z=max_z, min_bytes=min_bytes),
            ),
        )
        for max_z in z_thresholds
        for min_bytes in size_thresholds
    ]
    return sweep(
        score_transfers(candidates, transfer_baselines(accesses)),
        param_grid,
        {"flagged_rows": F.lit(1), "flagged_bytes": SIZE_COLUMN},
        ("flagged_employees", "employee_id"),
    ).select("max_z", "min_bytes", "flagged_rows", "flagged_employees", "flagged_bytes")


def compute_size_percentiles(
    accesses: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 5000
) -> DataFrame:
    """Compute approximate size percentiles per system and action, for tuning size thresholds.

    The relative rank error within each group is at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx(
        F.col(SIZE_COLUMN).cast("double"), [p / 100 for p in percentiles], accuracy
    )
    return (
        filter_not_null(accesses, SIZE_COLUMN)
        .groupBy("system_accessed", "action")
        .agg(F.count("*").alias("access_count"), estimates.alias("sizes"))
        .withColumns(
            {
                f"p{p}_bytes": F.col("sizes")[index]
                for index, p in enumerate(percentiles)
            }
        )
        .drop("sizes")
    )


def _alert_aggregates() -> list[Column]:
    threat = F.col("flagged_threat")
    return [
        F.count_if(threat == MIDNIGHT_EXFILTRATION).alias("midnight_count"),
        F.count_if(threat == SLOW_LEAK).alias("leak_count"),
        sum_where(threat != NO_THREAT, SIZE_COLUMN).alias("flagged_bytes"),
    ]
