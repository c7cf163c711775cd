"""Simulate data theft scenarios against each employee's real history to find detection gaps."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.functions.robust import guard_mad, robust_z_score
from tellsign.insiders.detection import (
    SIZE_COLUMN,
    threat_label,
    filter_valid_transfers,
)
from tellsign.operators.quantiles import compute_robust_baselines
from tellsign.operators.tables import record
from tellsign.rules import TRANSFER_ACTIONS, InsiderRules


class TheftScenario(NamedTuple):
    """A series of equal-sized transfers at ``hour_of_day``, or during the shift if it is ``None``."""

    scenario: str
    transfers: int
    bytes_transferred: int
    hour_of_day: int | None = None


THEFT_SCENARIOS = (
    TheftScenario("midnight", 5, 2_500_000_000, hour_of_day=2),
    TheftScenario("slow_leak", 20, 850_000_000),
)


def simulate_detection_coverage(
    accesses: DataFrame,
    roster: DataFrame,
    rules: InsiderRules = InsiderRules(),
    scenarios: Sequence[TheftScenario] = THEFT_SCENARIOS,
) -> DataFrame:
    """Return the threat label for each employee and scenario, simulating each pair independently.

    Synthetic transfers are included in the baseline they are scored against, as real ones would be.
    For an employee with a short history, this can make the theft look normal.
    """
    keys = ["employee_id", "scenario"]
    employee_scenarios = roster.select(
        "*",
        F.inline(F.array(*[record(**scenario._asdict()) for scenario in scenarios])),
    )
    synthetic_transfers = employee_scenarios.select(
        *keys, F.explode(F.array_repeat(SIZE_COLUMN, "transfers")).alias(SIZE_COLUMN)
    )
    scenario_name = F.explode(
        F.lit([scenario.scenario for scenario in scenarios])
    ).alias("scenario")
    real_transfers = filter_valid_transfers(accesses).select(
        "employee_id", scenario_name, SIZE_COLUMN
    )
    return (
        employee_scenarios.join(
            compute_robust_baselines(
                real_transfers.unionByName(synthetic_transfers), keys, SIZE_COLUMN
            ),
            keys,
        )
        .withColumn("action", F.lit(TRANSFER_ACTIONS[0]))
        .withColumn(
            "robust_z_score", robust_z_score(SIZE_COLUMN, "median", guard_mad("mad"))
        )
        .select(
            *keys,
            "department",
            "risk_tier",
            (F.col("count") - F.col("transfers")).alias("real_transfers"),
            F.col("median").alias("median_bytes"),
            guard_mad("mad").alias("guarded_mad_bytes"),
            "robust_z_score",
            threat_label(rules).alias("flagged_threat"),
        )
    )
