"""Core insider threat rules: massive transfers outside shift hours, and slow leaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import first_matching_label
from tellsign.functions.predicates import (
    is_massive_transfer,
    is_out_of_hours,
    is_transfer,
    is_volume_outlier,
)
from tellsign.functions.robust import abs_deviation, guard_mad, robust_z_score
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.quantiles import compute_robust_baselines
from tellsign.operators.tables import apply_to_subset, filter_not_null
from tellsign.rules import MIDNIGHT_EXFILTRATION, NO_THREAT, SLOW_LEAK, InsiderRules

SIZE_COLUMN = "bytes_transferred"
EVIDENCE_COLUMNS = ("median_bytes", "mad_bytes", "robust_z_score")


def filter_valid_transfers(accesses: DataFrame) -> DataFrame:
    """Return downloads and exports with a non-null employee ID and size."""
    return filter_not_null(accesses.filter(is_transfer()), "employee_id", SIZE_COLUMN)


def enrich_with_roster(accesses: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the employee's HR columns (null for unknown employees) and ``hour_of_day``."""
    return lookup_join(accesses, roster, ["employee_id"]).withColumn(
        "hour_of_day", F.hour("timestamp")
    )


def transfer_baselines(accesses: DataFrame) -> DataFrame:
    """Compute each employee's transfer count and the exact median and MAD of their transfer sizes."""
    return compute_robust_baselines(
        filter_valid_transfers(accesses), ["employee_id"], SIZE_COLUMN
    ).select(
        "employee_id",
        F.col("count").alias("transfer_count"),
        F.col("median").alias("median_bytes"),
        F.col("mad").alias("mad_bytes"),
        guard_mad("mad").alias("guarded_mad_bytes"),
    )


def score_transfers(
    transfers: DataFrame, baselines: DataFrame, rules: InsiderRules = InsiderRules()
) -> DataFrame:
    """Add the employee's baseline, the transfer's robust z-score, and an outlier flag."""
    joined = lookup_join(
        transfers, with_size_stats(_prepare_baselines(baselines)), ["employee_id"]
    )
    return joined.select(
        *transfers.columns,
        "median_bytes",
        abs_deviation(SIZE_COLUMN, "median_bytes").alias("abs_deviation"),
        "mad_bytes",
        _size_z_score().alias("robust_z_score"),
        is_volume_outlier(_size_z_score(), SIZE_COLUMN, rules).alias("is_outlier"),
    )


def detect_offhours_exfiltration(
    accesses: DataFrame, roster: DataFrame, rules: InsiderRules = InsiderRules()
) -> DataFrame:
    """Flag massive transfers at any hour outside the employee's shift."""
    label = first_matching_label(
        [(MIDNIGHT_EXFILTRATION, _is_exfiltration(rules))], NO_THREAT
    )
    return enrich_with_roster(accesses, roster).withColumn("flagged_threat", label)


def detect_slow_leak(
    accesses: DataFrame, rules: InsiderRules = InsiderRules()
) -> DataFrame:
    """Flag transfers that are unusually large relative to the employee's full transfer history."""
    scored = apply_to_subset(
        accesses,
        is_transfer() & (F.col(SIZE_COLUMN) > rules.min_bytes),
        lambda large_transfers: score_transfers(
            large_transfers, transfer_baselines(accesses), rules
        ),
    )
    label = first_matching_label([(SLOW_LEAK, F.col("is_outlier"))], NO_THREAT)
    return scored.select(*accesses.columns, label.alias("flagged_threat"))


def build_employee_profiles(roster: DataFrame, baselines: DataFrame) -> DataFrame:
    """Combine HR columns and baselines into one row per employee, so the log is joined only once."""
    return with_size_stats(
        roster.join(_prepare_baselines(baselines), "employee_id", "full")
    )


def threat_label(rules: InsiderRules = InsiderRules()) -> Column:
    """The label of an access that has its shift, hour and score. Exfiltration outranks a leak."""
    return first_matching_label(
        [
            (MIDNIGHT_EXFILTRATION, _is_exfiltration(rules)),
            (SLOW_LEAK, is_volume_outlier("robust_z_score", SIZE_COLUMN, rules)),
        ],
        NO_THREAT,
    )


def label_accesses(
    accesses: DataFrame, profiles: DataFrame, rules: InsiderRules = InsiderRules()
) -> DataFrame:
    """Add the employee profile, ``hour_of_day``, ``robust_z_score`` and ``flagged_threat``."""
    return (
        enrich_with_roster(accesses, profiles)
        .withColumn("robust_z_score", F.when(is_transfer(), _size_z_score()))
        .withColumn("flagged_threat", threat_label(rules))
    )


def generate_alerts(
    accesses: DataFrame, profiles: DataFrame, rules: InsiderRules = InsiderRules()
) -> DataFrame:
    """Return the flagged rows of :func:`label_accesses`. The size filter is pushed down to the scan."""
    is_large = F.col(SIZE_COLUMN) > min(rules.min_bytes, rules.massive_bytes)
    labeled = label_accesses(
        filter_valid_transfers(accesses).filter(is_large), profiles, rules
    )
    return labeled.filter(F.col("flagged_threat") != NO_THREAT)


def flag_insider_threats(
    accesses: DataFrame,
    roster: DataFrame,
    rules: InsiderRules = InsiderRules(),
    *,
    evidence: bool = False,
) -> DataFrame:
    """Apply both rules, adding HR columns, ``hour_of_day`` and ``flagged_threat`` to every access.

    Args:
        evidence: Include the baseline and score columns used by the slow-leak rule.
    """
    flagged = label_accesses(
        accesses, build_employee_profiles(roster, transfer_baselines(accesses)), rules
    )
    return flagged if evidence else flagged.drop(*EVIDENCE_COLUMNS)


def insider_alerts(
    accesses: DataFrame, roster: DataFrame, rules: InsiderRules = InsiderRules()
) -> DataFrame:
    """Return only the flagged rows of :func:`flag_insider_threats`, with the evidence columns."""
    return generate_alerts(
        accesses, build_employee_profiles(roster, transfer_baselines(accesses)), rules
    )


def _prepare_baselines(baselines: DataFrame) -> DataFrame:
    guarded_mad = F.col("guarded_mad_bytes").alias("mad_bytes")
    return baselines.select("employee_id", "median_bytes", guarded_mad)


def _size_z_score() -> Column:
    return robust_z_score(SIZE_COLUMN, "median_bytes", "mad_bytes")


def _is_exfiltration(rules: InsiderRules) -> Column:
    out_of_hours = is_out_of_hours("hour_of_day", "shift_start_hour", "shift_end_hour")
    return is_massive_transfer("action", SIZE_COLUMN, rules) & out_of_hours
