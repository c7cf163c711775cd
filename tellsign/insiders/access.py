"""Access reviews: out-of-scope system usage, unknown employee IDs and dormant accounts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import first_matching_label
from tellsign.functions.numbers import sum_where
from tellsign.functions.predicates import is_off_shift, is_transfer
from tellsign.insiders.detection import SIZE_COLUMN, filter_valid_transfers
from tellsign.operators.joins import lookup_join, with_membership_flag, with_size_stats
from tellsign.operators.tables import filter_not_null, collect_as_literal
from tellsign.rules import InsiderRules
from tellsign.sources.scratch import materialize


def with_out_of_scope_flag(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``out_of_scope``: true if the department has grants, but none for the row's non-null system."""
    for flag_column, join_keys in (
        ("_governed", ["department"]),
        ("_granted", ["department", "system_accessed"]),
    ):
        df = with_membership_flag(
            df,
            with_size_stats(grants.select(*join_keys).distinct()),
            join_keys,
            flag_column,
        )
    is_out_of_scope = (
        F.col("_governed") & F.col("system_accessed").isNotNull() & ~F.col("_granted")
    )
    return df.withColumn("out_of_scope", is_out_of_scope).drop("_governed", "_granted")


def detect_out_of_scope_access(
    accesses: DataFrame, roster: DataFrame, grants: DataFrame
) -> DataFrame:
    """Summarize each employee's usage of each system that is not granted to their department."""
    usage = (
        filter_not_null(accesses, "employee_id", "system_accessed")
        .groupBy("employee_id", "system_accessed")
        .agg(
            F.count("*").alias("access_count"),
            sum_where(is_transfer(), SIZE_COLUMN).alias("transferred_bytes"),
            F.min("timestamp").alias("first_access"),
            F.max("timestamp").alias("last_access"),
        )
    )
    departments = roster.select("employee_id", "department")
    enriched_usage = lookup_join(
        with_size_stats(usage), departments, ["employee_id"], "inner"
    )
    return (
        with_out_of_scope_flag(enriched_usage, grants)
        .filter("out_of_scope")
        .select("employee_id", "system_accessed", "department", *usage.columns[2:])
    )


def detect_contextual_exfiltration(
    accesses: DataFrame,
    roster: DataFrame,
    grants: DataFrame,
    rules: InsiderRules = InsiderRules(),
) -> DataFrame:
    """Return massive transfers that are off shift or out of scope. Supports overnight shifts."""
    massive_transfers = filter_valid_transfers(accesses).filter(
        F.col(SIZE_COLUMN) > rules.massive_bytes
    )
    off_shift = is_off_shift(F.hour("timestamp"), "shift_start_hour", "shift_end_hour")
    return (
        with_out_of_scope_flag(
            lookup_join(massive_transfers, roster, ["employee_id"], "inner"), grants
        )
        .select(
            *accesses.columns,
            "department",
            off_shift.alias("off_shift"),
            "out_of_scope"
        )
        .filter(F.col("off_shift") | F.col("out_of_scope"))
    )


def reconcile_roster(
    accesses: DataFrame,
    roster: DataFrame,
    dormant_after: timedelta = timedelta(days=90),
) -> DataFrame:
    """Classify each ID in the log or roster as ``unknown``, ``never_seen``, ``dormant`` or ``active``.

    Dormancy is measured from the latest timestamp in the log.
    """
    usage = materialize(
        accesses.groupBy("employee_id").agg(
            F.count("*").alias("access_count"), F.max("timestamp").alias("last_access")
        )
    )
    log_end = collect_as_literal(usage.agg(F.max("last_access")))
    employees = roster.select(
        "employee_id", "department", F.lit(True).alias("employed")
    )
    status = first_matching_label(
        [
            ("unknown", F.col("employed").isNull()),
            ("never_seen", F.col("access_count").isNull()),
            ("active", F.col("last_access") >= log_end - F.lit(dormant_after)),
        ],
        "dormant",
    )
    return (
        filter_not_null(usage, "employee_id")
        .join(employees, "employee_id", "full")
        .select(
            "employee_id",
            "department",
            F.coalesce("access_count", F.lit(0)).alias("access_count"),
            "last_access",
            status.alias("status"),
        )
    )
