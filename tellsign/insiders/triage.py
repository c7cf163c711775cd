"""Combine all transfer-level detectors into one ranked triage queue of suspected data thefts.

Any single signal can be a false positive, caused by a deadline, a new project or an unrecorded
grant. Cases with several distinct signal types therefore rank first.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.predicates import (
    is_massive_transfer,
    is_off_shift,
    is_transfer,
    is_volume_outlier,
)
from tellsign.functions.times import ONE_MICROSECOND, time_bucket
from tellsign.insiders.access import with_out_of_scope_flag
from tellsign.insiders.change_points import detect_upward_shifts
from tellsign.insiders.detection import (
    SIZE_COLUMN,
    label_accesses,
    build_employee_profiles,
    transfer_baselines,
)
from tellsign.operators.joins import with_membership_flag
from tellsign.operators.ordered import count_active_intervals, sort_with_totals
from tellsign.operators.sessions import (
    CELL,
    SESSION,
    cell_spans,
    chain_spans,
    with_session,
)
from tellsign.operators.tables import filter_not_null
from tellsign.rules import WORK_SESSION_GAP, InsiderRules
from tellsign.sources.editions import QueueEditions
from tellsign.sources.scratch import materialize, scratch_scope

SIGNALS = ("off_shift", "outlier", "out_of_scope", "split", "sustained")
CASE_GAP = timedelta(hours=24)

_EMPLOYEE_KEYS = ["employee_id"]
_ACCESS_COLUMNS = ("employee_id", "timestamp", "system_accessed", "action", SIZE_COLUMN)
_ROSTER_COLUMNS = ("department", "risk_tier")


def flag_suspicious_transfers(
    accesses: DataFrame,
    roster: DataFrame,
    grants: DataFrame,
    rules: InsiderRules = InsiderRules(),
) -> DataFrame:
    """Return transfers flagged by any detector, with a boolean column for each of the ``SIGNALS``.

    * ``off_shift``: massive and outside the employee's shift, which may run past midnight.
    * ``outlier``: flagged by the slow-leak rule.
    * ``out_of_scope``: from a system that is not granted to the employee's department.
    * ``split``: in a work session with a massive total volume but no single massive transfer.
    * ``sustained``: between the start and the peak of an upward shift in transfer sizes.

    Transfers must have an employee ID, a timestamp and a positive size. Duplicate rows are preserved.
    """
    timestamped = filter_not_null(
        accesses.select(*_ACCESS_COLUMNS), *_EMPLOYEE_KEYS, "timestamp"
    )
    transfers = timestamped.filter(is_transfer() & (F.col(SIZE_COLUMN) > 0))
    labeled = label_accesses(
        transfers, build_employee_profiles(roster, transfer_baselines(accesses)), rules
    )
    off_shift = is_off_shift("hour_of_day", "shift_start_hour", "shift_end_hour")
    with_row_signals = with_out_of_scope_flag(labeled, grants).select(
        *_ACCESS_COLUMNS,
        *_ROSTER_COLUMNS,
        (is_massive_transfer("action", SIZE_COLUMN, rules) & off_shift).alias(
            "off_shift"
        ),
        is_volume_outlier("robust_z_score", SIZE_COLUMN, rules).alias("outlier"),
        "out_of_scope",
        time_bucket("timestamp", WORK_SESSION_GAP).alias(CELL),
    )
    with_split_signal = with_membership_flag(
        with_row_signals,
        _find_split_export_buckets(timestamped, rules),
        [*_EMPLOYEE_KEYS, CELL],
        "split",
    )
    with_all_signals = _flag_sustained_transfers(
        materialize(with_split_signal.drop(CELL)), detect_upward_shifts(accesses)
    )
    return with_all_signals.filter(F.greatest(*SIGNALS))


def rank_cases(evidence: DataFrame) -> DataFrame:
    """Return one row per case, sorted by ``queue_rank``: most signal types first, then most bytes."""
    cases = evidence.groupBy(*_EMPLOYEE_KEYS, "started", *_ROSTER_COLUMNS).agg(
        F.max("timestamp").alias("ended"),
        F.count("*").alias("transfer_count"),
        F.sum(SIZE_COLUMN).alias("signalled_bytes"),
        *[F.count_if(signal).alias(f"{signal}_count") for signal in SIGNALS],
        sum(F.bool_or(signal).cast("int") for signal in SIGNALS).alias("signal_kinds"),
    )
    sort_order = [
        -F.col("signal_kinds"),
        -F.col("signalled_bytes"),
        *_EMPLOYEE_KEYS,
        "started",
    ]
    return sort_with_totals(materialize(cases), sort_order, {"queue_rank": F.lit(1)})


class TheftQueue(QueueEditions):
    """Versioned triage queue of suspected data thefts, with the supporting transfers for each case."""

    def publish(
        self,
        accesses: DataFrame,
        roster: DataFrame,
        grants: DataFrame,
        rules: InsiderRules = InsiderRules(),
        gap: timedelta = CASE_GAP,
    ) -> int:
        """Run the detectors on an access log, publish a new queue version and return its number.

        Each employee's flagged transfers are sessionized into cases. A new case starts when
        consecutive transfers are more than ``gap`` apart.
        """
        with scratch_scope():
            suspicious_transfers = materialize(
                flag_suspicious_transfers(accesses, roster, grants, rules)
            )
            return self.add(
                with_session(suspicious_transfers, _EMPLOYEE_KEYS, gap), rank_cases
            )


def _find_split_export_buckets(accesses: DataFrame, rules: InsiderRules) -> DataFrame:
    """Return the time buckets of work sessions with a massive total but no single massive transfer."""
    transfer_size = F.when(
        is_transfer() & (F.col(SIZE_COLUMN) > 0),
        F.col(SIZE_COLUMN).cast("decimal(19,0)"),
    )
    aggregates = F.sum(transfer_size).alias("moved"), F.max(transfer_size).alias(
        "largest"
    )
    buckets = cell_spans(accesses, _EMPLOYEE_KEYS, WORK_SESSION_GAP, *aggregates)
    session_window = Window.partitionBy(*_EMPLOYEE_KEYS, SESSION)
    threshold = rules.massive_bytes
    is_split = (F.sum("moved").over(session_window) > threshold) & (
        F.max("largest").over(session_window) <= threshold
    )
    sessionized = chain_spans(buckets, _EMPLOYEE_KEYS, WORK_SESSION_GAP).withColumn(
        "split", is_split
    )
    return materialize(sessionized.filter("split").select(*_EMPLOYEE_KEYS, CELL))


def _flag_sustained_transfers(
    transfers: DataFrame, level_shifts: DataFrame
) -> DataFrame:
    intervals = level_shifts.select(
        *_EMPLOYEE_KEYS,
        F.col("started").alias("opens"),
        (F.col("peak_at") + F.lit(ONE_MICROSECOND)).alias("closes"),
        F.col("shifted_bytes").alias(SIZE_COLUMN),
    )
    with_counts = count_active_intervals(
        transfers,
        materialize(intervals),
        _EMPLOYEE_KEYS,
        "sustained",
        spread=SIZE_COLUMN,
    )
    return with_counts.withColumn("sustained", F.col("sustained") > 0)
