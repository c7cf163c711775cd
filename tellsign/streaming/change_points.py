"""Streaming CUSUM alerts on sustained growth in transfer sizes, scored against stored baselines.

A CUSUM score does not depend on anything before its last reset to 0, so a late transfer can only
affect the run it falls into and later runs. Each batch therefore rescores an employee's history
only from the start of that run. For in-order transfers, that is the currently open run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.functions.times import timestamp_ntz_literal
from tellsign.insiders import change_points
from tellsign.insiders.change_points import (
    CUSUM_THRESHOLD,
    CUSUM_ALLOWANCE,
    LEVEL_SHIFT_SCHEMA,
    TRANSFER_COLUMNS,
)
from tellsign.insiders.detection import SIZE_COLUMN
from tellsign.operators.joins import lookup_join
from tellsign.operators.slices import as_struct
from tellsign.operators.tables import filter_not_null, collect_as_literal, union_all
from tellsign.sources.scratch import materialize
from tellsign.sources.store import Commit, Table
from tellsign.streaming.job import UpsertJob

# Sentinel end time for open runs, which places them all in the last partition.
_OPEN_END_TIMESTAMP = datetime.max

TRANSFERS = Table(
    "transfers",
    f"employee_id string, timestamp timestamp_ntz, {SIZE_COLUMN} bigint, count bigint",
    timed_by="timestamp",
)
RUNS = Table(
    "runs",
    f"{LEVEL_SHIFT_SCHEMA}, first_bytes bigint, closed_at timestamp_ntz",
    ("employee_id", "started", "first_bytes", "closed_at"),
    timed_by="closed_at",
)
SHIFTS = Table("shifts", RUNS.columns, RUNS.keys)


class ChangePointAlerts(UpsertJob):
    """Raise, extend and retract upward level-shift alerts as transfers arrive, however late.

    Args:
        baselines: A stored result of :func:`~tellsign.insiders.change_points.usual_sizes`. It must
            not change during the store's lifetime. Employees without a baseline are not scored.
    """

    tables = (TRANSFERS, RUNS, SHIFTS)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        baselines: DataFrame,
        allowance: float = CUSUM_ALLOWANCE,
        alarm: float = CUSUM_THRESHOLD,
    ):
        super().__init__(spark, path)
        self.usual = baselines
        self.allowance = allowance
        self.alarm = alarm

    @property
    def limits(self) -> dict[str, float]:
        return {"allowance": self.allowance, "alarm": self.alarm}

    def prepare(self, feed: DataFrame) -> DataFrame:
        return change_points.filter_scorable_transfers(feed)

    def update(self, commit: Commit, batch: DataFrame) -> None:
        new_transfers = commit.write(
            TRANSFERS, batch.groupBy(*TRANSFER_COLUMNS).count()
        )
        first_transfers = materialize(_get_first_transfer_per_employee(new_transfers))
        affected_runs = materialize(_read_affected_runs(commit, first_transfers))
        run_starts = affected_runs.select("employee_id", "started", "first_bytes").toDF(
            *TRANSFER_COLUMNS
        )
        rescore_starts = _get_first_transfer_per_employee(
            union_all([new_transfers, run_starts])
        )
        runs = materialize(
            self._runs(_read_transfers_since(commit, materialize(rescore_starts)))
        )
        _replace_rows(commit, RUNS, affected_runs, runs)
        _replace_rows(
            commit,
            SHIFTS,
            filter_not_null(affected_runs, "alarm_at"),
            filter_not_null(runs, "alarm_at"),
        )

    def shifts(self) -> DataFrame:
        """Return all level shifts that have crossed the alarm threshold, including ongoing ones."""
        return self.store.read(SHIFTS).drop("first_bytes", "closed_at")

    def _runs(self, transfers: DataFrame) -> DataFrame:
        transfer_counts = materialize(
            transfers.groupBy(*TRANSFER_COLUMNS).agg(F.sum("count").alias("count"))
        )
        reset_time = F.max(F.when(F.col("score") == 0, F.col("timestamp")))
        return change_points.summarize_runs(
            change_points.compute_cusum_from_baselines(
                transfer_counts, self.usual, self.allowance
            ),
            self.alarm,
            F.min(F.struct("timestamp", SIZE_COLUMN))[SIZE_COLUMN].alias("first_bytes"),
            F.coalesce(reset_time, timestamp_ntz_literal(_OPEN_END_TIMESTAMP)).alias(
                "closed_at"
            ),
        ).filter(F.col("peak_score") > 0)


def _get_first_transfer_per_employee(transfers: DataFrame) -> DataFrame:
    """Return the timestamp (``since``) and sort key (``place``) of each employee's first transfer."""
    min_sort_key = F.min(as_struct(["timestamp", SIZE_COLUMN])).alias("place")
    return transfers.groupBy("employee_id").agg(
        F.min("timestamp").alias("since"), min_sort_key
    )


def _read_affected_runs(commit: Commit, first_transfers: DataFrame) -> DataFrame:
    def filter_affected(runs: DataFrame) -> DataFrame:
        joined_df = lookup_join(runs, first_transfers, ["employee_id"], "inner")
        return joined_df.filter(F.col("closed_at") >= F.col("since")).select(
            runs.columns
        )

    return commit.before(
        RUNS,
        filter_affected,
        since=collect_as_literal(first_transfers.agg(F.min("since"))),
    )


def _read_transfers_since(commit: Commit, first_transfers: DataFrame) -> DataFrame:
    recent_transfers = commit.after(
        TRANSFERS, since=collect_as_literal(first_transfers.agg(F.min("since")))
    )
    joined_df = lookup_join(recent_transfers, first_transfers, ["employee_id"], "inner")
    return joined_df.filter(as_struct(["timestamp", SIZE_COLUMN]) >= F.col("place"))


def _replace_rows(
    commit: Commit, table: Table, old_df: DataFrame, new_df: DataFrame
) -> None:
    commit.write(
        table,
        new_df.subtract(old_df),
        removed=old_df.join(new_df, list(table.keys), "left_anti"),
    )
