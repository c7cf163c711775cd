"""Incrementally update stored insider alerts so that they match a full recomputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.functions.logic import first_matching_label
from tellsign.insiders.detection import (
    filter_valid_transfers,
    generate_alerts,
    build_employee_profiles,
    transfer_baselines,
)
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.rules import NO_THREAT, InsiderRules
from tellsign.sources.schemas import SCHEMAS, get_column_names
from tellsign.sources.scratch import materialize
from tellsign.sources.store import Commit, TableStore, Table

BASELINE_SCHEMA = (
    "employee_id string, transfer_count bigint, median_bytes double, mad_bytes double, "
    "guarded_mad_bytes double"
)

# Accesses have no ID and may be exact duplicates, so each transfer gets a surrogate key on write.
_TRANSFER_KEYS = ("load_number", "serial")
_TRANSFER_SCHEMA = f"load_number int, serial bigint, {SCHEMAS['access_logs']}"
_EMPLOYEE_KEY = "employee_id"

TRANSFERS = Table("transfers", _TRANSFER_SCHEMA, found_by=_EMPLOYEE_KEY)
BASELINES = Table("baselines", BASELINE_SCHEMA, (_EMPLOYEE_KEY,))
ALERTS = Table(
    "alerts",
    f"{_TRANSFER_SCHEMA}, flagged_threat string",
    _TRANSFER_KEYS,
    found_by=_EMPLOYEE_KEY,
)
# Snapshot of the shift hours used to compute the stored alerts.
SHIFTS = Table(
    "shifts",
    "employee_id string, shift_start_hour int, shift_end_hour int",
    (_EMPLOYEE_KEY,),
)


class AlertBook:
    """Incremental store for transfers, baselines and alerts at ``path``.

    An exact median cannot be updated from aggregates, so all transfers are retained. Each load
    rescores only the employees who have new transfers or whose shift changed in the roster.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: InsiderRules = InsiderRules()
    ):
        self.store = TableStore(
            spark, path, [TRANSFERS, BASELINES, ALERTS, SHIFTS], rules
        )
        self.rules = rules

    def add(self, load_name: str, accesses: DataFrame, roster: DataFrame) -> bool:
        """Merge a batch of accesses idempotently, skipping it if ``load_name`` was already applied."""
        return self.store.apply(
            load_name, lambda commit: self._merge(commit, accesses, roster)
        )

    def alerts(self, before: str | None = None) -> DataFrame:
        """Return the current alerts, or the snapshot just before the named load."""
        return self.store.read(ALERTS, before=before)

    def changes_from(self, load_name: str) -> DataFrame:
        """Diff the current alerts against the snapshot just before ``load_name``.

        ``merge_action`` labels each alert as ``raised``, ``withdrawn`` or ``kept``.
        """
        access_columns = get_column_names("access_logs")
        previous_alerts = self.alerts(load_name).withColumnRenamed(
            "flagged_threat", "previous_threat"
        )
        previous_threat = F.max("previous_threat")
        current_threat = F.max("flagged_threat")
        predates_load = F.col("load_number") < self.store.number_of(load_name)
        merge_action = first_matching_label(
            [
                ("withdrawn", current_threat.isNull()),
                ("raised", previous_threat.isNull()),
            ],
            "kept",
        )
        return (
            previous_alerts.unionByName(self.alerts(), allowMissingColumns=True)
            .groupBy(*_TRANSFER_KEYS, *access_columns)
            .agg(
                F.coalesce(previous_threat, F.when(predates_load, NO_THREAT)).alias(
                    "previous_threat"
                ),
                F.coalesce(current_threat, F.lit(NO_THREAT)).alias("flagged_threat"),
                merge_action.alias("merge_action"),
            )
            .drop(*_TRANSFER_KEYS)
        )

    def _merge(self, commit: Commit, accesses: DataFrame, roster: DataFrame) -> None:
        surrogate_keys = {
            "load_number": F.lit(commit.number),
            "serial": F.monotonically_increasing_id(),
        }
        new_transfers = commit.write(
            TRANSFERS, filter_valid_transfers(accesses).withColumns(surrogate_keys)
        )
        changed_shift_ids = _sync_shifts(commit, roster)
        affected_ids = materialize(
            new_transfers.select(_EMPLOYEE_KEY).union(changed_shift_ids).distinct()
        )

        def filter_affected_employees(df: DataFrame) -> DataFrame:
            return lookup_join(df, affected_ids, [_EMPLOYEE_KEY], "left_semi")

        existing_transfers = commit.before(
            TRANSFERS, filter_affected_employees, near=affected_ids
        )
        history = new_transfers.unionByName(with_size_stats(existing_transfers))
        baselines = commit.write(BASELINES, transfer_baselines(history))
        alerts = materialize(
            generate_alerts(
                history, build_employee_profiles(roster, baselines), self.rules
            ).select(*ALERTS.schema.names)
        )
        existing_alerts = commit.before(
            ALERTS, filter_affected_employees, near=affected_ids
        )
        commit.write(
            ALERTS,
            alerts.join(
                existing_alerts, [*_TRANSFER_KEYS, "flagged_threat"], "left_anti"
            ),
            removed=existing_alerts.join(alerts, list(_TRANSFER_KEYS), "left_anti"),
        )


def _sync_shifts(commit: Commit, roster: DataFrame) -> DataFrame:
    """Sync ``SHIFTS`` with the roster and return the inserted, updated and deleted employee IDs."""
    previous_shifts = commit.before(SHIFTS)
    current_shifts = roster.select(*SHIFTS.schema.names)
    deleted = previous_shifts.join(current_shifts, _EMPLOYEE_KEY, "left_anti")
    upserted = commit.write(
        SHIFTS, current_shifts.subtract(previous_shifts), removed=deleted
    )
    return upserted.union(deleted).select(_EMPLOYEE_KEY)
