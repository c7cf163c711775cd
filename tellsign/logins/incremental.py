"""Incrementally maintain the flagged login table so it matches a full recompute in any load order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.functions.logic import first_matching_label
from tellsign.functions.predicates import is_failure, is_success
from tellsign.logins.detection import (
    PREVIOUS_LOGIN_COLUMNS,
    failures_per_ip,
    is_successful_login,
    label_brute_force,
    label_impossible_travel,
    with_travel_metrics,
    with_previous_login,
)
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.merges import upsert_aggregates
from tellsign.operators.tables import apply_to_subset, collect_as_literal, union_all
from tellsign.rules import BRUTE_FORCE, FAILED, LoginRules
from tellsign.sources.schemas import SCHEMAS
from tellsign.sources.scratch import materialize
from tellsign.sources.store import Commit, TableStore, Table

PREVIOUS_LOGIN_SCHEMA = (
    "prev_row_id bigint, prev_timestamp timestamp_ntz, prev_lat double, prev_lon double"
)

LAST_SUCCESSFUL_LOGINS = Table(
    "last_entries",
    "user_id string, entry struct<timestamp: timestamp_ntz, row_id: bigint, "
    "latitude: double, longitude: double>",
    ("user_id",),
    found_by="user_id",
)
FAILURE_TOTALS = Table(
    "failure_totals",
    "ip_address string, failure_count bigint",
    ("ip_address",),
    found_by="ip_address",
)
# Later loads can relabel rows, looking up failures by IP address and successes by user.
FLAGGED_LOGINS = Table(
    "flagged_logins",
    f"{SCHEMAS['auth_logs']}, {PREVIOUS_LOGIN_SCHEMA}, flagged_threat string",
    ("row_id",),
    found_by=f"IF(login_status = '{FAILED}', ip_address, user_id)",
    timed_by="timestamp",
)


def link_new_logins(
    commit: Commit, login_table: Table, new_logins: DataFrame
) -> DataFrame:
    """Merge new logins into each user's stored timeline and update ``LAST_SUCCESSFUL_LOGINS``.

    Returns the new logins and the ``stored`` logins whose predecessor changed, each with its
    previous-login columns. Stored rows already carry those columns, so no history older than the
    earliest new login is read.

    Args:
        login_table: The table of logins, including the ``PREVIOUS_LOGIN_SCHEMA`` columns.
        new_logins: New successful logins with a non-null user and timestamp.
    """
    timeline = new_logins.withColumn("stored", F.lit(False))
    is_changed = ~F.col("stored")
    if commit.number:
        timeline = union_all(
            [timeline, _load_adjacent_logins(commit, login_table, new_logins)]
        )
        is_changed |= F.col("stored") & ~F.col("prev_row_id").eqNullSafe(
            F.col("_linked_to")
        )
    login_struct = F.struct("timestamp", "row_id", "latitude", "longitude")
    latest_logins = new_logins.groupBy("user_id").agg(
        F.max(login_struct).alias("entry")
    )
    upsert_aggregates(
        commit, LAST_SUCCESSFUL_LOGINS, latest_logins, F.max("entry").alias("entry")
    )
    return with_previous_login(timeline).filter(is_changed).drop("_linked_to")


def _load_adjacent_logins(
    commit: Commit, login_table: Table, new_logins: DataFrame
) -> DataFrame:
    """Load each user's successful logins since their earliest new one, plus the preceding one."""
    timestamp = F.col("timestamp")
    since = F.col("_since")
    users = materialize(
        new_logins.groupBy("user_id").agg(F.min(timestamp).alias("_since"))
    )
    min_timestamp = collect_as_literal(users.agg(F.min(since)))

    def filter_later_logins(logins: DataFrame) -> DataFrame:
        user_logins = lookup_join(
            logins.filter(is_success()), users, ["user_id"], "inner"
        )
        return user_logins.filter(timestamp >= since)

    user_ids = users.select("user_id")
    later_logins = materialize(
        commit.before(
            login_table, filter_later_logins, near=user_ids, since=min_timestamp
        )
    )
    predecessors = later_logins.filter(F.col("prev_timestamp") < since).select(
        "user_id",
        *[
            F.col(prev_name).alias(name)
            for prev_name, name in PREVIOUS_LOGIN_COLUMNS.items()
        ],
    )
    last_logins = (
        commit.before(
            LAST_SUCCESSFUL_LOGINS, lambda df: df.join(users, "user_id"), near=user_ids
        )
        .filter(F.col("entry.timestamp") < since)
        .select("user_id", "entry.*")
    )
    to_relink = later_logins.withColumns(
        {"stored": F.lit(True), "_linked_to": F.col("prev_row_id")}
    )
    return union_all(
        [
            to_relink.drop("_since", *PREVIOUS_LOGIN_COLUMNS),
            predecessors,
            with_size_stats(last_logins),
        ]
    )


class FlaggedLog:
    """An incrementally updated table of logins and their threat labels, stored at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, rules: LoginRules = LoginRules()
    ):
        self.store = TableStore(
            spark, path, [FLAGGED_LOGINS, FAILURE_TOTALS, LAST_SUCCESSFUL_LOGINS], rules
        )
        self.rules = rules

    def add(self, load_id: str, logins: DataFrame) -> bool:
        """Merge logins with new row IDs, skipping the load if ``load_id`` was already applied."""
        return self.store.apply(load_id, lambda commit: self._merge(commit, logins))

    def rows(self, before: str | None = None) -> DataFrame:
        """Return the current flagged logins, or the snapshot just before the given load."""
        return self.store.read(FLAGGED_LOGINS, before=before).drop(
            *PREVIOUS_LOGIN_COLUMNS
        )

    def changes_from(self, load_id: str) -> DataFrame:
        """Return each login's label before the given load, its current label and merge action."""
        snapshot = self.rows(load_id).select(
            "row_id", F.col("flagged_threat").alias("previous_threat")
        )
        previous_threat = F.col("previous_threat")
        action = first_matching_label(
            [
                ("inserted", previous_threat.isNull()),
                ("updated", previous_threat != F.col("flagged_threat")),
            ],
            "kept",
        )
        joined = self.rows().join(snapshot, "row_id", "left")
        return joined.select(
            "row_id", previous_threat, "flagged_threat", action.alias("merge_action")
        )

    def _merge(self, commit: Commit, logins: DataFrame) -> None:
        new_failure_counts = with_size_stats(failures_per_ip(logins))
        failure_count = F.col("failure_count")
        totals = upsert_aggregates(
            commit,
            FAILURE_TOTALS,
            new_failure_counts,
            F.sum(failure_count).alias("failure_count"),
        )
        suspicious_ips = totals.filter(failure_count > self.rules.max_failures)

        def link_and_label_travel(new_logins: DataFrame) -> DataFrame:
            linked_logins = link_new_logins(commit, FLAGGED_LOGINS, new_logins)
            return label_impossible_travel(
                with_travel_metrics(linked_logins, self.rules)
            )

        changes = apply_to_subset(
            logins,
            is_successful_login() & F.col("timestamp").isNotNull(),
            link_and_label_travel,
            lambda other_logins: label_brute_force(other_logins, suspicious_ips),
        )
        if commit.number:
            changes = union_all(
                [
                    changes,
                    self._exposed_failures(commit, suspicious_ips, new_failure_counts),
                ]
            )
        commit.write(FLAGGED_LOGINS, changes)

    def _exposed_failures(
        self, commit: Commit, suspicious_ips: DataFrame, new_failure_counts: DataFrame
    ) -> DataFrame:
        """Relabel stored failures as brute force for IPs that this load pushes over the limit."""
        was_within_limit = (
            F.col("failure_count") - F.col("added") <= self.rules.max_failures
        )
        joined_counts = suspicious_ips.join(
            new_failure_counts.toDF("ip_address", "added"), "ip_address"
        )
        newly_flagged_ips = with_size_stats(
            joined_counts.filter(was_within_limit).select("ip_address")
        )

        def filter_affected_failures(logins: DataFrame) -> DataFrame:
            return lookup_join(
                logins.filter(is_failure()),
                newly_flagged_ips,
                ["ip_address"],
                "left_semi",
            )

        stored_failures = commit.before(
            FLAGGED_LOGINS, filter_affected_failures, near=newly_flagged_ips
        )
        return stored_failures.withColumn("flagged_threat", F.lit(BRUTE_FORCE))
