"""Streaming insider-threat jobs over access logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.functions.numbers import sum_where
from tellsign.functions.predicates import is_transfer
from tellsign.ingest.feeds import (
    ACCESS_FEED,
    QUARANTINE,
    get_line_outcomes,
    parse_lines,
)
from tellsign.insiders.detection import (
    SIZE_COLUMN,
    generate_alerts,
    build_employee_profiles,
)
from tellsign.operators.joins import with_size_stats
from tellsign.operators.sessions import CELL, cell_spans, merge_spans
from tellsign.operators.tables import filter_not_null, collect_as_literal, union_all
from tellsign.rules import WORK_SESSION_GAP, InsiderRules
from tellsign.sources.schemas import SCHEMAS
from tellsign.sources.scratch import materialize
from tellsign.sources.store import Commit, Table
from tellsign.streaming.job import AppendingJob, UpsertJob

SESSIONS = Table(
    "sessions",
    "employee_id string, started timestamp_ntz, ended timestamp_ntz, access_count bigint, "
    "transferred_bytes bigint, massive boolean",
    ("employee_id", "started"),
    timed_by="ended",
)


class AccessIngest(AppendingJob):
    """Parse incoming access-log lines into a typed table and quarantine invalid ones.

    Both tables are partitions of the same sink, so each batch is written to them atomically.
    """

    columns = f"{QUARANTINE.columns}, {SCHEMAS['access_logs']}, accepted boolean"
    divided_by = ("accepted",)

    def prepare(self, feed: DataFrame) -> DataFrame:
        rejected_line_text = F.when(~F.col("accepted"), F.col("line_text"))
        return parse_lines(feed, ACCESS_FEED).withColumn(
            "line_text", rejected_line_text
        )

    def accesses(self) -> DataFrame:
        """Return the parsed access records, each with its ``line_id``."""
        return self.rows().filter("accepted").select("line_id", *ACCESS_FEED.fields)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, each with its source location and rejection reason."""
        return self.rows().filter(~F.col("accepted")).select(*QUARANTINE.schema.names)

    def lines(self) -> DataFrame:
        """Return the ingestion outcome of every line processed so far."""
        return get_line_outcomes(self.accesses(), self.quarantine(), ACCESS_FEED)


class DataLossAlerts(AppendingJob):
    """Check each incoming transfer against the roster's shifts and static baselines."""

    columns = f"{SCHEMAS['access_logs']}, department string, robust_z_score double, flagged_threat string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roster: DataFrame,
        baselines: DataFrame,
        rules: InsiderRules = InsiderRules(),
    ):
        super().__init__(spark, path, rules)
        self.profiles = build_employee_profiles(roster, baselines)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return generate_alerts(feed, self.profiles, self.rules)

    def alerts(self) -> DataFrame:
        """Return all transfers flagged so far."""
        return self.rows()


class WorkingSessions(UpsertJob):
    """Sessionize employee accesses and sum transferred bytes to detect exports split across files.

    A late access may extend a session or merge two, in which case the superseded rows are deleted.
    """

    tables = (SESSIONS,)
    gap = WORK_SESSION_GAP

    def __init__(
        self, spark: SparkSession, path: str, rules: InsiderRules = InsiderRules()
    ):
        super().__init__(spark, path, rules)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return filter_not_null(feed, "employee_id", "timestamp").drop("system_accessed")

    def update(self, commit: Commit, batch: DataFrame) -> None:
        metrics = {
            "access_count": F.count("*"),
            "transferred_bytes": sum_where(is_transfer(), SIZE_COLUMN),
        }
        span_aggs = [metric.alias(name) for name, metric in metrics.items()]
        new_spans = materialize(
            cell_spans(batch, ["employee_id"], self.gap, *span_aggs).drop(CELL)
        )
        stored_sessions = self._within_reach(commit, new_spans)
        merge_aggs = [F.sum(name).alias(name) for name in metrics]
        sessions = materialize(
            merge_spans(
                union_all([stored_sessions, new_spans]),
                ["employee_id"],
                self.gap,
                *merge_aggs,
            )
        ).withColumn("massive", F.col("transferred_bytes") > self.rules.massive_bytes)
        commit.write(
            SESSIONS,
            sessions.join(
                stored_sessions, [*SESSIONS.keys, "access_count"], "left_anti"
            ),
            removed=stored_sessions.join(sessions, list(SESSIONS.keys), "left_anti"),
        )

    def sessions(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self.store.read(SESSIONS)

    def _within_reach(self, commit: Commit, new_spans: DataFrame) -> DataFrame:
        """Read the stored sessions that end late enough to merge with an employee's new spans."""
        if not commit.number:
            return commit.before(SESSIONS)
        session_end = F.col("ended")
        lookback_start = F.min("started") - F.lit(self.gap)
        cutoff = collect_as_literal(new_spans.agg(lookback_start))
        affected_employees = with_size_stats(
            new_spans.groupBy("employee_id").agg(lookback_start.alias("reach"))
        )

        def filter_to_lookback(sessions: DataFrame) -> DataFrame:
            joined_df = sessions.join(affected_employees, "employee_id")
            return joined_df.filter(session_end >= F.col("reach")).drop("reach")

        return materialize(commit.before(SESSIONS, filter_to_lookback, since=cutoff))
