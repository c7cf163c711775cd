"""Stored tables that ingest deliveries of CSV lines. Loading a delivery is idempotent."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.functions.logic import first_matching_label
from tellsign.ingest.feeds import (
    ACCESS_FEED,
    LEDGER_FEED,
    LINE_BUCKET_EXPR,
    LOGIN_FEED,
    QUARANTINE,
    ROSTER_FEED,
    Feed,
    get_latest_records,
    get_line_outcomes,
    filter_newer_records,
    parse_lines,
    filter_record_lines,
)
from tellsign.operators.joins import with_size_stats, bloom_filter_join
from tellsign.operators.tables import collect_as_literal, union_all
from tellsign.sources.schemas import LOGIN_FIELDS, SCHEMAS
from tellsign.sources.scratch import materialize
from tellsign.sources.store import Commit, TableStore, Table

LOGINS = Table("logins", f"line_id bigint, {LOGIN_FIELDS}", found_by=LINE_BUCKET_EXPR)
ACCESSES = Table(
    "accesses", f"line_id bigint, {SCHEMAS['access_logs']}", found_by=LINE_BUCKET_EXPR
)
FILE_REPORT = Table(
    "file_report",
    "file_name string, accepted_lines bigint, rejected_lines bigint, last_line_no int",
)
HISTORY = Table("history", SCHEMAS["transaction_history"])
CORRECTIONS = Table(
    "corrections",
    f"line_id bigint, {SCHEMAS['transaction_history']}",
    ("transaction_id",),
    found_by="transaction_id",
)
EMPLOYEES = Table(
    "employees",
    f"line_id bigint, {SCHEMAS['hr_roster']}",
    ("employee_id",),
    found_by="employee_id",
)

_INITIAL_LOAD = "opening"


class DuplicateKeyError(ValueError):
    """Raised when a table would contain a duplicate or null key."""


class _EventTable:
    """Append-only table of typed events. Lines are identified by ``line_id`` alone."""

    feed: Feed
    table: Table

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path, [self.table, QUARANTINE, FILE_REPORT])

    def load(self, lines: DataFrame, load_name: str | None = None) -> str:
        """Append or quarantine each line not yet processed. Lines may arrive in any order."""
        return _ingest_delivery(
            self.store, load_name, lambda commit: self._append(commit, lines)
        )

    def rows(self) -> DataFrame:
        """Return all stored events, each with its ``line_id``."""
        return self.store.read(self.table)

    def lines(self) -> DataFrame:
        """Return the outcome, accepted or quarantined, of every line loaded so far."""
        return get_line_outcomes(self.rows(), self.store.read(QUARANTINE), self.feed)

    def _append(self, commit: Commit, lines: DataFrame) -> None:
        new_lines = _filter_new_lines(
            commit, filter_record_lines(lines, self.feed), self.table, QUARANTINE
        )
        parsed = materialize(parse_lines(new_lines, self.feed), packed=True)
        is_accepted = F.col("accepted")
        file_stats = parsed.groupBy("file_name").agg(
            F.count_if(is_accepted).alias("accepted_lines"),
            F.count_if(~is_accepted).alias("rejected_lines"),
            F.max("line_no").alias("last_line_no"),
        )
        commit.write(self.table, parsed.filter(is_accepted))
        commit.write(QUARANTINE, parsed.filter(~is_accepted))
        commit.write(FILE_REPORT, file_stats)


class LoginTable(_EventTable):
    """Event table for the login feed."""

    feed, table = LOGIN_FEED, LOGINS


class AccessTable(_EventTable):
    """Event table for the access feed."""

    feed, table = ACCESS_FEED, ACCESSES


class Ledger:
    """The transaction history plus delivered corrections, combined by merge-on-read.

    The history is written once. A delivery writes only its own records, which supersede any
    history rows with the same transaction id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path, [HISTORY, CORRECTIONS, QUARANTINE])

    def open(self, transactions: DataFrame) -> None:
        """Run the initial load of the history, unless it has already been applied."""
        self.store.apply(
            _INITIAL_LOAD, lambda commit: commit.write(HISTORY, transactions)
        )

    def rows(self) -> DataFrame:
        """Return the current ledger, with corrections applied."""
        corrections = self.store.read(CORRECTIONS).drop("line_id")
        return self._history(corrections, "left_anti").unionByName(corrections)

    def load(self, lines: DataFrame, load_name: str | None = None) -> str:
        """Upsert a delivery by transaction id and return the load name."""
        return _ingest_delivery(
            self.store, load_name, partial(_upsert, CORRECTIONS, lines, LEDGER_FEED)
        )

    def merge(self, lines: DataFrame) -> DataFrame:
        """Merge a delivery and return the ledger with a ``merge_action`` for each row.

        The action is ``replaced``, ``inserted`` or ``kept``.
        """
        prior_corrections = self.store.read(CORRECTIONS)
        upserted = self.store.written_by(self.load(lines), CORRECTIONS)
        unchanged = [
            self._history(self.store.read(CORRECTIONS), "left_anti"),
            prior_corrections.join(upserted, "transaction_id", "left_anti"),
        ]
        existing = union_all([self._history(upserted, "left_semi"), prior_corrections])
        replaced = existing.select(
            "transaction_id", F.lit("replaced").alias("merge_action")
        ).distinct()
        outcomes = [
            union_all(unchanged).withColumn("merge_action", F.lit("kept")),
            upserted.join(replaced, "transaction_id", "left").fillna(
                {"merge_action": "inserted"}
            ),
        ]
        return union_all(outcomes).drop("line_id")

    def _history(self, records: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join the history to the records on transaction id."""
        key = "transaction_id"
        return bloom_filter_join(
            self.store.read(HISTORY), with_size_stats(records.select(key)), key, how
        )


class Roster:
    """The HR roster, maintained by upserting delivered records. Rows are never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path, [EMPLOYEES, QUARANTINE])

    def open(self, roster: DataFrame) -> None:
        """Run the initial load of the roster, unless it has already been applied."""

        def write_and_validate(commit: Commit) -> None:
            commit.write(
                EMPLOYEES, roster.withColumn("line_id", F.lit(None).cast("bigint"))
            )
            _require_unique(commit.after(EMPLOYEES), "employee_id")

        self.store.apply(_INITIAL_LOAD, write_and_validate)

    def rows(self) -> DataFrame:
        """Return the current roster."""
        return self.store.read(EMPLOYEES).drop("line_id")

    def load(self, lines: DataFrame, load_name: str | None = None) -> str:
        """Upsert a delivery by employee id and return the load name."""

        def upsert_and_validate(commit: Commit) -> None:
            _upsert(EMPLOYEES, lines, ROSTER_FEED, commit)
            _require_unique(commit.after(EMPLOYEES), "employee_id")

        return _ingest_delivery(self.store, load_name, upsert_and_validate)

    def upsert(self, lines: DataFrame) -> DataFrame:
        """Upsert a delivery and return the roster with a ``merge_action`` for each row.

        The action is ``inserted``, ``updated`` or ``kept``.
        """
        new_row = F.struct(*ROSTER_FEED.fields)
        old_row = F.col("_former")
        previous_roster = self.rows().select("employee_id", new_row.alias("_former"))
        self.load(lines)
        action = first_matching_label(
            [("inserted", old_row.isNull()), ("updated", old_row != new_row)], "kept"
        )
        joined = self.rows().join(previous_roster, "employee_id", "left")
        return joined.select(*ROSTER_FEED.fields, action.alias("merge_action"))


def _ingest_delivery(
    store: TableStore, load_name: str | None, write_fn: Callable[[Commit], object]
) -> str:
    """Apply a delivery and return its load name.

    A named delivery is skipped if already applied. An unnamed one is deduplicated by line id.
    """
    resolved_name = load_name or f"delivery-{uuid.uuid4().hex}"
    store.apply(resolved_name, write_fn)
    return resolved_name


def _filter_new_lines(commit: Commit, lines: DataFrame, *tables: Table) -> DataFrame:
    """Return lines whose ids are in none of the tables. Skips scanning them if all are empty."""
    if all(commit.before(table).isEmpty() for table in tables):
        return lines
    buckets = lines.selectExpr(LINE_BUCKET_EXPR)
    existing_ids = union_all(
        commit.before(table, near=buckets).select("line_id") for table in tables
    )
    min_id_filter = F.col("line_id") >= collect_as_literal(lines.agg(F.min("line_id")))
    return lines.join(existing_ids.filter(min_id_filter), "line_id", "left_anti")


def _upsert(table: Table, lines: DataFrame, feed: Feed, commit: Commit) -> None:
    parsed = materialize(parse_lines(lines, feed), packed=True)
    commit.write(
        QUARANTINE,
        _filter_new_lines(commit, parsed.filter(~F.col("accepted")), QUARANTINE),
    )
    existing = commit.before(table, near=parsed.select(feed.key))
    commit.write(
        table, filter_newer_records(get_latest_records(parsed, feed), existing, feed)
    )


def _require_unique(df: DataFrame, key: str) -> None:
    violation = (
        df.groupBy(key)
        .count()
        .filter((F.col("count") > 1) | F.col(key).isNull())
        .first()
    )
    if violation is not None:
        raise DuplicateKeyError(
            f"{violation['count']} rows have the {key} {violation[key]!r}"
        )
