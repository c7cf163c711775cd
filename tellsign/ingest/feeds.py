"""Parse delivered CSV lines into typed rows. Bad lines are quarantined without affecting others."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions import text
from tellsign.functions.logic import first_matching_label
from tellsign.sources.schemas import get_column_names
from tellsign.sources.store import Table

# Line ids increase in delivery order, so a delivery touches only a few buckets.
LINE_BUCKET_EXPR = "line_id DIV 100000"
QUARANTINE = Table(
    "quarantine",
    "line_id bigint, file_name string, line_no int, line_text string, reason string",
    found_by=LINE_BUCKET_EXPR,
)


@dataclass(frozen=True)
class Feed:
    """The record layout of one type of delivered file.

    Attributes:
        name: The value of the ``feed`` column for this feed's lines.
        fields: The field names of a record, in order.
        parsers: A parser for each non-string field, returning null on invalid input.
        key: The primary key field, if any. It must not be empty.
    """

    name: str
    fields: tuple[str, ...]
    parsers: Mapping[str, Callable[[str], Column]]
    key: str | None = None


LOGIN_FEED = Feed(
    "logins",
    tuple(name for name in get_column_names("auth_logs") if name != "row_id"),
    {
        "timestamp": text.try_timestamp,
        "latitude": text.try_decimal,
        "longitude": text.try_decimal,
    },
)
ACCESS_FEED = Feed(
    "access",
    tuple(get_column_names("access_logs")),
    {"timestamp": text.try_timestamp, "bytes_transferred": text.try_integer},
)
LEDGER_FEED = Feed(
    "ledger",
    tuple(get_column_names("transaction_history")),
    {"timestamp": text.try_timestamp, "amount_myr": text.try_decimal},
    key="transaction_id",
)
ROSTER_FEED = Feed(
    "roster",
    tuple(get_column_names("hr_roster")),
    {"shift_start_hour": text.try_shift_hour, "shift_end_hour": text.try_shift_hour},
    key="employee_id",
)


def filter_record_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines of one feed, excluding each file's header."""
    return lines.filter((F.col("feed") == feed.name) & (F.col("line_no") > 1))


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a batch or stream of lines into typed fields with an ``accepted`` flag.

    A rejected line has null fields and a ``reason``. Empty fields are null, and nothing is trimmed.
    """
    typed = F.col("_typed")
    reject_rules = [
        ("broken quoting", ~text.is_valid_csv_record("line_text")),
        ("wrong number of fields", F.size("_fields") != len(feed.fields)),
    ]
    if feed.key:
        reject_rules.append((f"missing {feed.key}", F.col(feed.key).isNull()))
    for name in feed.parsers:
        reject_rules.append(
            (f"invalid {name}", F.col(name).isNotNull() & typed[name].isNull())
        )
    parse_exprs = [parse(name).alias(name) for name, parse in feed.parsers.items()]
    is_accepted = F.col("reason").isNull()
    values = [
        typed[name] if name in feed.parsers else F.col(name) for name in feed.fields
    ]
    return (
        filter_record_lines(lines, feed)
        .withColumn("_fields", text.split_fields("line_text"))
        .withColumns(
            {name: F.get("_fields", index) for index, name in enumerate(feed.fields)}
        )
        .withColumn("_typed", F.struct(*parse_exprs))
        .withColumn("reason", first_matching_label(reject_rules, None))
        .select(
            *QUARANTINE.schema.names,
            is_accepted.alias("accepted"),
            *[
                F.when(is_accepted, value).alias(name)
                for name, value in zip(feed.fields, values)
            ],
        )
    )


def get_latest_records(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest accepted record for each key, with its ``line_id``."""
    latest = F.max_by(F.struct("line_id", *feed.fields), "line_id").alias("record")
    return parsed.filter("accepted").groupBy(feed.key).agg(latest).select("record.*")


def filter_newer_records(
    records: DataFrame, existing: DataFrame, feed: Feed
) -> DataFrame:
    """Drop stale records whose key is already stored with a higher ``line_id``."""
    existing_ids = existing.select(feed.key, F.col("line_id").alias("_stored_line"))
    is_current = F.col("_stored_line").isNull() | (
        F.col("line_id") >= F.col("_stored_line")
    )
    return (
        records.join(existing_ids, feed.key, "left")
        .filter(is_current)
        .select(*records.columns)
    )


def get_line_outcomes(
    accepted: DataFrame, quarantined: DataFrame, feed: Feed
) -> DataFrame:
    """Return one row per stored line with its id, ``accepted`` flag and, if accepted, its fields."""
    accepted_rows = accepted.select(
        "line_id", F.lit(True).alias("accepted"), *feed.fields
    )
    rejected_rows = quarantined.select("line_id", F.lit(False).alias("accepted"))
    return accepted_rows.unionByName(rejected_rows, allowMissingColumns=True)
