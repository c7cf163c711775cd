"""Jobs that validate input data and ingest delivered files."""

from pyspark.sql import DataFrame, SparkSession

from tellsign.ingest.deliveries import Ledger, LoginTable, Roster
from tellsign.ingest.lateness import profile_lateness
from tellsign.ingest.quality import CHECKED_TABLES, build_quality_report
from tellsign.ingest.senders import detect_clock_faults, detect_outages
from tellsign.sources.parquet import read_table, write_table
from tellsign.sources.scratch import resolve_output_path


def input_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write counts of nulls, duplicates, orphan keys and invalid values. Fails on a bad schema."""
    tables = {
        name: read_table(spark, data_dir, name, allow_extra=False)
        for name in CHECKED_TABLES
    }
    return write_table(
        build_quality_report(tables),
        resolve_output_path(spark, output_dir, "input_quality"),
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's arrival delay and out-of-order lag, to help tune state expiry."""
    return profile_lateness(read_table(spark, data_dir, "feed_receipts"))


def sender_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sender outages longer than a day and count the backlog delivered afterwards."""
    return detect_outages(read_table(spark, data_dir, "feed_receipts"))


def sender_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a sender's clock ran ahead or was reset, which skews time-based rules."""
    return detect_clock_faults(read_table(spark, data_dir, "feed_receipts"))


def login_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append login CSV records to a typed table, quarantining malformed lines."""
    table = LoginTable(
        spark, resolve_output_path(spark, output_dir, "delivered_logins")
    )
    table.load(read_table(spark, data_dir, "csv_lines"))
    return table.lines()


def ledger_csv_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge ledger CSV records on transaction ID so that corrections are not double-counted."""
    ledger = Ledger(spark, resolve_output_path(spark, output_dir, "ledger"))
    ledger.open(read_table(spark, data_dir, "transaction_history"))
    return ledger.merge(read_table(spark, data_dir, "csv_lines"))


def roster_csv_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert roster CSV records so that the off-shift rule picks up new hires and shift changes."""
    roster = Roster(spark, resolve_output_path(spark, output_dir, "roster"))
    roster.open(read_table(spark, data_dir, "hr_roster"))
    return roster.upsert(read_table(spark, data_dir, "csv_lines"))
